"""Test seeded alignment against brute-force all-pairs alignment. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinstrata.llm import decontamination
from coinstrata.llm.corpus import read_corpus
from coinstrata.llm.decontamination import (
    LeakRules,
    benchmark_leaks,
    drop_leaks,
    find_leaks,
    smith_waterman,
)
from tests.comparing import get_physical_plan
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.tables import values

SEQUENCES = st.lists(st.integers(0, 3), max_size=15)


def reference_alignment_score(query, target):
    row, best_score = [0] * (len(target) + 1), 0
    for query_word in query:
        prev_row, row = row, [0]
        for j, target_word in enumerate(target):
            diagonal_score = prev_row[j] + (2 if query_word == target_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def apply_random_edits(text, edit_rate, rng):
    edits = ([], ["changed"], None)
    return " ".join(
        " ".join(
            [word]
            if rng.random() > edit_rate
            else [word, "added"] if edit is None else edit
        )
        for word in text.split()
        for edit in [rng.choice(edits)]
    )


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    score, first, last = smith_waterman(np.array(item, int), np.array(passage, int))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[first : last + 1])
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 1500])
def test_edited_copy_detection_matches_brute_force(spark, shard_bytes):
    rng = random.Random(0)
    item_texts = [generate_text(-i, 15 + 5 * i) for i in range(1, 9)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {edited_text} {generate_text(9 * doc_id, 9)}",
        )
        for doc_id in range(100, 160)
        for edited_text in [
            apply_random_edits(item_texts[doc_id % 8], doc_id % 5 / 10, rng)
        ]
    ]
    rows += [(doc_id, generate_text(doc_id, 100)) for doc_id in range(200, 230)]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in rows
        for item_id, item in enumerate(map(words, item_texts))
        if (score := reference_alignment_score(item, words(text)))
        >= LeakRules().needed_score(len(item))
    ]
    tables = make_documents_df(spark, rows), items(spark, enumerate(item_texts))
    leaks_df = find_leaks(*tables, shard_bytes=shard_bytes)
    assert len(expected) > 55
    assert values(leaks_df, "doc_id", "item_id", "alignment_score") == expected


def test_detects_high_frequency_partial_copies(spark):
    item = generate_text(-1, 80)
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {' '.join(item.split()[:20])}")
        for doc_id in range(10, 210)
    ]
    assert (
        find_leaks(make_documents_df(spark, rows), items(spark, [(1, item)])).count()
        == 200
    )


def test_edge_case_documents_and_items(spark):
    item = "Which river runs through the old town of Überstadt, and why?"
    items_df = items(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "two words"), (None, item)],
    )
    rows = [
        (100, f"{generate_text(3, 50_000)} {item.upper().replace(',', '')}"),
        (101, f"{item} {generate_text(4, 90)} {item}"),
        (102, "which river runs through the"),
        (103, "old town of überstadt and"),
    ]
    docs_df = (
        make_documents_df(spark, make_edge_case_rows() + rows)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    columns = ("doc_id", "item_id", "similarity", "first_word", "last_word")
    actual = values(find_leaks(docs_df, items_df), *columns)
    assert actual == [
        (4, 4, 1, 0, 1),
        (5, 4, 1, 0, 1),
        (100, None, 1, 50_000, 50_010),
        (100, 1, 1, 50_000, 50_010),
        (101, None, 1, 0, 10),
        (101, 1, 1, 0, 10),
    ]
    clean_df = drop_leaks(docs_df, items_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs_df.columns,
        docs_df.count() - 4,
    )


def test_short_items_require_full_match(spark):
    items_df = items(
        spark, enumerate(["Quaxel?", "Who founded old Zorbu town?", "quaxel", "?"])
    )
    texts = [
        "so who founded old zorbu town, who founded old zorbu town",
        "who founded the old zorbu town",
        "a quaxel, no quaxels",
        "who founded old",
        "zorbu town",
    ]
    docs_df = (
        make_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    columns = ("doc_id", "item_id", "similarity", "first_word", "last_word")
    actual = values(find_leaks(docs_df, items_df), *columns)
    assert actual == [(0, 1, 1, 1, 5), (2, 0, 1, 1, 1), (2, 2, 1, 1, 1)]
    assert values(drop_leaks(docs_df, items_df), "doc_id") == [1, 3, 4]


def test_detects_leaks_in_scripts_without_spaces(spark):
    item_texts = ["哪一条河流穿过这座古老的城市", "この古い町を流れる川はどれですか"]
    texts = [
        f"请问{item_texts[0]}呢",
        "哪一条大河穿过那座古老的城市",
        f"さて{item_texts[1]}と",
        "这座城市很大",
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), items(spark, enumerate(item_texts))
    )
    assert values(leaks_df, "doc_id", "item_id") == [(0, 0), (1, 0), (2, 1)]
    assert values(leaks_df.filter("similarity = 1"), "doc_id") == [0, 2]


@pytest.mark.parametrize("shard_bytes", [10**6, 150])
def test_keeps_clean_rows_sharing_id_with_contaminated_row(spark, shard_bytes):
    item_a = generate_text(-1, 30)
    item_b = generate_text(-2, 30)
    clean_text = generate_text(3, 30)
    rows = [
        (None, item_a),
        (None, clean_text),
        (7, item_b),
        (7, clean_text),
        (7, clean_text),
    ]
    items_df = items(spark, enumerate([item_a, item_b]))
    clean_df = drop_leaks(
        make_documents_df(spark, rows), items_df, shard_bytes=shard_bytes
    )
    assert values(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (7, clean_text),
        (7, clean_text),
    ]


def test_drop_leaks_does_not_shuffle(spark, sample_dir):
    tables = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    assert "Exchange" not in get_physical_plan(drop_leaks(*tables))


def test_common_phrase_is_joined_in_bounded_batches(monkeypatch):
    item_texts = [
        f"which of these is true {generate_text(-i, 30)}" for i in range(1, 41)
    ]
    texts = pa.array([*item_texts[::-1], *["which of these is true"] * 60])
    index = decontamination._ItemIndex(
        pa.table({"item_id": range(40), "text": item_texts}), LeakRules()
    )
    baseline = index.search(texts).to_pylist()
    assert [[leak["item_id"] for leak in leaks] for leaks in baseline] == [
        *([item_id] for item_id in reversed(range(40))),
        *[[]] * 60,
    ]

    monkeypatch.setattr(decontamination, "_MEETINGS_AT_ONCE", 1000)
    tokens = decontamination._tokenize(texts)
    batch_sizes = [
        len(positions)
        for positions, _, _ in index.meetings(tokens, tokens.codes(index.vocabulary))
    ]
    assert max(batch_sizes) < 1500 and sum(batch_sizes) > 16_000
    assert index.search(texts).to_pylist() == baseline


def test_detects_all_exact_matches_in_sample_corpus(spark, sample_dir):
    def read_normalized_texts(table, id_column):
        rows = values(
            spark.read.parquet(f"{sample_dir}/{table}.parquet"), id_column, "text"
        )
        return [(row_id, f" {' '.join(words(text))} ") for row_id, text in rows]

    item_rows = read_normalized_texts("benchmark", "item_id")
    doc_rows = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in doc_rows
        for item_id, item in item_rows
        if item in text
    ]
    leaks_df = benchmark_leaks(spark, sample_dir).filter("similarity = 1")
    assert values(leaks_df, "doc_id", "item_id") == expected != []


def test_empty_tables(spark):
    assert find_leaks(
        make_documents_df(spark, make_edge_case_rows()), items(spark, [])
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, []), items(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
