"""Test shingle SimHash fingerprints and ball hashing against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from coinstrata.llm.near_duplicates import (
    drop_near_duplicates,
    group_fingerprints,
    link_fingerprints,
    near_duplicate_groups,
    simhash_groups,
)
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.tables import values


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [(np.array(hashes, np.uint64) >> bit & 1).sum() for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def signed(number):
    return number - (number >> 63 << 64)


def reference_connected_components(ids, fingerprints, radius):
    hashes = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= radius
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_random_walks(seed):
    """Generate fingerprint chains with step sizes near the Hamming radius, plus a dense cluster."""
    rng, hashes = random.Random(seed), [0, 2**64 - 1]
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            bits = rng.sample(rng.choice([range(64), range(52, 64)]), rng.randint(0, 6))
            hashes.append(value := value ^ sum(1 << bit for bit in bits))
    varying_bits = rng.sample(range(64), 22)
    return hashes + [
        value ^ sum(1 << bit for bit in rng.sample(varying_bits, 7)) for _ in range(250)
    ]


@pytest.mark.parametrize(
    "radius, max_cell_variants",
    [(0, 10**6), (1, 10**6), (3, 10**6), (4, 10**6), (4, 3000)],
)
def test_groups_match_brute_force_components(spark, radius, max_cell_variants):
    hashes = generate_random_walks(radius)
    df = spark.createDataFrame(
        enumerate(map(signed, hashes)), "doc_id long, fingerprint long"
    )
    actual = values(
        group_fingerprints(df, radius, max_cell_variants), "doc_id", "component_id"
    )
    assert actual == list(
        enumerate(reference_connected_components(range(len(hashes)), hashes, radius))
    )


def test_edge_count_is_linear_in_dense_group_size(spark):
    edges = link_fingerprints(spark.range(1024).toDF("fingerprint")).collect()
    assert len(edges) == 1023


def test_large_duplicate_group_is_distributed_across_tasks(spread_out):
    df = spread_out.range(300).selectExpr(
        "id doc_id", "if(id < 200, 0, 1L << id) fingerprint"
    )
    assert values(group_fingerprints(df), "component_id") == [0] * 300


def test_edge_case_texts_match_reference(spark):
    rows = sorted(make_edge_case_rows(), key=lambda row: row[0])
    ids = [doc_id for doc_id, _ in rows]
    hashes = [fingerprint(text) for _, text in rows]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows))
    expected = zip(
        ids, map(signed, hashes), reference_connected_components(ids, hashes, 4)
    )
    assert values(groups_df, "doc_id", "fingerprint", "component_id") == list(expected)


def test_sample_corpus_matches_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    ids = table["doc_id"].to_pylist()
    hashes = list(map(fingerprint, table["text"].to_pylist()))
    expected = zip(
        ids,
        (f"{value:016x}" for value in hashes),
        reference_connected_components(ids, hashes, 4),
    )
    groups_df = simhash_groups(spark, sample_dir)
    assert values(groups_df, "doc_id", "fingerprint", "component_id") == list(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, None),
        (8, " "),
        (None, other_text),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [None, 3, 8]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spread_out):
    text_a, text_b, text_c, text_d = (generate_text(seed, 3000) for seed in range(1, 5))
    rows = [(1, text_a), (2, text_a), (2, text_b), (2, text_b.upper()), (2, text_c)]
    rows += [(None, text_a), *[(None, text_d)] * 50]
    deduped_df = drop_near_duplicates(make_documents_df(spread_out, rows))
    expected = [(None, text_d), (1, text_a), (2, text_b.upper()), (2, text_c)]
    assert values(deduped_df, "doc_id", "text") == expected


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
