"""Test licence name matching against SQL and notice matching on edited, partial or similar text."""

import pytest

from coinstrata.llm.licence_notices import NOTICES
from coinstrata.llm.licences import licence_labels, scan_licences, summarize_licences
from tests.comparing import assert_same_table
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.tables import values

MIT_TEXT = next(notice.text for notice in NOTICES if notice.label == "mit")
LICENCE_MENTIONS = [
    "MIT License",
    "cc by cc by CC-BY cc cc by by",
    "the GNU General\nPublic_License and the Apache  license, or the mit license.",
    "gnu general license, apache licenses, admit license, cc by, mit licenseé",
    "ends in apache",
    "license starts this one",
    f"{generate_text(1, 50_000)} mit license",
]


def detect_licence_labels(spark, texts):
    summary_df = summarize_licences(
        scan_licences(make_documents_df(spark, enumerate(texts)))
    )
    return [row[1:] for row in values(summary_df, "doc_id", "labels", "score")]


@pytest.fixture
def naming_dir(spark, tmp_path):
    rows = [*dict(make_edge_case_rows()).items(), *enumerate(LICENCE_MENTIONS, 100)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["sample_dir", "naming_dir"])
def test_licence_names_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = licence_labels(spark, data_dir)
    assert_same_table(
        result_df.drop("labels", "score").toArrow(), run_sql("licence_names", data_dir)
    )
    for base_labels, all_labels, score in values(
        result_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(all_labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == (all_labels != "")


def test_name_matches_do_not_span_documents(spark):
    docs_df = (
        make_documents_df(spark, enumerate(LICENCE_MENTIONS[4:6]))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert values(scan_licences(docs_df), "matches") == [[], []]


def test_each_notice_has_expected_label_and_span(spark):
    texts = [
        f"{generate_text(1, 30)} {notice.text} {generate_text(2, 30)}"
        for notice in NOTICES
    ]
    scanned_df = scan_licences(make_documents_df(spark, enumerate(texts)))
    actual = values(scanned_df, "doc_id", "n_words", "matches")
    for notice, (_, n_words, matches) in zip(NOTICES, actual, strict=True):
        assert [tuple(match) for match in matches if not match.is_name] == [
            (notice.label, False, 30, n_words - 31, pytest.approx(1))
        ]


def test_notice_matching_tolerates_edits_except_in_key_phrases(spark):
    reworded = MIT_TEXT.replace("any person", "each and every person").replace(
        "merge, ", ""
    )
    commented = "\n".join(f" * {word}" for word in MIT_TEXT.upper().split())
    key_phrase_edited = MIT_TEXT.replace("free of charge", "for a charge")
    fragments = "free of charge without restriction"
    (label, score), *others = detect_licence_labels(
        spark, [reworded, commented, key_phrase_edited, fragments]
    )
    assert label == "mit" and 0.75 < score < 1
    assert others == [("mit", pytest.approx(1)), ("", 0), ("", 0)]


def test_detects_multiple_licences_in_one_document(spark):
    text = f"All rights reserved. Licensed under CC BY-NC 4.0. {MIT_TEXT}"
    assert detect_licence_labels(spark, [text]) == [
        ("all-rights-reserved,cc-by,cc-by-nc-4.0,mit", 1)
    ]


def test_duplicate_rows_and_empty_input(spark):
    assert scan_licences(make_documents_df(spark, [(None, "cc by")] * 2)).count() == 2
    assert detect_licence_labels(spark, []) == []
