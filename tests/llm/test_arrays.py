"""Test the array helpers and word splitter against pure Python equivalents."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinstrata.llm import tasks
from coinstrata.llm.arrays import HashTable, row_sums, to_offsets
from coinstrata.llm.words import WHITE_SPACE, split_words

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")
hypothesis_settings = settings(deadline=None, database=None)
KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20)


@hypothesis_settings
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_hash_table_finds_only_inserted_keys(keys, probe_keys):
    indices = HashTable(np.array(keys, np.int64)).find(
        np.array(keys + probe_keys, np.int64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@hypothesis_settings
@given(st.lists(st.text("ab é\n😀")))
def test_words_do_not_span_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], WHITE_SPACE)
    actual = [
        words.values[start:end].to_pylist() for start, end in pairwise(words.offsets)
    ]
    assert actual == [re.findall(r"[^ \n]+", text) for text in texts]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 9))))
def test_empty_rows_sum_to_zero(rows):
    offsets = to_offsets(np.array([len(row) for row in rows], int))
    assert row_sums(np.array(sum(rows, []), int), offsets).tolist() == list(
        map(sum, rows)
    )


def test_slices_end_after_reaching_max_bytes():
    slices = tasks.slice_by_bytes(
        pa.array(["ab", "", "cd", "far too long", "e"]), max_bytes=4
    )
    assert [part.to_pylist() for part in slices] == [
        ["ab", "", "cd"],
        ["far too long"],
        ["e"],
    ]


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    invalid_df = spark.createDataFrame([(b"a\xffb",), (None,)], "data binary")
    mapped_col = tasks.map_texts(
        F.col("data").cast("string"), lambda texts: texts, "string"
    )
    assert [text for (text,) in invalid_df.select(mapped_col).collect()] == ["a�b", ""]


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SHARED_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        tasks.share(spark, np.zeros(1000))
