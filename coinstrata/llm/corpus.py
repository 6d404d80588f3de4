"""Corpus table readers, fold assignment and document filtering by id.

documents   doc_id, text, and any additional columns
labels      doc_id, quality and toxic (0 or 1), for a subset of the documents
benchmark   item_id, text: test items that must not appear in the training data
pages       page_id, url, html
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.joins import broadcast_if_small
from coinstrata.sources import filesystem
from coinstrata.sources.tables import table_path

# Below this size per core, a table has too few row groups to keep all cores busy.
_BYTES_PER_CORE = 4 * 1024**2


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is very small."""
    documents = read_corpus(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.size(spark, table_path(data_dir, "documents"))
        < cores * _BYTES_PER_CORE
    )
    return documents.repartition(cores) if is_small else documents


def assign_fold(num_folds: int) -> Column:
    """Assign a zero-based fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(ids.select(F.col("doc_id").alias("listed")))
    return documents.join(
        join_keys, documents["doc_id"].eqNullSafe(join_keys["listed"]), how
    )


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``. Documents are shuffled only if ``ids`` is large."""
    return _join_ids(documents, ids, "left_anti")


def exclude_rows(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows that match an ``excluded`` row on both ``doc_id`` and the hash of ``text``."""
    join_key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    excluded_keys = broadcast_if_small(
        excluded.select(join_key.alias("listed")).distinct()
    )
    return documents.join(
        excluded_keys, join_key == excluded_keys["listed"], "left_anti"
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. Documents are shuffled only if ``ids`` is large."""
    return _join_ids(documents, ids, "left_semi")
