"""Filter toxic text, near-duplicates and benchmark leaks from a training corpus, then tokenize it.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage's output is
materialized as Parquet for the next stage, so executor loss never recomputes an earlier stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from coinstrata.llm.corpus import read_corpus, read_documents
from coinstrata.llm.decontamination import drop_leaks
from coinstrata.llm.encoding import round_trip_documents
from coinstrata.llm.near_duplicates import drop_near_duplicates
from coinstrata.llm.toxicity import drop_toxic
from coinstrata.runtime import as_table, build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``."""
    return drop_toxic(docs, read_corpus(spark, data_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a ``benchmark`` item."""
    return drop_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's packed BPE token ids, plus digests of the ids and the decoded text."""
    return round_trip_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the filtered, tokenized documents."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
