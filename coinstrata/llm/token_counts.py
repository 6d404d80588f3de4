"""Compute exact token counts with a map-side, two-tier lookup.

A text's token count is the sum of the encoded lengths of its pre-tokens. A broadcast hash table
stores the lengths of frequent pre-tokens. The rest are looked up in a per-worker cache and encoded
on a miss. Finding the frequent pre-tokens shuffles only a bounded summary from each partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.arrays import (
    HashTable,
    concat_ranges,
    row_sums,
    mix64,
    string_bytes,
)
from coinstrata.llm.bpe import BytePairModel
from coinstrata.llm.corpus import null_to_empty, read_documents
from coinstrata.llm.pieces import SentencePieceModel
from coinstrata.llm.pretokens import PreTokenizer, read_tokenizer
from coinstrata.llm.tasks import map_texts, share, map_text_partitions

TOKEN_LIMIT = 2048
TABLE_ENTRIES = 200_000
CACHE_ENTRIES = 400_000

# Longer pre-tokens are always re-encoded, which bounds the memory use of both tiers.
_MAX_KEY_BYTES = 48


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = string_bytes(words)
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    return np.add.reduceat(mix64(positions << 8 | data), offsets[:-1])


class LengthLookup:
    """Looks up token counts of pre-tokens in the hash table, then the cache, encoding on a miss."""

    def __init__(
        self,
        model: BytePairModel | SentencePieceModel,
        top_words: pa.Array,
        cache_entries: int,
    ):
        keys, first_indices = np.unique(_hash_words(top_words), return_index=True)
        self._model = model
        self._table = HashTable(keys)
        self._words = top_words.take(first_indices)
        self._lengths = self._encoded(self._words).astype(np.uint8)
        self._cache_entries = cache_entries
        self.cache: dict[str, int] = {}

    def _encoded(self, words: pa.Array) -> np.ndarray:
        return np.diff(self._model.encode(words)[1])

    def _cached(self, words: pa.Array) -> np.ndarray:
        lengths = np.array(
            [self.cache.get(word, 0) for word in words.to_pylist()], np.int64
        )
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._encoded(words.take(misses))
        is_cacheable = pc.binary_length(words).to_numpy()[misses] <= _MAX_KEY_BYTES
        to_cache = misses[is_cacheable][: self._cache_entries]
        if len(self.cache) + len(to_cache) > self._cache_entries:
            self.cache.clear()
        self.cache.update(
            zip(words.take(to_cache).to_pylist(), lengths[to_cache].tolist())
        )
        return lengths

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Return the token count for each of the given distinct pre-tokens.

        Hash table hits are compared byte for byte to rule out collisions.
        """
        entries = self._table.find(_hash_words(words))
        hits = np.flatnonzero(entries >= 0)
        hits = hits[
            np.asarray(pc.equal(words.take(hits), self._words.take(entries[hits])))
        ]
        lengths = np.zeros(len(words), np.int64)
        lengths[hits] = self._lengths[entries[hits]]
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._cached(words.take(misses))
        return lengths


def _merge_top_counts(count_tables: Iterable[pa.Table], entries: int) -> pa.Table:
    """Sum ``count`` by ``word`` across tables, keeping the top ``entries`` after each merge."""
    top_k = pa.schema({"word": pa.string(), "count": pa.int64()}).empty_table()
    for table in count_tables:
        grouped = pa.concat_tables([top_k, table.cast(top_k.schema)]).group_by(
            "word", False
        )
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        top_k = totals.select(top_k.column_names).sort_by([("count", "descending")])[
            :entries
        ]
    return top_k


def _frequent_pretokens(
    documents: DataFrame, splitter: PreTokenizer | SentencePieceModel, entries: int
) -> pa.Array:
    def count_pretokens(texts: pa.Array) -> pa.Table:
        words, word_indices, _ = splitter.split(texts)
        counts = pa.table({"word": words, "count": np.bincount(word_indices)})
        return counts.filter(pc.less_equal(pc.binary_length(words), _MAX_KEY_BYTES))

    def summarize_partition(texts: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        yield from _merge_top_counts(map(count_pretokens, texts), entries).to_batches()

    summaries = map_text_partitions(
        documents, summarize_partition, "word string, count bigint"
    )
    totals = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    top_words = totals.orderBy(F.desc("count"), "word").limit(entries)
    return top_words.toArrow()["word"].combine_chunks()


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    token_limit: int = TOKEN_LIMIT,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
    sample_documents: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each input row.

    The tokenizer is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.
    The lookup table is built from all documents, or from about ``sample_documents`` if set.
    Sampling and tier sizes affect only which tier serves a lookup, never the counts. Null text is
    treated as empty, duplicate rows are preserved, and other columns are ignored.
    """
    if tokenizer_path and tokenizer_path.endswith(".model"):
        splitter = model = SentencePieceModel(tokenizer_path)
    else:
        tokenizer = read_tokenizer(tokenizer_path)
        splitter = PreTokenizer(tokenizer)
        model = BytePairModel(tokenizer)
    texts = documents.select("text")
    if sample_documents is not None:
        texts = texts.sample(min(1.0, sample_documents / max(1, texts.count())), seed=0)
    top_words = _frequent_pretokens(texts, splitter, table_entries)
    lookup = LengthLookup(model, top_words, cache_entries)
    broadcast = share(documents.sparkSession, (splitter, lookup))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        worker_splitter, worker_lookup = broadcast.value
        words, word_indices, offsets = worker_splitter.split(texts)
        return pa.array(row_sums(worker_lookup.lengths(words)[word_indices], offsets))

    token_counts = documents.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        map_texts("text", count_batch_tokens, "bigint").alias("n_tokens"),
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    return count_tokens(read_documents(spark, data_dir))
