"""Score documents with a recurrent language model trained on the corpus itself.

The most frequent words each have their own network symbol. Every other word is hashed into a
*spelling group* by its first two bytes: the network predicts the group, and the word's smoothed
count gives its probability within it. Every text thus has a probability under an open vocabulary.

The texts are read twice, to count the tokens and to encode them as symbols. The network is then
trained for one epoch: tasks train replicas on their own shards, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.arrays import (
    from_bytes,
    row_sums,
    mix64,
    string_bytes,
    to_lists,
    to_structs,
)
from coinstrata.llm.corpus import assign_fold, read_documents
from coinstrata.llm.gru import END_SYMBOL, GruNetwork, NetworkShape
from coinstrata.llm.tasks import map_texts, share, map_text_partitions
from coinstrata.llm.words import WHITE_SPACE, split_words
from coinstrata.operators.skew import join_salted, find_skewed_keys
from coinstrata.runtime import as_table

SMOOTHING = 0.1
LEARNING_RATE = 0.02
SHARD_TOKENS = 1_000_000
# Maximum number of word counts to broadcast; the rest are looked up with a join.
BROADCAST_WORDS = 500_000

_MAX_BROADCAST_WORD_BYTES = 64
_GROUP_SHARE = 4
_WAVE_GROWTH = 8
_UNPACK_BATCH_BYTES = 16 * 1024**2
# Words are never empty, so the empty string is the end-of-text marker in the word counts.
_END_WORD = ""
_ENCODED_SCHEMA = (
    "struct<symbols binary, n_known bigint, log_counts double, log_shares double,"
    " unlisted array<string>>"
)


def _spelling_groups(words: pa.Array, shape: NetworkShape) -> np.ndarray:
    """Return each word's group symbol. Groups occupy the last quarter of the symbol range."""
    data, offsets = string_bytes(words)
    first = data[offsets[:-1]]
    second = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    groups = mix64(first.astype(np.int64) << 8 | second) % (
        shape.symbols // _GROUP_SHARE
    )
    return shape.symbols - 1 - groups.astype(np.int32)


def _count_words(
    text_batches: Iterator[pa.Array], shape: NetworkShape
) -> Iterator[pa.RecordBatch]:
    for texts in text_batches:
        tokens = split_words(pc.ascii_lower(texts), WHITE_SPACE).values
        words, counts = pc.value_counts(tokens).flatten()
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([words, pa.array([_END_WORD])]),
                "group": np.append(
                    _spelling_groups(words, shape), np.int32(END_SYMBOL)
                ),
                "count": np.append(counts, len(texts)),
            }
        )


@dataclass(frozen=True)
class _Vocabulary:
    """The broadcast words in descending count order, and the smoothed count of each symbol."""

    shape: NetworkShape
    words: pa.Array
    counts: np.ndarray
    n_own_symbols: int
    masses: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's symbols, its sums over broadcast words, and its unlisted words."""
        tokens = split_words(pc.ascii_lower(texts), WHITE_SPACE)
        encoded = tokens.values.dictionary_encode()
        token_codes = encoded.indices.to_numpy().astype(np.intp)
        vocab_codes = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        ranks = np.flatnonzero(vocab_codes >= 0)
        top_ranks = ranks[ranks < self.n_own_symbols]

        symbols = _spelling_groups(encoded.dictionary, self.shape).astype("<u2")
        log_counts = np.zeros(len(symbols))
        is_listed = np.zeros(len(symbols), bool)
        log_counts[vocab_codes[ranks]] = np.log10(self.counts[ranks] + SMOOTHING)
        is_listed[vocab_codes[ranks]] = True
        log_shares = log_counts - np.log10(self.masses)[symbols]
        symbols[vocab_codes[top_ranks]], log_shares[vocab_codes[top_ranks]] = (
            top_ranks + 1,
            0,
        )

        terminated = np.insert(symbols[token_codes], tokens.offsets[1:], END_SYMBOL)
        offsets = tokens.offsets + np.arange(len(tokens.offsets))
        unlisted = np.flatnonzero(~is_listed[token_codes])
        unlisted_offsets = np.searchsorted(unlisted, tokens.offsets)
        return to_structs(
            symbols=from_bytes(terminated, 2 * offsets, pa.binary()),
            n_known=np.diff(tokens.offsets - unlisted_offsets),
            log_counts=row_sums(log_counts[token_codes], tokens.offsets),
            log_shares=row_sums(log_shares[token_codes], tokens.offsets),
            unlisted=to_lists(tokens.values.take(unlisted), unlisted_offsets),
        )


def _build_vocabulary(
    counts: DataFrame, histogram: pa.Table, shape: NetworkShape, broadcast_words: int
) -> _Vocabulary:
    """Build the vocabulary with the lowest power-of-two count cutoff that fits the size limit."""
    histogram = histogram.filter(pc.field("group") != END_SYMBOL)
    groups, levels, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    words_at_or_above = np.cumsum(np.bincount(levels, n_words)[::-1])[::-1]
    min_count = 2 ** int((words_at_or_above > broadcast_words).sum())
    is_short = F.octet_length("word").between(1, _MAX_BROADCAST_WORD_BYTES)
    entries = counts.filter(is_short & (F.col("count") >= min_count)).toArrow()
    entries = entries.sort_by([("count", "descending"), ("word", "ascending")])

    # Each group reserves additional mass for one unseen word.
    masses = (
        np.bincount(groups, n_tokens + SMOOTHING * n_words, shape.symbols) + SMOOTHING
    )
    top = entries[: shape.symbols - shape.symbols // _GROUP_SHARE - 1]
    masses[1 : len(top) + 1] = top["count"].to_numpy() + SMOOTHING
    np.subtract.at(masses, top["group"].to_numpy(), top["count"].to_numpy() + SMOOTHING)
    words = entries["word"].combine_chunks()
    return _Vocabulary(
        shape, words, entries["count"].to_numpy(), len(top), masses.clip(SMOOTHING)
    )


def _unpack_symbol_batches(
    batches: Iterator[pa.Array],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield symbols and offsets in chunks large enough to keep the network's mini-batches full."""
    for batch in batches:
        chunks, n_bytes = [batch], batch.nbytes
        while (
            n_bytes < _UNPACK_BATCH_BYTES
            and (next_batch := next(batches, None)) is not None
        ):
            chunks.append(next_batch)
            n_bytes += next_batch.nbytes
        data, offsets = string_bytes(pa.concat_arrays(chunks))
        yield data.view("<u2"), offsets // 2


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    weights: np.ndarray,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    network = GruNetwork(shape, weights.copy())
    n_tokens = 0
    for symbols, _ in _unpack_symbol_batches(batch["symbols"] for batch in batches):
        n_tokens += len(symbols)
        network.train(symbols, rate * len(symbols) / n_tokens)
    if n_tokens:
        yield pa.record_batch({"tokens": [n_tokens], "weights": [network.weights]})


def _train(
    encoded: DataFrame, network: GruNetwork, n_shards: int, rate: float
) -> GruNetwork:
    """Train for one epoch in rounds of 1, 7, 56 ... shards, averaging weights after each round.

    The early rounds stabilize the hidden representation so that later replicas do not diverge.
    """
    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
    start = 0
    while start < n_shards:
        end = min(n_shards, max(1, start * _WAVE_GROWTH))
        round_df = encoded.filter(shard_id.between(start, end - 1)).select(
            "doc_id", "symbols"
        )
        round_df = round_df.repartitionById(end - start, shard_id - start)
        train = partial(
            _train_shard, shape=network.shape, weights=network.weights, rate=rate
        )
        models = round_df.sortWithinPartitions(F.hash("doc_id"), "doc_id").mapInArrow(
            train, "tokens bigint, weights array<float>"
        )
        mean = F.sum(F.col("col").cast("double") * F.col("tokens")) / F.sum("tokens")
        means = (
            models.select("tokens", F.posexplode("weights"))
            .groupBy("pos")
            .agg(mean)
            .toArrow()
        )
        if len(means):
            network = GruNetwork(
                network.shape, means.sort_by("pos")[1].to_numpy().astype(np.float32)
            )
        start = end
    return network


def _log_likelihood(network: GruNetwork, symbols_col: str) -> Column:
    shape, weights = network.shape, network.weights

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_network = GruNetwork(shape, weights)
        for symbols, offsets in _unpack_symbol_batches(batches):
            yield pa.array(
                local_network.log_likelihoods(symbols, offsets) / math.log(10)
            )

    return F.arrow_udf(score_batches, "double")(symbols_col)


def _aggregate_unlisted_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate non-broadcast words per ``row``: the number known and their summed log counts."""
    words = encoded.select("row", "held_out", F.explode("unlisted").alias("word"))
    # Only held-out or long words can skew the join; all other frequent words are broadcast.
    is_long = F.octet_length("word") > _MAX_BROADCAST_WORD_BYTES
    is_skewed = (
        find_skewed_keys(words.filter(F.col("held_out") | is_long), ["word"])
        is not None
    )
    join_args = counts.select("word", "count"), ["word"], "left"
    joined = join_salted(words, *join_args) if is_skewed else words.join(*join_args)
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    return joined.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(log_count).alias("more_logs")
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    shape: NetworkShape = NetworkShape(),
    rate: float = LEARNING_RATE,
    shard_tokens: int = SHARD_TOKENS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, and score the full text of every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and given one end-of-text token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed unigram counts), ``score`` (under the network)
    and the network's ``perplexity``.

    A null text has only the end-of-text token, and a null ``held_out`` is treated as true.
    Duplicate rows count once per occurrence, and other columns are ignored.
    """
    df = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text"
    )
    count_words = partial(_count_words, shape=shape)
    schema = "word string, group int, count bigint"
    counts = map_text_partitions(df.filter(~F.col("held_out")), count_words, schema)
    counts = as_table(
        counts.groupBy("word", "group").agg(F.sum("count").alias("count"))
    )
    level = (F.length(F.bin("count")) - 1).alias("level")
    totals = F.count("*").alias("words"), F.sum("count").alias("tokens")
    histogram = counts.groupBy("group", level).agg(*totals).toArrow()
    n_words, n_tokens = (
        sum(histogram[name].to_pylist()) for name in ("words", "tokens")
    )
    n_ends = sum(
        histogram.filter(pc.field("group") == END_SYMBOL)["tokens"].to_pylist()
    )

    vocabulary = _build_vocabulary(counts, histogram, shape, broadcast_words)
    shared = share(documents.sparkSession, vocabulary)
    encoded_col = map_texts(
        "text", lambda texts: shared.value.encode(texts), _ENCODED_SCHEMA
    ).alias("coded")
    encoded = df.select("doc_id", "held_out", encoded_col).select(
        "doc_id", "held_out", "coded.*"
    )
    encoded = as_table(encoded.withColumn("row", F.monotonically_increasing_id()))

    untrained = GruNetwork.from_counts(
        shape, np.r_[n_ends + SMOOTHING, vocabulary.masses[1:]]
    )
    n_shards = math.ceil(n_tokens / shard_tokens)
    network = _train(encoded.filter(~F.col("held_out")), untrained, n_shards, rate)

    scored = encoded.withColumns(
        {
            "n_tokens": (F.octet_length("symbols") / 2).cast("bigint"),
            "log_symbols": _log_likelihood(network, "symbols"),
        }
    )
    scored = scored.join(_aggregate_unlisted_words(encoded, counts), "row", "left")
    log_counts = (
        F.col("log_counts") + F.col("more_logs") + math.log10(n_ends + SMOOTHING)
    )
    log_total = math.log10(n_tokens + SMOOTHING * (n_words + 1))
    score = F.col("log_symbols") + F.col("log_shares") + F.col("more_logs")
    return scored.fillna(0, ["more_known", "more_logs"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("more_known") + int(n_ends > 0)).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    return score_documents(read_documents(spark, data_dir), assign_fold(10) == 0)
