"""Detect benchmark items in training documents, including edited or paraphrased copies.

Word n-grams that are rare in the corpus serve as seeds, the join keys between passages and items.
When two seeds occur about as far apart as they do in an item, word-level Smith-Waterman alignment
scores the passage against that item. The join runs map-side, in the tasks that read the texts.

Items too short for seeding are matched exactly. In scripts without spaces, each character is a word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.arrays import (
    HashTable,
    concat_ranges,
    run_offsets,
    mix64,
    to_lists,
    to_offsets,
    to_structs,
)
from coinstrata.llm.corpus import read_corpus, read_documents, exclude_rows
from coinstrata.llm.tasks import map_texts, share, map_text_partitions
from coinstrata.llm.words import NOT_ALPHANUMERIC, Words, normalize_text, split_words

# Items are broadcast in shards of about this size, and each shard scans the whole corpus.
SHARD_BYTES = 8 * 1024**2

# Approximate number of seed-to-item matches that a task materializes per batch.
_MEETINGS_AT_ONCE = 500_000
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
)
_LEAKS_SCHEMA = (
    "array<struct<item_id bigint, alignment_score bigint, similarity double,"
    " first_word bigint, last_word bigint>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Seeding parameters and match thresholds for leak detection.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion.
    """

    seed_words: int = 2
    # An n-gram is rare if its expected hits per corpus word, estimated from word frequencies, are
    # at most this value. The rarer of two adjacent n-grams is always a seed, so that seeds cover
    # every part of an item.
    rare_share: float = 1e-6
    # Seeds are clustered if insertions or deletions shift them by at most this many words.
    max_shift: int = 8
    # A passage matches if it reaches this fraction of the item's self-alignment score ...
    min_similarity: float = 0.4
    # ... or the score of this many consecutive matching words.
    enough_words: int = 13
    # Scores below that of this many consecutive words are noise; shorter items must match exactly.
    min_words: int = 6

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score needed to match an item of this many words."""
        similarity_words = self.min_similarity * item_length
        return _MATCH * min(
            item_length, max(self.min_words, min(similarity_words, self.enough_words))
        )


def _best_alignment_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end index in each sequence."""
    gap_penalties = _GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item.tolist(), 1):
        diagonal_scores = row[:-1] + np.where(passage == word, _MATCH, _MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + _GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last index in ``passage``.

    Only one row of the score matrix is stored; the start is found by aligning back from the end.
    """
    score, item_end, passage_end = _best_alignment_end(item, passage)
    length = _best_alignment_end(item[:item_end][::-1], passage[:passage_end][::-1])[2]
    return score, passage_end - length, passage_end - 1


def _tokenize(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(
        normalize_text(texts), _UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    return split_words(spaced, NOT_ALPHANUMERIC)


def _ngrams(
    codes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram positions and hashes, skipping any that span texts or have unknown words."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
    positions = np.flatnonzero((remaining >= n) & (codes >= 0))
    for shift in range(1, n):
        positions = positions[codes[positions + shift] >= 0]
    hashes = np.zeros(len(positions), np.uint64)
    for shift in range(n):
        hashes = mix64(hashes ^ codes[positions + shift].view(np.uint64))
    return positions, hashes


class _ItemIndex:
    """Index of each item's word codes and the first position of each of its n-grams."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        words = _tokenize(items["text"].combine_chunks())
        self.rules = rules
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.values.unique()
        self.codes = words.codes(self.vocabulary)
        self.offsets = words.offsets
        positions, hashes = _ngrams(self.codes, self.offsets, rules.seed_words)
        hashes, ngrams = np.unique(hashes, return_inverse=True)
        self.table = HashTable(hashes)
        self.n_ngrams = len(hashes)
        item_indices = words.text_of(positions)
        _, first_indices = np.unique(
            item_indices * len(hashes) + ngrams, return_index=True
        )
        postings = np.stack(
            [ngrams, item_indices, positions - self.offsets[item_indices]]
        )
        self.postings = postings[:, first_indices].astype(np.int32)
        lengths = np.unique(np.diff(self.offsets)).tolist()
        self.short = {
            n: self._whole_items(n) for n in lengths if 0 < n < rules.min_words
        }

    def _whole_items(self, length: int) -> tuple[HashTable, np.ndarray, np.ndarray]:
        """Index items of this length as a hash table, items grouped by hash, and group offsets."""
        items = np.flatnonzero(np.diff(self.offsets) == length)
        lengths = np.full(len(items), length)
        codes = self.codes[concat_ranges(self.offsets[items], lengths)]
        _, hashes = _ngrams(codes, to_offsets(lengths), length)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        return HashTable(unique_hashes), items[np.argsort(hashes)], to_offsets(counts)

    def keep_rare(self, frequencies: np.ndarray) -> None:
        """Filter the postings to seeds, given each vocabulary word's relative corpus frequency.

        Rarity is estimated from word frequencies rather than the n-gram's own corpus count, so
        heavily duplicated passages are still detected.
        """
        ngrams, items, item_positions = self.postings
        hit_rate = np.bincount(ngrams)[ngrams].astype(float)
        for shift in range(self.rules.seed_words):
            hit_rate *= frequencies[
                self.codes[self.offsets[items] + item_positions + shift]
            ]
        order = np.lexsort((item_positions, items))
        left, right = order[:-1], order[1:]
        rarer = np.where(hit_rate[left] <= hit_rate[right], left, right)
        is_seed = hit_rate <= self.rules.rare_share
        is_seed[rarer[items[left] == items[right]]] = True
        self.postings = self.postings[:, is_seed]

    def meetings(
        self, words: Words, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Join texts to items on seeds, yielding seed positions, items and implied item starts.

        Results are batched on item boundaries, since many items and texts may share a phrase.
        """
        positions, hashes = _ngrams(codes, words.offsets, self.rules.seed_words)
        entries = self.table.find(hashes)
        positions = positions[entries >= 0]
        entries = entries[entries >= 0]
        positions = positions[np.argsort(entries)]
        hits = np.bincount(entries, minlength=self.n_ngrams)
        hit_offsets = to_offsets(hits)
        matched = self.postings[:, hits[self.postings[0]] > 0]
        item_starts = run_offsets(matched[1])[:-1]
        batch_ids = to_offsets(hits[matched[0]])[item_starts] // _MEETINGS_AT_ONCE
        for ngrams, items, item_positions in np.hsplit(
            matched, item_starts[run_offsets(batch_ids)[1:-1]]
        ):
            counts = hits[ngrams]
            seeds = positions[concat_ranges(hit_offsets[ngrams], counts)]
            yield seeds, np.repeat(items, counts), seeds - np.repeat(
                item_positions, counts
            )

    def _candidates(self, words: Words, codes: np.ndarray) -> Iterator[tuple]:
        """Yield the text, item and word range for each cluster of at least two seeds."""
        for positions, items, diagonals in self.meetings(words, codes):
            texts = words.text_of(positions)
            order = np.lexsort((diagonals, items, texts))
            texts = texts[order]
            items = items[order]
            diagonals = diagonals[order]
            band_ids = np.cumsum(np.diff(diagonals, prepend=0) > self.rules.max_shift)
            offsets = run_offsets(texts, items, band_ids)
            is_candidate = np.diff(offsets) > 1
            first_seeds = offsets[:-1][is_candidate]
            last_seeds = offsets[1:][is_candidate] - 1
            texts = texts[first_seeds]
            items = items[first_seeds]
            lengths = np.diff(self.offsets)[items]
            starts = np.maximum(diagonals[first_seeds] - lengths, words.offsets[texts])
            ends = np.minimum(
                diagonals[last_seeds] + 2 * lengths, words.offsets[texts + 1]
            )
            yield from zip(
                texts.tolist(), items.tolist(), starts.tolist(), ends.tolist()
            )

    def _whole_copies(self, words: Words, codes: np.ndarray) -> Iterator[tuple]:
        """Yield the text, item and word range of each short item's first exact match per text."""
        for length, (table, items, offsets) in self.short.items():
            positions, hashes = _ngrams(codes, words.offsets, length)
            entries = table.find(hashes)
            positions = positions[entries >= 0]
            entries = entries[entries >= 0]
            texts = words.text_of(positions)
            _, first_indices = np.unique(
                texts * len(offsets) + entries, return_index=True
            )
            for text, entry, start in np.stack([texts, entries, positions], 1)[
                first_indices
            ].tolist():
                for item in items[offsets[entry] : offsets[entry + 1]].tolist():
                    yield text, item, start, start + length

    def search(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match of every item found in it."""
        words = _tokenize(texts)
        codes = words.codes(self.vocabulary)
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        candidates = chain(
            self._whole_copies(words, codes), self._candidates(words, codes)
        )
        for text, item, start, end in candidates:
            item_codes = self.codes[self.offsets[item] : self.offsets[item + 1]]
            passage = codes[start:end]
            min_score = self.rules.needed_score(len(item_codes))
            if _MATCH * np.isin(item_codes, passage).sum() < min_score:
                continue
            score, first, last = smith_waterman(item_codes, passage)
            if score >= min_score and score > best_matches.get((text, item), (0,))[0]:
                best_matches[text, item] = score, start + first, start + last

        rows = np.array(
            sorted(key + match for key, match in best_matches.items()), np.int64
        )
        text_indices, items, scores, first_positions, last_positions = rows.reshape(
            -1, 5
        ).T
        leaks = to_structs(
            item_id=self.item_ids.take(items),
            alignment_score=scores,
            similarity=scores / (_MATCH * np.diff(self.offsets)[items]),
            first_word=first_positions - words.offsets[text_indices],
            last_word=last_positions - words.offsets[text_indices],
        )
        return to_lists(leaks, np.searchsorted(text_indices, np.arange(len(texts) + 1)))


def _word_frequencies(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the relative corpus frequency of each word in ``vocabulary``."""
    broadcast = share(documents.sparkSession, vocabulary)
    size = len(vocabulary) + 1

    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for texts in batches:
            counts += np.bincount(
                _tokenize(texts).codes(broadcast.value) + 1, minlength=size
            )
        yield pa.record_batch(
            {"code": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_text_partitions(
        documents, count_words, "code bigint, count bigint"
    )
    codes, totals = partial_counts.groupBy("code").sum("count").toArrow().columns
    counts = np.bincount(codes.to_numpy(), totals.to_numpy(), size) + 1
    return counts[1:] / counts.sum()


def _search_shard(documents: DataFrame, items: pa.Table, rules: LeakRules) -> Column:
    index = _ItemIndex(items, rules)
    index.keep_rare(_word_frequencies(documents, index.vocabulary))
    broadcast = share(documents.sparkSession, index)
    return map_texts("text", lambda texts: broadcast.value.search(texts), _LEAKS_SCHEMA)


def _search_shards(
    documents: DataFrame, items: DataFrame, rules: LeakRules, shard_bytes: int
) -> Iterator[Column]:
    """Yield one array column per item shard, holding each document's matches in that shard."""
    text = F.make_valid_utf8("text").alias("text")
    items = (
        items.select(F.col("item_id").cast("bigint"), text)
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    for shard_id in range(n_shards):
        yield _search_shard(documents, items.filter(shard == shard_id).toArrow(), rules)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and matching item (``item_id``, ``text``).

    Each row has both ids and the best match's ``alignment_score``, ``similarity`` (1 if verbatim)
    and zero-based ``first_word`` and ``last_word``; ties go to the earliest match. Words are
    case-insensitive runs of letters and digits, or single characters in scripts without spaces.
    Items shorter than ``min_words`` words are reported on any exact match, however common they are.
    Null texts never match. Items are deduplicated, duplicate documents are reported separately,
    and other columns are ignored.
    """
    leak_columns = _search_shards(documents, items, rules, shard_bytes)
    shard_results = (
        documents.select("doc_id", F.inline(leaks)) for leaks in leak_columns
    )
    return reduce(DataFrame.union, shard_results)


def drop_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows that match any item, preserving all columns.

    Each row is evaluated on its own text, even if ids are null or duplicated. With a single item
    shard this is a plain filter, so no text is shuffled regardless of how many rows are dropped.
    """
    first_leaks, *other_leaks = _search_shards(documents, items, rules, shard_bytes)
    filtered = documents.filter(F.size(first_leaks) == 0)
    contaminated = [documents.filter(F.size(leaks) > 0) for leaks in other_leaks]
    return (
        exclude_rows(filtered, reduce(DataFrame.union, contaminated))
        if contaminated
        else filtered
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain a benchmark item, with each match's position and similarity."""
    return find_leaks(
        read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
