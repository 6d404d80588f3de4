"""Detect licences in texts using a positional index of each template's rarest words.

For each template, the index stores the positions of the words with the highest inverse document
frequency (IDF). A text's occurrences of those words are looked up, and each posting implies a start
position for its template. Where enough postings agree on a start, the passage is verified: it must
contain the template's key phrases and match most of its IDF weight in the right order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
    to_structs,
)
from coinstrata.llm.corpus import read_documents
from coinstrata.llm.licence_notices import NAMES, NOTICES, Notice
from coinstrata.llm.tasks import map_texts, share, map_text_partitions
from coinstrata.llm.words import NOT_ALPHANUMERIC, Words, split_words

MIN_COVERAGE = 0.75
# Mentioning a licence by name does not mean that it applies.
NAME_SCORE = 0.5

# Index a quarter of each template's words, but at least this many.
_MIN_INDEXED_WORDS = 4
# Inserted or deleted words may shift the rest of a notice by up to this many positions.
_MAX_SHIFT = 6
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_name": pa.bool_(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = (
    "struct<n_words bigint, matches array<struct<"
    "label string, is_name boolean, first_word bigint, last_word bigint, score double>>>"
)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


class _Template(NamedTuple):
    label: str
    is_name: bool
    codes: list[int]
    key_phrases: list[list[int]]


class _TemplateMatch(NamedTuple):
    text: int
    first: int
    last: int
    weight: float
    template: int


def _has_phrase(passage: list[int], phrase: list[int]) -> bool:
    starts = (pos for pos, code in enumerate(passage) if code == phrase[0])
    return any(passage[start : start + len(phrase)] == phrase for start in starts)


class LicenceIndex:
    """Licence templates encoded as word codes, with a positional index of their rarest words."""

    def __init__(
        self,
        names: Mapping[str, str],
        notices: Sequence[Notice],
        vocabulary: pa.Array,
        idf: np.ndarray,
    ):
        def encode(*phrases: str) -> list[list[int]]:
            words = _tokenize(pa.array(phrases, pa.string()))
            codes = words.codes(vocabulary).tolist()
            return [codes[start:end] for start, end in pairwise(words.offsets)]

        self.vocabulary, self.rarity = vocabulary, idf
        self.templates = [
            *(
                _Template(label, True, *encode(name), encode(name))
                for name, label in names.items()
            ),
            *(
                _Template(label, False, *encode(text), encode(*keys))
                for label, text, keys in notices
            ),
        ]
        postings = []
        for template_id, template in enumerate(self.templates):
            rarest_first = np.argsort(-idf[template.codes], kind="stable")
            indexed_positions = rarest_first[
                : max(_MIN_INDEXED_WORDS, len(rarest_first) // 4)
            ]
            postings += [
                (template.codes[pos], template_id, pos) for pos in indexed_positions
            ]
        self.postings = np.array(sorted(postings), np.int64).reshape(-1, 3).T

        # A template consisting of a single key phrase must match all its postings with no shift.
        self.is_exact = np.array(
            [keys == [codes] for _, _, codes, keys in self.templates], bool
        )
        n_postings = np.bincount(self.postings[1])
        self.needed = np.where(self.is_exact, n_postings, (n_postings + 1) // 2)
        self.shifts = np.where(self.is_exact, 0, _MAX_SHIFT)
        self.weights = [float(idf[template.codes].sum()) for template in self.templates]

    def _candidates(
        self, words: Words, codes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text id, template id, min start, max start) wherever enough postings agree."""
        positions = np.flatnonzero(np.isin(codes, self.postings[0], kind="table"))
        posting_starts = np.searchsorted(self.postings[0], codes[positions])
        sizes = (
            np.searchsorted(self.postings[0], codes[positions], side="right")
            - posting_starts
        )
        _, template_ids, template_positions = self.postings[
            :, concat_ranges(posting_starts, sizes)
        ]
        positions = np.repeat(positions, sizes)
        text_ids = words.text_of(positions)
        starts = positions - template_positions
        order = np.lexsort((starts, template_ids, text_ids))
        text_ids = text_ids[order]
        template_ids = template_ids[order]
        starts = starts[order]
        cluster_ids = np.cumsum(np.diff(starts, prepend=0) > self.shifts[template_ids])
        offsets = run_offsets(text_ids, template_ids, cluster_ids)
        has_enough_hits = np.diff(offsets) >= self.needed[template_ids[offsets[:-1]]]
        first_idx = offsets[:-1][has_enough_hits]
        last_idx = offsets[1:][has_enough_hits] - 1
        columns = (
            text_ids[first_idx],
            template_ids[first_idx],
            starts[first_idx],
            starts[last_idx],
        )
        return zip(*(column.tolist() for column in columns))

    def _verify(
        self, template_id: int, passage: list[int]
    ) -> tuple[int, int, float] | None:
        """Return the first and last matched positions and matched weight, or None if no match."""
        template = self.templates[template_id]
        if not all(_has_phrase(passage, phrase) for phrase in template.key_phrases):
            return None
        if self.is_exact[template_id]:
            return 0, len(passage) - 1, self.weights[template_id]
        matcher = SequenceMatcher(None, template.codes, passage, autojunk=False)
        blocks = matcher.get_matching_blocks()[:-1]
        matched = [
            code
            for start, _, size in blocks
            for code in template.codes[start : start + size]
        ]
        weight = float(self.rarity[matched].sum())
        if weight < MIN_COVERAGE * self.weights[template_id]:
            return None
        return blocks[0].b, blocks[-1].b + blocks[-1].size - 1, weight

    def _without_overlaps(self, matches: list[_TemplateMatch]) -> list[_TemplateMatch]:
        """Keep the higher-weight notice when two overlap by more than half of the shorter one."""
        names, notices = [], []
        for match in sorted(matches):
            if self.templates[match.template].is_name:
                names.append(match)
                continue
            if notices:
                previous = notices[-1]
                overlap = min(previous.last, match.last) - match.first + 1
                if (
                    2 * overlap
                    > min(previous.last - previous.first, match.last - match.first) + 1
                ):
                    match = max(notices.pop(), match, key=lambda notice: notice.weight)
            notices.append(match)
        return sorted(names + notices)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and its matches, ordered by start position."""
        words = _tokenize(texts)
        codes, offsets, matches = (
            words.codes(self.vocabulary),
            words.offsets.tolist(),
            [],
        )
        for text_id, template_id, min_start, max_start in self._candidates(
            words, codes
        ):
            shift = int(self.shifts[template_id])
            length = len(self.templates[template_id].codes)
            start = max(min_start - shift, offsets[text_id])
            end = min(max_start + length + shift, offsets[text_id + 1])
            if verified := self._verify(template_id, codes[start:end].tolist()):
                first, last, weight = verified
                matches.append(
                    _TemplateMatch(
                        text_id, start + first, start + last, weight, template_id
                    )
                )

        matches, rows = self._without_overlaps(matches), []
        for text_id, first, last, weight, template_id in matches:
            label, is_name, _, _ = self.templates[template_id]
            score = (
                NAME_SCORE if is_name else min(1.0, weight / self.weights[template_id])
            )
            rows.append(
                (
                    label,
                    is_name,
                    first - offsets[text_id],
                    last - offsets[text_id],
                    score,
                )
            )
        match_offsets = np.searchsorted(
            [match.text for match in matches], np.arange(len(offsets))
        )
        match_lists = to_lists(pa.array(rows, _MATCH_TYPE), match_offsets)
        return to_structs(n_words=np.diff(words.offsets), matches=match_lists)


def _compute_idf(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's smoothed inverse document frequency over all documents."""
    vocab_size = len(vocabulary)

    def count_documents(text_batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for texts in text_batches:
            words = _tokenize(texts)
            codes = words.codes(vocabulary)
            pairs = np.unique(
                (parent_indices(words.offsets) * vocab_size + codes)[codes >= 0]
            )
            counts += np.append(
                np.bincount(pairs % vocab_size, minlength=vocab_size), len(texts)
            )
        yield pa.record_batch(
            {"code": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_text_partitions(
        documents, count_documents, "code bigint, count bigint"
    )
    codes, totals = partial_counts.groupBy("code").sum("count").toArrow().columns
    counts = np.bincount(codes.to_numpy(), totals.to_numpy(), vocab_size + 1)
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


def scan_licences(
    documents: DataFrame,
    names: Mapping[str, str] = NAMES,
    notices: Sequence[Notice] = NOTICES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and an array of licence ``matches`` for every row.

    A match has a ``label``, zero-based ``first_word`` and ``last_word`` positions, and a ``score``,
    the fraction of the notice's weight that matched. ``is_name`` marks an occurrence of one of the
    ``names``. Words are ASCII-lowercased runs of digits, letters and non-ASCII characters.
    A null text has no words, duplicate rows each produce an output row, and other columns are
    ignored.
    """
    phrases = [
        *names,
        *(phrase for _, text, keys in notices for phrase in (text, *keys)),
    ]
    vocabulary = _tokenize(pa.array(phrases, pa.string())).values.unique()
    index = LicenceIndex(
        names, notices, vocabulary, _compute_idf(documents, vocabulary)
    )
    shared = share(documents.sparkSession, index)
    scanned = map_texts("text", lambda texts: shared.value.scan(texts), _SCAN_SCHEMA)
    return documents.select("doc_id", scanned.alias("scanned")).select(
        "doc_id", "scanned.*"
    )


def summarize_licences(scanned: DataFrame) -> DataFrame:
    """Flatten each ``scan_licences`` row into name-match statistics, labels and the top score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    name_matches = F.filter(matches, lambda match: match["is_name"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences whose name or notice it contains."""
    return summarize_licences(scan_licences(read_documents(spark, data_dir)))
