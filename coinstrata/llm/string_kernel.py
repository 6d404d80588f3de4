"""An SVM for words and phrases, using a subsequence kernel and the Nyström approximation.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002): two words are
similar if they share character subsequences, with a decay factor for each skipped character, so
``idxiot`` stays close to ``idiot``. The SVM is fitted in the span of a few landmark words. Its
decision function is a weighted sum of kernels with those landmarks, which reduces to one weight
per subsequence, so the cost of scoring a word is independent of the number of landmarks.

A phrase is treated as a word containing spaces, so subsequences can cross word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinstrata.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    string_bytes,
    to_lists,
    to_offsets,
)
from coinstrata.llm.windows import remaining_word_counts, join_window_words
from coinstrata.llm.words import Words

# The bias term, and therefore the score of a word with no similarity to any landmark.
NEGATIVE_MARGIN = -1.0

# A cheap upper bound replaces the exact score when the bound is at or below this threshold.
_SETTLED = -0.5
# Generous tolerance for rounding errors that could put the upper bound below the exact score.
_ROUNDING = 1e-3
# The margin that a positive word must keep when a character is inserted into it.
_INSERTION_MARGIN = 0.5
_FEATURE_BITS = 22
_WORD_BATCH_SIZE = 4096
_SPACES_AT_ONCE = 16384
_NEWTON_STEPS = 25
# Placeholder for any inserted character. No landmark contains it, so it carries no weight.
_FOREIGN = "\0"


class _SparseVectors(NamedTuple):
    """Sparse unit vectors in COO format, one per word, sorted by word and feature."""

    words: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _chunks[A: (pa.Array, np.ndarray)](
    words: A, size: int = _WORD_BATCH_SIZE
) -> Iterator[A]:
    return (words[start : start + size] for start in range(0, len(words), size))


def _code_points(words: pa.Array, padding: int = 0) -> np.ndarray:
    """Return the code points of the words, each wrapped in spaces, plus ``padding`` spaces."""
    delimited = pc.binary_join_element_wise(" ", words, " ", "")
    text = string_bytes(delimited)[0].tobytes().decode() + " " * padding
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _features(
    hashes: np.ndarray, pattern: tuple[int, ...], num_starts: int
) -> np.ndarray:
    """Return a gap pattern's feature hashes at each of the first ``num_starts`` positions."""
    parts = (
        hashes[slot, pos : pos + num_starts] for slot, pos in enumerate((0, *pattern))
    )
    return reduce(np.bitwise_xor, parts)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Counts common subsequences of the given ``lengths``, with up to ``max_skipped`` skips.

    Word boundaries count as characters. Subsequences are identified by a 22-bit hash.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_skipped: int = 2
    decay: float = 0.8

    @property
    def patterns(self) -> list[tuple[int, ...]]:
        """All gap patterns, as offsets of a subsequence's remaining characters from its first."""
        return [
            pattern
            for length in self.lengths
            for pattern in combinations(range(1, length + self.max_skipped), length - 1)
        ]

    @property
    def reach(self) -> int:
        """The maximum distance between a subsequence's first and last characters."""
        return max(self.lengths) + self.max_skipped - 1

    def weight(self, pattern: tuple[int, ...]) -> np.float32:
        """Return the decayed weight of a subsequence with this gap pattern."""
        return np.float32(self.decay ** (pattern[-1] - len(pattern)))

    def least_lengths(self, max_chars: int) -> np.ndarray:
        """Return lower bounds on a word's vector norm, indexed by character count from 0."""
        spans = np.array([pattern[-1] for pattern in self.patterns])
        weights = np.array([self.weight(pattern) for pattern in self.patterns])
        counts = np.maximum(np.arange(max_chars + 1)[:, None] - spans, 0)
        return np.sqrt(np.maximum(counts @ weights**2, 1e-9))

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Return character hashes per subsequence slot, hashing each distinct character once."""
        num_slots = max(self.lengths)
        counts = np.bincount(codes.ravel())
        alphabet = np.flatnonzero(counts)
        table = np.zeros((num_slots, len(counts)), np.int32)
        for slot in range(num_slots):
            table[slot, alphabet] = (
                mix64(alphabet * num_slots + slot) >> 64 - _FEATURE_BITS
            )
        return table.take(codes, axis=1)

    def occurrences(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return features and weights, indexed by gap pattern and position, and word offsets."""
        offsets = to_offsets(pc.utf8_length(words).to_numpy() + 2)
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            offsets[-1]
        )
        in_bounds = (remaining_chars > np.arange(self.reach + 1)[:, None]).astype(
            np.float32
        )
        hashes = self.hashes(_code_points(words, self.reach))

        patterns = self.patterns
        features = np.empty((len(patterns), len(remaining_chars)), np.int32)
        weights = np.empty(features.shape, np.float32)
        for row, pattern in enumerate(patterns):
            features[row] = _features(hashes, pattern, len(remaining_chars))
            weights[row] = in_bounds[pattern[-1]] * self.weight(pattern)
        return features, weights, offsets

    def vectors(self, words: pa.Array) -> _SparseVectors:
        """Map words to L2-normalized vectors in the kernel's feature space."""
        features, weights, offsets = self.occurrences(words)
        keys = (parent_indices(offsets) << _FEATURE_BITS | features)[weights > 0]
        order = np.argsort(keys)
        run_starts = run_offsets(keys[order])[:-1]
        values = np.add.reduceat(weights[weights > 0][order], run_starts)
        word_indices, features = np.divmod(keys[order[run_starts]], 1 << _FEATURE_BITS)
        norms = np.sqrt(np.bincount(word_indices, values * values))
        return _SparseVectors(word_indices, features, values / norms[word_indices])

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix, with values from 0 to 1."""
        basis = self.vectors(landmarks)
        basis = _SparseVectors(
            *(column[np.argsort(basis.features, kind="stable")] for column in basis)
        )
        blocks = []
        for chunk in _chunks(words, _WORD_BATCH_SIZE // 8):
            vectors = self.vectors(chunk)
            starts = np.searchsorted(basis.features, vectors.features)
            match_counts = (
                np.searchsorted(basis.features, vectors.features, side="right") - starts
            )
            matches = concat_ranges(starts, match_counts)
            cells = (
                np.repeat(vectors.words * len(landmarks), match_counts)
                + basis.words[matches]
            )
            products = np.repeat(vectors.values, match_counts) * basis.values[matches]
            block = np.bincount(cells, products, len(chunk) * len(landmarks))
            blocks.append(block.reshape(len(chunk), -1).astype(np.float32))
        return np.vstack(blocks)


class WordClassifier:
    """An SVM with the decision function ``sum(coefficient * kernel(word, landmark)) - 1``."""

    def __init__(
        self, kernel: SubsequenceKernel, landmarks: pa.Array, coefficients: np.ndarray
    ):
        self.kernel = kernel
        self.landmarks = landmarks
        self.coefficients = coefficients
        basis = kernel.vectors(landmarks)
        self._weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        np.add.at(
            self._weights, basis.features, basis.values * coefficients[basis.words]
        )

    def __reduce__(self):
        return WordClassifier, (self.kernel, self.landmarks, self.coefficients)

    def _decide(self, words: pa.Array) -> np.ndarray:
        features, weights, offsets = self.kernel.occurrences(words)
        products = np.add.reduceat(
            (self._weights.take(features) * weights).sum(0), offsets[:-1]
        )
        # Repeated subsequences only increase the norm, so this gives an upper bound on the score.
        min_norms = np.sqrt(np.add.reduceat((weights * weights).sum(0), offsets[:-1]))
        scores = np.maximum(products, 0) / min_norms
        candidates = np.flatnonzero(scores + NEGATIVE_MARGIN > _SETTLED)
        vecs = self.kernel.vectors(words.take(candidates))
        scores[candidates] = np.bincount(
            vecs.words, self._weights[vecs.features] * vecs.values
        )
        return scores + NEGATIVE_MARGIN

    def decide(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision score: 1 or more if clearly positive, and never below -1."""
        return np.concatenate([np.empty(0), *map(self._decide, _chunks(words))])

    def _products_within(self, words: pa.Array) -> np.ndarray:
        """Compute dot products over within-word subsequences, once per distinct word.

        Words are batched by length, since equal-length words share the same gap pattern positions.
        """
        kernel = self.kernel
        encoded = words.dictionary_encode()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy() + 2
        products = np.zeros(len(lengths))
        for length in np.unique(lengths):
            for chunk in _chunks(np.flatnonzero(lengths == length)):
                codes = _code_points(encoded.dictionary.take(chunk)).reshape(-1, length)
                hashes = kernel.hashes(codes.T)
                for pattern in kernel.patterns:
                    features = _features(hashes, pattern, max(length - pattern[-1], 0))
                    products[chunk] += self._weights.take(features).sum(
                        0
                    ) * kernel.weight(pattern)
        return products[encoded.indices.to_numpy()]

    def _products_across(self, words: pa.Array, widths: np.ndarray) -> np.ndarray:
        """Compute dot products over subsequences that start in a word and cross the next space.

        Row ``n`` holds each word's sum over those ending at most ``n`` characters past that space.
        """
        max_span = self.kernel.reach
        text = pc.binary_join(to_lists(words, np.array([0, len(words)])), " ")
        boundary_positions = (
            np.cumsum(widths) + np.arange(1 - max_span, max_span)[:, None]
        )
        hashes = self.kernel.hashes(
            _code_points(text, max_span).take(boundary_positions)
        )
        in_word = (np.arange(max_span - 1, 0, -1)[:, None] <= widths).astype(np.float32)
        products = np.zeros((max_span, len(words)), np.float32)
        for pattern in self.kernel.patterns:
            span = pattern[-1]
            terms = self._weights.take(
                _features(hashes[:, max_span - span :], pattern, span - 1)
            )
            terms *= self.kernel.weight(pattern)
            terms *= in_word[max_span - span :]
            products[1:span] += terms
        for row in range(1, max_span):
            products[row] += products[row - 1]
        return products

    def _window_bounds(
        self, words: pa.Array, intra_word: np.ndarray, max_words: int
    ) -> np.ndarray:
        """Compute the ``_decide`` upper bound for every window, by size (from 2) and start word.

        Each subsequence lies within one word (summed in ``intra_word``) or crosses a space.
        """
        kernel = self.kernel
        widths = pc.utf8_length(words).to_numpy() + 1
        cross_word = self._products_across(words, widths)
        space_offsets = to_offsets(widths)
        min_norms = kernel.least_lengths(max_words * widths.max() + 1)
        bounds = np.zeros((max_words - 1, len(words)))
        sums = intra_word
        for size in range(2, min(max_words, len(words)) + 1):
            # Each window is its first word followed by a tail window of ``size - 1`` words.
            count = len(words) - size + 1
            tail_widths = space_offsets[size:] - space_offsets[1 : count + 1]
            cross_terms = cross_word[
                np.minimum(tail_widths, kernel.reach - 1), np.arange(count)
            ]
            sums = intra_word[:count] + cross_terms + sums[1:]
            bounds[size - 2, :count] = (
                sums / min_norms[widths[:count] + tail_widths + 1]
            )
        return bounds + NEGATIVE_MARGIN

    def _unclear_windows(
        self, words: Words, max_words: int, floors: np.ndarray
    ) -> np.ndarray:
        """Flag windows whose bound exceeds their text's floor, by size (from 2) and start word."""
        thresholds = np.repeat(
            np.maximum(floors - _ROUNDING, _SETTLED), np.diff(words.offsets)
        )
        intra_word = self._products_within(words.values)
        is_candidate = np.zeros((max_words - 1, len(words.values)), bool)
        for start in range(0, len(words.values), _SPACES_AT_ONCE):
            stop = start + _SPACES_AT_ONCE
            batch = slice(start, stop + max_words - 1)
            bounds = self._window_bounds(
                words.values[batch], intra_word[batch], max_words
            )
            is_candidate[:, start:stop] = (
                bounds[:, :_SPACES_AT_ONCE] > thresholds[start:stop]
            )
        return is_candidate

    def decide_windows(
        self, words: Words, max_words: int, floors: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, start word indices, scores) for each window size from 2 to ``max_words``.

        Every window is evaluated, but those that are provably negative or provably below their
        text's threshold in ``floors`` are pruned from the output.
        """
        floors = np.full(len(words.offsets) - 1, _SETTLED) if floors is None else floors
        is_candidate = self._unclear_windows(words, max_words, floors)
        remaining_words = remaining_word_counts(words)
        for size, mask in enumerate(is_candidate, 2):
            starts = np.flatnonzero(mask & (remaining_words >= size))
            windows = join_window_words(words, starts, size).dictionary_encode()
            yield size, starts, self.decide(windows.dictionary)[
                windows.indices.to_numpy()
            ]


def _minimize_squared_hinge(
    samples: np.ndarray, margins: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit weights to signed margins by damped Newton steps on L2-regularized squared hinge loss."""
    signs = np.sign(margins)
    targets = margins - NEGATIVE_MARGIN

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, signs * (targets - samples @ weights))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ hinge_losses(weights) ** 2

    weights = np.zeros(samples.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = hinge_losses(weights) > 0
        scales = np.sqrt(2 * costs[is_support])
        scaled = samples[is_support] * scales[:, None]
        hessian = np.eye(len(weights)) + scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, (scales * targets[is_support]) @ scaled) - weights
        )
        if np.abs(step).max() < 1e-2:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(5)), key=objective
        )
    return weights


def fit_on_landmarks(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    words: pa.Array,
    margins: np.ndarray,
    costs: np.ndarray,
) -> WordClassifier:
    """Fit the SVM on Nyström features: the whitened word-by-landmark kernel matrix."""
    eigvals, eigvecs = np.linalg.eigh(kernel.matrix(landmarks, landmarks).astype(float))
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    weights = _minimize_squared_hinge(
        kernel.matrix(words, landmarks) @ whitening, margins, costs
    )
    return WordClassifier(kernel, landmarks, whitening @ weights)


def _with_insertions(words: pa.Table, characters: str) -> pa.Table:
    """Generate all ``word`` variants with one of ``characters`` inserted, preserving ``count``."""
    variants = [
        {
            "word": row["word"][:pos] + character + row["word"][pos:],
            "count": row["count"],
        }
        for row in words.to_pylist()
        for pos in range(1, len(row["word"]))
        for character in characters
    ]
    return pa.Table.from_pylist(variants, words.schema)


def fit_word_classifier(
    positives: pa.Table,
    negatives: pa.Table,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    max_landmarks: int = 768,
    cost: float = 4.0,
    refits: int = 4,
    negatives_per_fit: int = 1000,
    also_inserted: str = "",
) -> WordClassifier:
    """Train a binary classifier on two tables of ``word`` and ``count``.

    The most frequent positives are augmented with single-character insertions, which shifts weight
    to gapped subsequences. Negatives far outnumber positives and most are easy, so each refit uses
    hard negative mining: it adds the highest-scoring negatives to the training set, and the hardest
    to the landmarks. ``also_inserted`` lists specific characters, such as a space, to insert in
    addition to the generic placeholder. Without positives, every word is classified as negative.
    """
    if not len(positives):
        return WordClassifier(kernel, pa.array([], pa.string()), np.empty(0))
    by_count = [("count", "descending"), ("word", "ascending")]
    positives, landmark_ids = positives.sort_by(by_count), np.arange(
        min(len(positives), max_landmarks // 3)
    )
    augmented = _with_insertions(
        positives[: len(landmark_ids)], _FOREIGN + also_inserted
    )
    tables = positives, augmented, negatives.sort_by(by_count)
    words = pa.concat_arrays([table["word"].combine_chunks() for table in tables])
    costs = cost * np.log2(
        1 + np.concatenate([table["count"].to_numpy() for table in tables])
    )
    margins = np.repeat(
        [1.0, _INSERTION_MARGIN, NEGATIVE_MARGIN], list(map(len, tables))
    )

    train_ids = np.arange(len(words))[: (margins > 0).sum() + negatives_per_fit]
    landmarks_per_fit = (max_landmarks - len(landmark_ids)) // refits

    def fit() -> WordClassifier:
        train_data = words.take(train_ids), margins[train_ids], costs[train_ids]
        return fit_on_landmarks(kernel, words.take(landmark_ids), *train_data)

    classifier = fit()
    for _ in range(refits):
        scores = classifier.decide(words)
        hard_ids = np.flatnonzero((margins < 0) & (scores > NEGATIVE_MARGIN))
        hard_ids = hard_ids[np.argsort(-scores[hard_ids], kind="stable")]
        train_ids = np.append(
            train_ids, hard_ids[~np.isin(hard_ids, train_ids)][:negatives_per_fit]
        )
        landmark_ids = np.append(
            landmark_ids, hard_ids[~np.isin(hard_ids, landmark_ids)][:landmarks_per_fit]
        )
        classifier = fit()
    return classifier
