"""Sliding windows of consecutive words (word n-grams) over a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinstrata.llm.arrays import (
    concat_ranges,
    row_sums,
    mix64,
    string_bytes,
    to_lists,
    to_offsets,
)
from coinstrata.llm.words import Words


def remaining_word_counts(words: Words) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.values)
    )


def join_window_words(words: Words, starts: np.ndarray, size: int) -> pa.Array:
    """Return the windows of ``size`` words beginning at ``starts`` as space-separated strings."""
    sizes = np.full(len(starts), size)
    windows = to_lists(
        words.values.take(concat_ranges(starts, sizes)), to_offsets(sizes)
    )
    return pc.binary_join(windows, " ")


def hash_windows(
    words: Words, max_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(size, start indices, hashes)`` for each window size from 2 to ``max_words``."""
    data, offsets = string_bytes(words.values)
    byte_positions = concat_ranges(
        np.zeros(len(words.values), np.int64), np.diff(offsets)
    )
    hashes = word_hashes = row_sums(
        mix64(byte_positions << 8 | data).view(np.int64), offsets
    )
    remaining = remaining_word_counts(words)
    for size in range(2, max_words + 1):
        hashes = mix64(hashes[:-1]).view(np.int64) ^ word_hashes[size - 1 :]
        starts = np.flatnonzero(remaining >= size)
        yield size, starts, hashes[starts]
