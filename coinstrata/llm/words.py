"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinstrata.llm.arrays import from_bytes, string_bytes, to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def codes(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.values, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map word indices to the indices of the texts that contain them."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``."""
    data, text_offsets = string_bytes(texts)
    data = data.tobytes()
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(b"\0" + data.translate(is_word_byte) + b"\0", bool)
    continues = in_word[:-1] & in_word[1:]
    continues[text_offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues)
    ends = np.flatnonzero(in_word[:-1] ^ continues)
    values = from_bytes(
        data.translate(None, separators), to_offsets(ends - starts), pa.string()
    )
    return Words(values, np.searchsorted(starts, text_offsets), starts, ends)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Apply Unicode lower-casing and replace non-ASCII punctuation and whitespace with hyphens."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", "-"
    )
