"""Split texts into pre-tokens that a SentencePiece model can encode independently."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from coinstrata.llm.arrays import to_offsets

# Represents a space in normalized text.
_SPACE = "▁"
_PRETOKEN = re.compile(f"{_SPACE}+[^{_SPACE}]*")


class SentencePieceModel:
    """SentencePiece adapter with the ``PreTokenizer.split`` and ``BytePairModel.encode`` APIs.

    No piece spans a word and the following space, so a word with its leading spaces encodes the
    same way in any context. Special tokens are treated as plain text, as in ``sentencepiece``.
    """

    def __init__(self, path: str):
        self._library = SentencePieceProcessor(model_file=path)
        pieces = map(self._library.id_to_piece, range(len(self._library)))
        spans_words = any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        if spans_words or not self._library.normalize("a").startswith(_SPACE):
            raise ValueError(
                "the model must start texts with a space and keep pieces within words"
            )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's dictionary index, and text offsets."""
        pretokens = [
            _PRETOKEN.findall(self._library.normalize(text))
            for text in texts.to_pylist()
        ]
        lists = pa.array(pretokens, pa.list_(pa.string()))
        encoded = lists.flatten().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), lists.offsets.to_numpy()

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the pre-tokens and each pre-token's offset."""
        # SentencePiece restores the leading space unless nothing follows it.
        space_ids = [self._library.piece_to_id(_SPACE)]
        ids = [
            self._library.encode(word[1:]) or space_ids for word in words.to_pylist()
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int32), to_offsets(lengths)
