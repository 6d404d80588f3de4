"""Pre-BPE stages of a ``tokenizers`` pipeline: special tokens, normalization and splitting."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from coinstrata.llm.arrays import to_offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Default split pattern of the ByteLevel pre-tokenizer, applied unless use_regex is disabled.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_tokenizer(path: str | None = None) -> dict:
    """Load a tokenizer JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Only the driver reads the file. Executors get what they need by broadcast.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return json.loads(file.read_text(encoding="utf-8"))


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping of a byte-level vocabulary.

    Printable bytes other than space map to themselves; the rest map to code points from 256 up.
    """
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        ch if ch.isprintable() and ch != " " else next(substitutes) for ch in characters
    ]


def _flatten_steps(step: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if step is None
        else step[steps_key] if step["type"] == "Sequence" else [step]
    )


def _split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _normalizer(step: dict):
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return lambda text: unicodedata.normalize(form, text)
        case {"type": "Lowercase"}:
            # tokenizers lowercases per character, so bypass Python's final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            whitespace_pattern = regex.compile(r"[^\S ]\s*| \s+")
            return lambda text: whitespace_pattern.sub(" ", text)
    raise ValueError(f"unsupported normalizer: {step}")


def _unicode_version_sensitive_pattern() -> re.Pattern:
    """Build a regex for characters whose handling can depend on a library's Unicode version."""
    is_assigned = [
        unicodedata.ucd_3_2_0.category(chr(code)) != "Cn" for code in range(0x10000)
    ]
    spans = np.flatnonzero(np.diff(is_assigned, prepend=False, append=False)).reshape(
        -1, 2
    )
    assigned_ranges = "".join(
        f"\\u{start:04x}-\\u{stop - 1:04x}" for start, stop in spans
    )
    return re.compile(f"[^{assigned_ranges}]")


class PreTokenizer:
    """Splits texts into pre-tokens for BPE encoding, exactly as ``tokenizers`` does.

    The library is eight times slower because it tracks offsets that are not needed here. It is
    used only as a fallback for texts with newer characters, where its Unicode tables may differ
    from ours.
    """

    def __init__(self, tokenizer: dict):
        added_tokens = tokenizer["added_tokens"]
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option] for token in added_tokens for option in unsupported_options
        ):
            raise ValueError("added tokens must match exactly as they are written")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = list(
            map(_normalizer, _flatten_steps(tokenizer["normalizer"], "normalizers"))
        )
        steps = _flatten_steps(tokenizer["pre_tokenizer"], "pretokenizers")
        self._pattern = regex.compile(_split_pattern(steps))
        self._recent = _unicode_version_sensitive_pattern()
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(
            json.dumps({**tokenizer, "added_tokens": [], "model": empty_model})
        )
        self._bytes = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }

    def _split_plain(self, text: str) -> list[str]:
        if text.isascii() or not self._recent.search(text):
            for normalize in self._normalizers:
                text = normalize(text)
            return self._pattern.findall(text, concurrent=False)
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            piece.translate(self._bytes).encode("latin-1").decode()
            for piece, _ in pieces
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return dictionary-encoded pre-tokens as (distinct values, indices, per-text offsets).

        Each special token becomes a separate pre-token.
        """
        pretokens, lengths = [], []
        for text in texts.to_pylist():
            start = len(pretokens)
            for index, part in enumerate(self._special.split(text)):
                pretokens += [part] if index % 2 else self._split_plain(part)
            lengths.append(len(pretokens) - start)
        encoded = pa.array(pretokens, pa.string()).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            to_offsets(np.array(lengths, int)),
        )
