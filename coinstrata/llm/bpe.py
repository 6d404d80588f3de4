"""Vectorized byte-pair encoding using speculative matching, with exact merging as a fallback.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A greedy longest
match therefore proposes tokens, all adjacent pairs are validated in one batch, and only words with
an incompatible pair fall back to the merge loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinstrata.llm.arrays import (
    HashTable,
    parent_indices,
    run_offsets,
    string_bytes,
    to_lists,
    to_offsets,
)
from coinstrata.llm.pretokens import byte_alphabet

_NONE = -1


class BytePairModel:
    """A byte-level BPE vocabulary, merges and decoder loaded from a ``tokenizers`` library file."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"the model must be BPE without {', '.join(unsupported)}")
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        self._special = pa.array(list(special_tokens), pa.string())
        self._special_ids = np.array(list(special_tokens.values()), np.int64)
        self._size = max((vocabulary | special_tokens).values()) + 1
        self._inner_ids = np.array([vocabulary[byte] for byte in byte_alphabet()])
        self._final_ids = np.array(
            [vocabulary[byte + word_suffix] for byte in byte_alphabet()]
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._index_merges(*np.array(merges, np.int64).reshape(-1, 3).T.copy())
        self._build_trie(merges)
        self._build_decoder(vocabulary, special_tokens, tokenizer["decoder"])

    def _index_merges(
        self, lefts: np.ndarray, rights: np.ndarray, results: np.ndarray
    ) -> None:
        ranks = np.arange(len(results))
        self._lefts, self._rights, self._results = lefts, rights, results
        self._pairs = HashTable(lefts * self._size + rights)
        self._never = len(results)
        self._born = np.full(self._size, _NONE)
        self._born[results] = ranks
        max_input_ranks = np.maximum(self._born[lefts], self._born[rights])
        if (self._born[results] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )

    def _build_trie(self, merges: list[tuple[int, int, int]]) -> None:
        """Build a trie of the tokens that encode to themselves, as no others can be emitted.

        A single byte's node id is its token id. Any other node id is the vocabulary size plus the
        index of its incoming edge.
        """
        valid_mask = self._compatible(self._lefts, self._rights, np.arange(len(merges)))
        token_bytes = {
            byte: (byte,)
            for byte in np.append(self._inner_ids, self._final_ids).tolist()
        }
        nodes = {byte: byte for byte in token_bytes}
        edges = {}
        for (left, right, result), is_valid in zip(merges, valid_mask.tolist()):
            if is_valid and left in nodes and right in nodes:
                node = nodes[left]
                for byte in token_bytes[right]:
                    node = edges.setdefault(
                        node * self._size + byte, self._size + len(edges)
                    )
                nodes[result], token_bytes[result] = (
                    node,
                    token_bytes[left] + token_bytes[right],
                )
        self._edges = HashTable(np.array(list(edges), np.int64))
        self._node_tokens = np.full(self._size + len(edges), _NONE)
        self._node_tokens[list(nodes.values())] = list(nodes)
        self._widths = np.zeros(self._size, np.int64)
        self._widths[list(token_bytes)] = list(map(len, token_bytes.values()))

    def _build_decoder(
        self, vocabulary: dict, special_tokens: dict, decoder: dict | None
    ) -> None:
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder}")
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        texts = [None] * self._size
        for token, token_id in vocabulary.items():
            is_bytes = decoder and token not in special_tokens
            texts[token_id] = (
                token.translate(char_to_byte).encode("latin-1") if is_bytes else token
            )
        for token, token_id in special_tokens.items():
            texts[token_id] = token
        self._texts, self._joint = pa.array(texts, pa.binary()), (
            b"" if decoder else b" "
        )

    def _ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_never`` if it has no merge rule."""
        ranks = self._pairs.find(lefts * self._size + rights)
        return np.where(ranks < 0, self._never, ranks)

    def _compatible(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        The merges that produced the tokens are undone in reverse order. Each pair exposed at the
        boundary must not take priority over the merge just undone. Ties go to the leftmost pair.
        """
        is_compatible = np.ones(len(lefts), bool)
        indices = np.arange(len(lefts))
        while len(indices):
            crosses_boundary = self._ranks(lefts, rights) < rank_limit
            is_compatible[indices[crosses_boundary]] = False
            left_ranks = self._born[lefts]
            right_ranks = self._born[rights]
            undo_ranks = np.maximum(left_ranks, right_ranks)
            active = np.flatnonzero(~crosses_boundary & (undo_ranks >= 0))
            indices = indices[active]
            undo_ranks = undo_ranks[active]
            undo_left = (left_ranks > right_ranks)[active]
            lefts = np.where(undo_left, self._rights[undo_ranks], lefts[active])
            rights = np.where(undo_left, rights[active], self._lefts[undo_ranks])
            rank_limit = undo_ranks + ~undo_left
        return is_compatible

    def _propose(
        self, symbols: np.ndarray, offsets: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Tokenize by greedy longest match. Return the token starting at each byte or ``_NONE``."""
        longest_match = symbols.copy()
        starts = np.flatnonzero(~is_last)
        nodes, depth = symbols[starts], 1
        while len(starts):
            edges = self._edges.find(nodes * self._size + symbols[starts + depth])
            matched = np.flatnonzero(edges >= 0)
            starts = starts[matched]
            nodes = edges[matched] + self._size
            tokens = self._node_tokens[nodes]
            longest_match[starts] = np.where(tokens >= 0, tokens, longest_match[starts])
            active = np.flatnonzero(~is_last[starts + depth])
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1

        proposed = np.full(len(symbols), _NONE)
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            proposed[positions] = tokens = longest_match[positions]
            positions = positions + self._widths[tokens]
            positions, ends = positions[positions < ends], ends[positions < ends]
        return proposed

    def _merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply exact BPE merges. Return the token starting at each byte or ``_NONE``.

        Each iteration applies every word's lowest-ranked merge from left to right.
        """
        merged = np.full(len(symbols), _NONE)
        positions = np.arange(len(symbols))
        ranks = np.empty(len(symbols), np.int64)
        stale = positions
        while len(positions):
            offsets = run_offsets(word_ids)
            ranks[stale] = self._ranks(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = self._never
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < self._never
            merged[positions[~is_active]] = symbols[~is_active]

            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[(to_merge - run_starts) % 2 == 0]
            symbols[to_merge] = self._results[ranks[to_merge]]
            ranks[to_merge], is_active[to_merge + 1] = _NONE, False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = np.flatnonzero((ranks == _NONE) | np.roll(ranks == _NONE, -1))
        return merged

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pre-tokens, returning flat token ids and each pre-token's offsets."""
        data, offsets = string_bytes(words)
        word_ids = parent_indices(offsets)
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        symbols = np.where(is_last, self._final_ids[data], self._inner_ids[data])

        tokens = self._propose(symbols, offsets, is_last)
        starts = np.flatnonzero(tokens >= 0)
        pair_indices = np.flatnonzero(word_ids[starts[:-1]] == word_ids[starts[1:]])
        lefts = starts[pair_indices]
        rights = starts[pair_indices + 1]
        is_invalid = np.zeros(len(words), bool)
        is_invalid[
            word_ids[
                lefts[~self._compatible(tokens[lefts], tokens[rights], self._never)]
            ]
        ] = True
        fallback = np.flatnonzero(is_invalid[word_ids])
        tokens[fallback] = self._merge(symbols[fallback], word_ids[fallback])

        special = pc.index_in(words, self._special).fill_null(_NONE).to_numpy()
        tokens[special[word_ids] >= 0] = _NONE
        tokens[offsets[:-1][special >= 0]] = self._special_ids[special[special >= 0]]
        starts = np.flatnonzero(tokens >= 0)
        return tokens[starts].astype(np.int32), np.searchsorted(starts, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to text, including special tokens.

        As in ``tokenizers``, unknown ids are skipped, and tokens are joined with spaces if no
        decoder is configured.
        """
        is_known = (ids >= 0) & (ids < self._size)
        if not is_known.all():
            ids = ids[is_known]
            offsets = to_offsets(is_known)[offsets]
        joined = pc.binary_join(to_lists(self._texts.take(ids), offsets), self._joint)
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )
