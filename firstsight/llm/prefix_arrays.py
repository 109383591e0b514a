"""Vectorized BPE prefix tables for batches of short pieces.

This uses the same dynamic programming algorithm as ``prefix_table``. The pieces are concatenated and all advance one
byte per step, so each step takes only a few array operations.
"""

from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa

from firstsight.llm.arrays import lengths_to_offsets
from firstsight.llm.batches import to_list_array, get_bytes_and_offsets
from firstsight.llm.prefix_table import NO_TOKEN

# Sentinel rank meaning that no merge is possible.
INFINITE_RANK = np.iinfo(np.int32).max


class PrefixArrays:
    """An array-backed BPE vocabulary: a token trie, a merge table and each token's merge history.

    A merge history lists the steps that build a token from its bytes: the leftmost and rightmost parts before each
    step, and the step's rank. Tokens that are unreachable through merges are excluded from the trie.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._merges = pd.Index(np.fromiter(merges, np.int64))
        self._merge_ranks = np.array([*merges.values(), INFINITE_RANK], np.int32)

        self._history_starts = lengths_to_offsets(self._lengths)
        self._leftmost, self._rightmost, self._step_ranks = np.full(
            (3, self._history_starts[-1]), INFINITE_RANK, np.int32
        )
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        reachable = []
        for length, group in groupby(sorted(ranks, key=len), len):
            byte_strings = list(group)
            parts = byte_tokens[
                np.frombuffer(b"".join(byte_strings), np.uint8)
            ].reshape(-1, length)
            reachable.append(
                self._record_histories(
                    np.array([ranks[token] for token in byte_strings]), parts
                )
            )

        prefixes = dict.fromkeys(
            token[:length] for token in ranks for length in range(1, len(token) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        # Edge i leads to node i + 1.
        self._edges = pd.Index(
            np.array([nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes])
        )
        node_tokens = np.array(
            [ranks.get(prefix, NO_TOKEN) for prefix in nodes], np.int32
        )
        self._node_tokens = np.where(
            np.isin(node_tokens, np.concatenate(reachable)), node_tokens, NO_TOKEN
        )

    def tokens(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as token ids. Takes one step per byte of the longest piece."""
        data, offsets = get_bytes_and_offsets(pieces)
        last_tokens = self._last_tokens(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        while (active := ends > starts).any():
            starts, ends = starts[active], ends[active]
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[last_tokens[ends - 1]]
        return to_list_array(
            last_tokens[is_token_end], lengths_to_offsets(is_token_end)[offsets]
        )

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token in the encoding of every prefix of each piece.

        Candidates are tried longest first. The compatibility check is skipped for a token that spans the whole prefix,
        and for a single byte, which is the final fallback.
        """
        last_tokens, next_shorter = self._candidates(data, offsets)
        starts, sizes = offsets[:-1], np.diff(offsets)
        for size in range(3, sizes.max(initial=0) + 1):
            starts = starts[sizes >= size]
            sizes = sizes[sizes >= size]
            positions = starts + size - 1
            while len(positions):
                lengths = self._lengths[last_tokens[positions]]
                needs_check = (lengths > 1) & (lengths < size)
                positions = positions[needs_check]
                lengths = lengths[needs_check]
                positions = positions[
                    ~self._may_follow(
                        last_tokens[positions - lengths], last_tokens[positions]
                    )
                ]
                last_tokens[positions] = next_shorter[last_tokens[positions]]
        return last_tokens

    def _candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token ending at each byte, and each matched token's longest proper suffix token."""
        longest = np.full(len(data), NO_TOKEN, np.int32)
        next_shorter = np.full_like(self._lengths, NO_TOKEN)
        is_continuation = np.ones(len(data) + 1, bool)
        is_continuation[offsets] = False
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            tokens = self._node_tokens[nodes]
            matched = np.flatnonzero(tokens != NO_TOKEN)
            ends, tokens = positions[matched], tokens[matched]
            next_shorter[tokens], longest[ends] = longest[ends], tokens
            active = np.flatnonzero((nodes > 0) & is_continuation[positions + 1])
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest, next_shorter

    def _may_follow(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Replay the merge histories of each token pair to check that no cross-boundary merge takes priority."""
        inverse, pairs = pd.factorize(prev_tokens.astype(np.int64) << 32 | tokens)
        left = self._history_starts[pairs >> 32]
        right = self._history_starts[pairs.astype(np.int32)]
        is_compatible = np.ones(len(pairs), bool)
        pair_indices = np.arange(len(pairs))
        while len(pair_indices):
            left_ranks = self._step_ranks[left]
            right_ranks = self._step_ranks[right]
            boundary_ranks = self._merged(self._rightmost[left], self._leftmost[right])
            merges_across = (boundary_ranks < left_ranks) & (
                boundary_ranks <= right_ranks
            )
            is_compatible[pair_indices[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.minimum(left_ranks, right_ranks) < INFINITE_RANK)
            )
            left_first = (left_ranks <= right_ranks)[active]
            pair_indices = pair_indices[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return is_compatible[inverse]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token for each pair, or ``INFINITE_RANK`` if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        return self._merge_ranks[self._merges.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _record_histories(self, tokens: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Record the merge histories of equal-length tokens, one per row of ``parts``. Returns the reachable tokens."""
        for step in range(parts.shape[1]):
            entries = self._history_starts[tokens] + step
            self._leftmost[entries], self._rightmost[entries] = (
                parts[:, 0],
                parts[:, -1],
            )
            if parts.shape[1] > 1:
                merged = self._merged(parts[:, :-1], parts[:, 1:])
                self._step_ranks[entries] = min_ranks = merged.min(axis=1)
                offset_from_merge = np.arange(merged.shape[1]) - merged.argmin(
                    axis=1, keepdims=True
                )
                parts = np.select(
                    [offset_from_merge < 0, offset_from_merge > 0],
                    [parts[:, :-1], parts[:, 1:]],
                    merged,
                )
                tokens = tokens[min_ranks < INFINITE_RANK]
                parts = parts[min_ranks < INFINITE_RANK]
        return tokens
