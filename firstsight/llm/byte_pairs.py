"""Byte-level BPE encoding, incremental re-encoding after edits, and decoding. None of these requires a shuffle."""

import base64
import gc
import os
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    isnull,
    left,
    length,
    lit,
    substr,
    when,
)

from firstsight.llm.arrays import lengths_to_offsets
from firstsight.llm.batches import (
    Columns,
    to_list_array,
    map_slabs,
    with_computed_columns,
)
from firstsight.llm.pieces import SPLIT_PATTERN, pretokenize
from firstsight.llm.prefix_arrays import PrefixArrays
from firstsight.llm.prefix_table import NO_TOKEN, PrefixTable, Vocabulary

# The vocabulary is sent to every task; this many tokens take about 20 MB.
RANK_LIMIT = 1_000_000
# Pieces up to this length use the vectorized encoder. Longer ones are too rare to amortize its per-step overhead.
SHORT_PIECE_BYTES = 24


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Byte-level BPE tokenizer defined by ranks and a split pattern. Each task builds its own lookup tables."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < RANK_LIMIT for rank in ranks.values()
        ):
            raise ValueError(f"ranks must be distinct and from 0 to {RANK_LIMIT - 1}")
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        self.ranks, self.pattern = dict(ranks), pattern

    def __reduce__(self):
        return Tokenizer, (self.ranks, self.pattern)

    @cached_property
    def _table(self) -> PrefixTable:
        # The matcher from the worker's previous task has reference cycles; collect it to avoid holding two in memory.
        gc.collect()
        return PrefixTable(Vocabulary(self.ranks))

    @cached_property
    def _arrays(self) -> PrefixArrays:
        return PrefixArrays(self.ranks)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unassigned ids and one trailing null sentinel."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    def _encode_alone(self, piece: str) -> list[int]:
        self._table.clear()
        self._table.append(piece.encode())
        return self._table.tokens()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for each list of pieces, encoding each distinct piece only once."""
        flat_pieces = pieces.flatten().dictionary_encode()
        distinct = flat_pieces.dictionary
        # A piece that is in the vocabulary maps directly to that token, even if no merges produce it.
        vocab_ids = (
            pc.index_in(distinct.cast(pa.binary()), self._spellings)
            .fill_null(NO_TOKEN)
            .to_numpy()
        )
        is_token = vocab_ids != NO_TOKEN
        is_short = pc.binary_length(distinct).to_numpy() <= SHORT_PIECE_BYTES
        exact_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_token, ~is_token & is_short, ~is_token & ~is_short)
        )
        encodings = [
            to_list_array(vocab_ids[exact_idx], np.arange(len(exact_idx) + 1)),
            self._arrays.tokens(distinct.take(short_idx)),
            pa.array(
                map(self._encode_alone, distinct.take(long_idx).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        inverse_order = np.argsort(
            np.concatenate([exact_idx, short_idx, long_idx]), kind="stable"
        )
        ids = pa.concat_arrays(encodings).take(
            inverse_order[flat_pieces.indices.to_numpy()]
        )
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        )

    def split(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize each text into a list of pattern matches. Null text yields an empty list."""
        return pretokenize(texts, self.pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._encode_pieces(self.split(texts))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        return pc.binary_join(to_list_array(tokens, offsets), b"")

    def encode_again(
        self, old_texts: pa.Array, old_ids: pa.Array, texts: pa.Array
    ) -> list[list[int]]:
        """Return token ids for edited texts, re-encoding only from the first changed piece to the last."""
        token_lengths = pc.binary_length(self._spellings).fill_null(0).to_numpy()
        prefixes, changed_pieces, suffixes = [], [], []
        for old, ids, new in zip(
            self.split(old_texts).to_pylist(),
            old_ids.to_pylist(),
            self.split(texts).to_pylist(),
        ):
            prefix_len = _common_prefix_length(old, new)
            suffix_len = _common_prefix_length(
                old[prefix_len:][::-1], new[prefix_len:][::-1]
            )
            byte_offsets = [
                len("".join(old[:boundary]).encode())
                for boundary in (prefix_len, len(old) - suffix_len)
            ]
            prefix_end, suffix_start = np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), byte_offsets
            )
            prefixes.append(ids[:prefix_end])
            changed_pieces.append(new[prefix_len : len(new) - suffix_len])
            suffixes.append(ids[suffix_start:])
        encoded = self._encode_pieces(
            pa.array(changed_pieces, pa.list_(pa.large_string()))
        ).to_pylist()
        return [
            prefix + changed + suffix
            for prefix, changed, suffix in zip(prefixes, encoded, suffixes)
        ]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, replacing any column of that name. No special tokens are used.

    Each row is encoded from its ``text`` alone, so duplicate rows and nulls in other columns are preserved. Null or
    empty text yields no tokens. Runtime is linear in the text length, even if the whole text is a single piece.
    """
    return with_computed_columns(
        docs, "text", lambda texts: [tokenizer.encode(texts)], "token_ids array<int>"
    )


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, replacing any column of that name.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    return with_computed_columns(
        encoded, "token_ids", lambda ids: [tokenizer.decode(ids)], "decoded binary"
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> Columns:
        token_ids = tokenizer.encode(texts)
        return token_ids, tokenizer.decode(token_ids)

    return with_computed_columns(
        docs, "text", round_trip, "token_ids array<int>, decoded binary"
    )


def apply_edits(edits: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the characters in ``[start, end)`` of each ``text`` with ``replacement`` and update ``token_ids``.

    Returns ``doc_id`` with the new ``text`` and ``token_ids``, which match a full re-encoding. A null start appends,
    a null end inserts, and a null replacement deletes. If ``token_ids`` is null, the whole text is encoded.
    """

    def reencode_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["text"],
            tokenizer.encode_again(
                batch["old_text"], batch["token_ids"], batch["text"]
            ),
        )

    text = coalesce("text", lit(""))
    start = greatest(coalesce("start", length(text)), lit(0)).cast("int")
    suffix = substr(text, greatest("end", start).cast("int") + 1)
    edited_docs = edits.select(
        "doc_id",
        when(isnull("token_ids"), "").otherwise(text).alias("old_text"),
        coalesce("token_ids", array()).alias("token_ids"),
        concat_ws("", left(text, start), "replacement", suffix).alias("text"),
    )
    return map_slabs(
        edited_docs, reencode_batch, "doc_id bigint, text string, token_ids array<int>"
    )


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )
