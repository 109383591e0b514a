"""Compute corpus-wide totals for the keys in each block of documents.

This is a group-by followed by a join back, for about as many keys as the corpus has words. One row per key would
shuffle many times the size of the text. Instead, each block pre-aggregates its keys, so even a hot key is sent once per
block. It then sends one request row with a packed array to each shard of the key range and gets one response row back.
"""

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
)

from firstsight.llm.arrays import (
    Groups,
    mix_hash64,
    lengths_to_offsets,
    find_run_starts,
)
from firstsight.llm.batches import Columns, map_batches, flat_map_rows, map_slabs
from firstsight.llm.corpus import materialize_and_clean_shuffle

BLOCK_BYTES = 4 << 20
KEYS_PER_SHARD = 1_000_000
# At this fan-out, a full block's messages hold about 70 keys each and total 10% more than a few large ones would,
# whereas a relay level would store every key a second time. One relay level supports 67 million shards.
FAN_OUT = 8192
# The message header holds the row count and the column count.
MESSAGE_HEADER_FORMAT = "<IB"
MESSAGE_SCHEMA = "shard int, block bigint, parcel binary"
RESPONSE_SCHEMA = f"{MESSAGE_SCHEMA}, summary array<bigint>"

Values = Sequence[np.ndarray]
RequestFn = Callable[[dict], tuple[np.ndarray, Values]]


class BlockTotals(NamedTuple):
    """The corpus-wide ``totals`` of a block's keys. Each key is ``owned`` by exactly one block that contains it."""

    totals: Values
    owned: np.ndarray


def pack_blocks(
    df: DataFrame,
    count_keys: Callable[[pa.RecordBatch], int],
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialize rows as compressed blocks, each with a ``block`` ID and an upper bound on the keys it requests."""

    def serialize_batch(batch: pa.RecordBatch) -> Columns:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch)
        return [sink.getvalue().to_pybytes()], [count_keys(batch)]

    blocks = map_slabs(
        df, serialize_batch, "content binary, key_count bigint", sized_by, block_bytes
    )
    return materialize_and_clean_shuffle(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )


def unpack_block(block: dict) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        block["content"], options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


@dataclass(frozen=True)
class AggregationResult:
    """Responses to all blocks (``answers``) and last-level rows with one ``summary`` per shard (``final_answers``)."""

    answers: DataFrame
    final_answers: DataFrame

    def attach(self, blocks: DataFrame, output_col: str = "answers") -> DataFrame:
        """Join each block with its responses, in the form that ``decode_responses`` expects."""
        sorted_payloads = sort_array(collect_list(F.struct("shard", "parcel")))[
            "parcel"
        ]
        block_responses = (
            self.answers.repartition("block")
            .groupBy("block")
            .agg(sorted_payloads.alias(output_col))
        )
        return blocks.join(block_responses.hint("merge"), "block", "left")

    def summary(self, length: int) -> list[int]:
        sums = self.final_answers.agg(
            *[F.sum(col("summary")[i]) for i in range(length)]
        )
        return [total or 0 for total in sums.first()]


def aggregate_by_key(
    blocks: DataFrame,
    request_fn: RequestFn,
    merge_fn: Callable[[Groups, Values], Values],
    summary_fn: Callable[[Values], list[int]] = lambda totals: [],
    keys_per_shard: int = KEYS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> AggregationResult:
    """Aggregate values by key across all blocks.

    ``request_fn`` returns a block's distinct keys, as 64-bit hashes in ascending order, and its integer value columns.
    ``merge_fn`` reduces the values of equal keys and must be associative. ``summary_fn`` summarizes a shard's totals.

    With more than ``fan_out`` shards, messages would become too small. The key range is then split into fewer zones of
    several relay shards each, which merge incoming requests and query the next, finer level just as blocks do.
    """
    key_count = blocks.agg(F.sum("key_count")).first()[0] or 0
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    num_shards = max(min(parallelism, fan_out), math.ceil(key_count / keys_per_shard))

    def aggregate_level(
        requesters: DataFrame, request_fn: RequestFn, num_zones: int
    ) -> AggregationResult:
        layout = ShardLayout(num_zones, lanes=math.ceil(num_shards / num_zones))

        def build_relay_request(shard_row: dict) -> tuple[np.ndarray, Values]:
            groups, values, _ = layout.opened(shard_row)
            return groups.keys, merge_fn(groups, values)

        def build_responses(shard_row: dict) -> Columns:
            groups, values, offsets = layout.opened(shard_row)
            totals, owned = decode_responses(
                merge_fn(groups, values), shard_row.get("answers")
            )
            # Most keys occur in only one block, so XOR-encoding totals against the request values gives mostly zeros.
            for column, total in zip(values, totals):
                column ^= total[groups.inverse]
            owned_elsewhere = np.ones(offsets[-1], np.int64)
            owned_elsewhere[groups.examples[owned]] = 0
            payloads = compress_blocks([*values, owned_elsewhere], offsets)
            summaries = [summary_fn(totals)] + [None] * (len(payloads) - 1)
            return (
                [shard_row["block"]] * len(payloads),
                [request["block"] for request in shard_row["asked"]],
                payloads,
                summaries,
            )

        requests = flat_map_rows(
            requesters,
            lambda block: layout.parcels(block["block"], *request_fn(block)),
            MESSAGE_SCHEMA,
        )
        by_shard = requests.repartitionById(num_zones * layout.lanes, "shard")
        if layout.lanes == 1:
            responses = materialize_and_clean_shuffle(
                map_batches(
                    by_shard,
                    lambda batches: map(
                        build_responses, _collect_shard_messages(batches)
                    ),
                    RESPONSE_SCHEMA,
                ),
                "answers",
            )
            return AggregationResult(responses, responses)
        shard_requests = by_shard.groupBy("shard").agg(
            collect_list(F.struct("block", "parcel"))
        )
        relays = materialize_and_clean_shuffle(
            shard_requests.toDF("block", "asked"), "relays"
        )
        next_level = aggregate_level(
            relays, build_relay_request, min(num_zones * fan_out, num_shards)
        )
        return AggregationResult(
            materialize_and_clean_shuffle(
                flat_map_rows(
                    next_level.attach(relays), build_responses, RESPONSE_SCHEMA
                ),
                "answers",
            ),
            next_level.final_answers,
        )

    return aggregate_level(blocks, request_fn, min(fan_out, num_shards))


def _collect_shard_messages(batches: Iterator[pa.RecordBatch]) -> list[dict]:
    """Collect a shard's messages, if any, into one row in the relay format. Doing this in Python saves JVM memory."""
    requests = [request for batch in batches for request in batch.to_pylist()]
    return [{"block": requests[0]["shard"], "asked": requests}] if requests else []


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of keys into ``zones`` of ``lanes`` shards each. Keys in a message are delta-encoded."""

    zones: int
    lanes: int

    def parcels(self, block_id: int, keys: np.ndarray, values: Values) -> Columns:
        zone = (keys >> 32) * np.uint64(self.zones) >> 32
        zone_starts = find_run_starts(zone)
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[zone_starts] = keys[zone_starts] - self._origin(zone[zone_starts])
        shard_ids = (
            zone[zone_starts] * self.lanes
            + mix_hash64(np.array([block_id])) % self.lanes
        )
        return (
            shard_ids,
            [block_id] * len(zone_starts),
            compress_blocks(
                [deltas.view(np.int64), *values], np.append(zone_starts, len(keys))
            ),
        )

    def opened(self, shard_row: dict) -> tuple[Groups, Values, np.ndarray]:
        """Decode all requests to one shard into grouped keys, value columns and the row offsets of the requests."""
        (deltas, *values), offsets = decompress_blocks(
            [request["parcel"] for request in shard_row["asked"]]
        )
        keys = np.cumsum(deltas)
        keys -= np.repeat(keys[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
        return (
            Groups(
                keys.view(np.uint64) + self._origin(shard_row["block"] // self.lanes)
            ),
            values,
            offsets,
        )

    def _origin(self, zone: np.ndarray | int) -> np.ndarray | int:
        return (zone << 32) // self.zones << 32


def decode_responses(
    request_values: Values, responses: list[bytes] | None
) -> BlockTotals:
    """Recover a block's totals by XORing its responses with the values it sent."""
    if not responses:
        return BlockTotals(request_values, np.ones(len(request_values[0]), bool))
    (*xor_deltas, owned_elsewhere), _ = decompress_blocks(responses)
    return BlockTotals(
        [values ^ delta for values, delta in zip(request_values, xor_deltas)],
        owned_elsewhere == 0,
    )


def compress_blocks(columns: Values, offsets: np.ndarray) -> list[bytes]:
    """Compress the rows between consecutive offsets into payloads laid out by byte plane, omitting all-zero planes."""
    bits_used = np.array([np.bitwise_or.reduce(column) for column in columns], np.int64)
    mask = np.packbits(bits_used.view(np.uint8)).tobytes()
    used_planes = list(zip(*_decode_plane_mask(mask)))
    planes = np.empty((len(used_planes), len(columns[0])), np.uint8)
    for plane, (column, byte) in zip(planes, used_planes):
        plane[:] = columns[column].view(np.uint8)[byte::8]
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(
            struct.pack(MESSAGE_HEADER_FORMAT, end - start, len(columns))
            + mask
            + planes[:, start:end].tobytes()
        )
        for start, end in pairwise(offsets.tolist())
    ]


def decompress_blocks(payloads: list[bytes]) -> tuple[Values, np.ndarray]:
    """Decompress payloads and return their concatenated columns and row offsets."""
    contents = list(map(zstandard.ZstdDecompressor().decompress, payloads))
    row_counts, (num_columns, *_) = zip(
        *(struct.unpack_from(MESSAGE_HEADER_FORMAT, content) for content in contents)
    )
    offsets = lengths_to_offsets(row_counts)
    mask_start = struct.calcsize(MESSAGE_HEADER_FORMAT)
    decode_mask = cache(_decode_plane_mask)
    table = np.zeros((num_columns, offsets[-1], 8), np.uint8)
    for content, (start, end) in zip(contents, pairwise(offsets.tolist())):
        column, byte = decode_mask(content[mask_start : mask_start + num_columns])
        table[column, start:end, byte] = np.ndarray(
            (len(column), end - start), np.uint8, content, mask_start + num_columns
        )
    return list(table.view(np.int64)[..., 0]), offsets


def _decode_plane_mask(mask: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the column index and byte index of each plane in a payload, given a mask with one bit per plane."""
    return np.divmod(np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8))), 8)
