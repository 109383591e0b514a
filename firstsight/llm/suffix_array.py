"""Build a distributed suffix array over many sequences and find the longest previous match of each suffix.

A sequence is a row with ``symbols``, keyed by ``doc_id`` and ``start``, the document position of its first symbol.
Suffixes are sorted by prefix doubling (Manber and Myers, "Suffix arrays", 1993), discarding those whose rank is final
from later iterations (Dementiev et al., "Better external memory suffix array construction", 2008).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from firstsight.functions.frames import union_by_name
from firstsight.llm.batches import Columns, map_slabs
from firstsight.llm.corpus import materialize_and_clean_shuffle
from firstsight.operators.joins import null_safe_join

SEQUENCE_KEY = ["doc_id", "start"]
SUFFIX_COLUMNS = ["doc_id", "position", "start", "remaining", "symbol"]
# Number of adjacent suffix array entries, or groups of entries, that one task processes together.
CHUNK_SIZE = 2048


def find_longest_previous_matches(
    sequences: DataFrame, chunk: int = CHUNK_SIZE
) -> DataFrame:
    """Return the ``length`` of the longest substring at each ``doc_id`` and ``position`` that also starts earlier.

    Earlier means a lower ``doc_id``, or a lower position in the same document. Positions without a match are omitted.
    """
    size = sequences.agg(F.sum(F.size("symbols"))).first()[0] or 0
    suffixes = compute_suffix_ranks(sequences, size)
    by_rank = suffixes.groupBy("rank").agg(
        count("*").alias("count"), F.min(struct(*SUFFIX_COLUMNS)).alias("earliest")
    )
    entries = materialize_and_clean_shuffle(
        by_rank.select("rank", "count", "earliest.*"), "suffix-array"
    )
    full_matches = suffixes.join(
        entries, ["doc_id", "position"], "left_anti"
    ).withColumnRenamed("remaining", "length")
    suffix_array = entries.join(compute_lcp(entries, sequences), "rank", "left").fillna(
        {"lcp": 0}
    )
    match_dfs = [full_matches, *_find_deepest_lcp_intervals(suffix_array, size, chunk)]
    return union_by_name(
        df.select("doc_id", "position", "length") for df in match_dfs
    ).where("length > 0")


def compute_suffix_ranks(sequences: DataFrame, size: int) -> DataFrame:
    """Return all ``size`` suffixes with their ``rank``, the number of smaller suffixes. Equal suffixes share a rank."""
    width = math.isqrt(size) + 1
    suffixes = sequences.select(
        *SEQUENCE_KEY, F.size("symbols").alias("size"), posexplode("symbols")
    ).select(
        *SEQUENCE_KEY,
        (col("start") + col("pos")).alias("position"),
        (col("size") - col("pos")).alias("remaining"),
        col("col").alias("symbol"),
        col("col").alias("onward"),
        lit(0).cast("long").alias("rank"),
        lit(True).alias("tied"),
    )
    bucket = pmod(xxhash64("onward"), lit(width))
    prefix_length = 1
    finalized_dfs = []
    while True:
        observation = Observation()
        refined = _refine_ranks(suffixes, bucket, prefix_length).observe(
            observation, count_if("tied").alias("tied")
        )
        suffixes = materialize_and_clean_shuffle(refined, "suffixes")
        finalized_dfs.append(suffixes.where("just_placed"))
        if not size or not observation.get["tied"]:
            return union_by_name(finalized_dfs).select(*SUFFIX_COLUMNS, "rank")
        window = Window.partitionBy(*SEQUENCE_KEY)
        next_rank = lead("rank", prefix_length, -1).over(window.orderBy("position"))
        suffixes = suffixes.withColumns(
            {"onward": next_rank, "needed": bool_or("tied").over(window)}
        ).where("needed")
        bucket = floor(col("onward") / width)
        prefix_length = 2 * prefix_length


def _refine_ranks(suffixes: DataFrame, bucket: Column, prefix_length: int) -> DataFrame:
    """Break ties within each rank by ``onward``, so that ranks reflect the first ``prefix_length`` symbols.

    Suffixes are counted first, then prefix sums are computed within and across buckets. This limits each window
    partition to roughly the square root of the total suffix count, however skewed the ranks are.
    """

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("count").over(window) - col("count")

    counts = (
        suffixes.where("tied")
        .groupBy("rank", "onward")
        .count()
        .withColumn("bucket", bucket)
    )
    bucket_counts = counts.groupBy("rank", "bucket").agg(F.sum("count").alias("count"))
    bucket_offsets = bucket_counts.select(
        "rank",
        "bucket",
        exclusive_prefix_sum(Window.partitionBy("rank").orderBy("bucket")).alias(
            "skipped"
        ),
    )
    local_offsets = counts.withColumn(
        "passed",
        exclusive_prefix_sum(Window.partitionBy("rank", "bucket").orderBy("onward")),
    )
    rank_offsets = local_offsets.join(bucket_offsets, ["rank", "bucket"]).drop("bucket")
    still_tied = col("tied") & (col("count") > 1) & (col("remaining") >= prefix_length)
    return null_safe_join(suffixes, rank_offsets, ["rank", "onward"], "left").select(
        *SUFFIX_COLUMNS,
        (col("rank") + coalesce(col("skipped") + col("passed"), lit(0))).alias("rank"),
        still_tied.alias("tied"),
        (col("tied") & ~still_tied).alias("just_placed"),
    )


def compute_lcp(entries: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return the longest common prefix length (``lcp``) of each ``rank`` with the preceding entry, omitting zeros."""
    previous = entries.select(
        (col("rank") + col("count")).alias("rank"),
        "symbol",
        *[col(name).alias(f"other_{name}") for name in SUFFIX_COLUMNS[:-1]],
    )
    neighbours = entries.join(previous, ["rank", "symbol"]).withColumn(
        "most", least("remaining", "other_remaining")
    )
    sides = ("", "other_")
    pairs = neighbours.groupBy(
        *[side + name for side in sides for name in SEQUENCE_KEY]
    ).agg(
        sort_array(
            collect_list(struct("position", "other_position", "most", "rank"))
        ).alias("pairs"),
        *[F.min(f"{side}position").alias(f"{side}low") for side in sides],
        *[
            F.max(col(f"{side}position") + col("most")).alias(f"{side}high")
            for side in sides
        ],
    )
    for side in sides:
        join_keys = [side + name for name in SEQUENCE_KEY]
        symbol_slice = expr(
            f"slice(whole, {side}low - {side}start + 1, {side}high - {side}low)"
        )
        pairs = null_safe_join(
            pairs,
            sequences.select(*SEQUENCE_KEY, "symbols").toDF(*join_keys, "whole"),
            join_keys,
        )
        pairs = pairs.withColumn(f"{side}symbols", symbol_slice).drop("whole")

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        return map(
            list,
            zip(
                *(
                    result
                    for row in batch.to_pylist()
                    for result in _compare_suffixes(row)
                )
            ),
        )

    return map_slabs(
        pairs,
        compare_batch,
        "rank bigint, lcp int",
        sized_by="symbols",
        slab_bytes=1 << 18,
    )


def _compare_suffixes(row: dict) -> Iterator[tuple[int, int]]:
    """Yield ``(rank, lcp)`` for suffix pairs from two sequences, reusing matches between pairs on the same diagonal."""
    symbols = row["symbols"]
    other_symbols = row["other_symbols"]
    match_ends = {}
    for pair in row["pairs"]:
        start = pair["position"] - row["low"]
        shift = pair["other_position"] - row["other_low"] - start
        end = max(start, match_ends.get(shift, 0))
        while end < start + pair["most"] and symbols[end] == other_symbols[end + shift]:
            end += 1
        match_ends[shift] = end
        yield pair["rank"], end - start


def _find_deepest_lcp_intervals(
    suffix_array: DataFrame, size: int, chunk: int
) -> Iterator[DataFrame]:
    """Compute the ``length`` of the deepest LCP interval that each entry shares with an earlier suffix.

    Intervals are resolved within chunks of the suffix array. If an interval crosses a chunk boundary, only its earliest
    member is carried into the next iteration, which uses wider chunks.
    """
    pending = suffix_array.select(
        "rank",
        "doc_id",
        "position",
        "lcp",
        lit(0).alias("length"),
        lit(True).alias("pending"),
    )
    schema, width = pending.schema.toNullable(), chunk
    while True:
        resolved = pending.groupBy(expr(f"rank DIV {width}")).applyInArrow(
            _resolve_chunk, schema
        )
        if width >= size:
            yield resolved
            return
        resolved = materialize_and_clean_shuffle(resolved, "intervals")
        yield resolved.where("NOT pending")
        pending = resolved.where("pending")
        width = width * chunk


def _resolve_chunk(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("rank")
    locations = list(
        zip(entries["doc_id"].to_pylist(), entries["position"].to_pylist())
    )
    lcp = entries["lcp"].to_numpy().copy()
    left_lcp, open_left = _compute_lcp_to_earlier_suffix(locations, lcp.tolist())
    reverse_scan = _compute_lcp_to_earlier_suffix(
        locations[::-1], [np.iinfo(np.int32).max, *lcp[:0:-1].tolist()]
    )
    right_lcp, open_right = (column[::-1] for column in reverse_scan)
    length = np.maximum.reduce(
        [entries["length"].to_numpy(), left_lcp * ~open_left, right_lcp * ~open_right]
    )
    is_pending = open_left & (left_lcp > length) | open_right & (right_lcp > length)
    pending_indices = np.flatnonzero(is_pending)
    lcp[pending_indices] = np.minimum.reduceat(
        lcp, np.append(0, pending_indices[:-1] + 1)
    )
    return pa.table(
        [*entries.columns[:3], lcp, length, is_pending], entries.column_names
    )


def _compute_lcp_to_earlier_suffix(
    locations: list[tuple], lcp: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP with the nearest preceding entry that occurs earlier in the corpus.

    If there is none, the LCP up to the chunk boundary is used. The second array flags those entries.
    """
    depths, at_boundary, stack = [], [], []
    for location, depth in zip(locations, lcp):
        while stack and stack[-1][0] > location:
            depth = min(depth, stack.pop()[1])
        depths.append(depth)
        at_boundary.append(not stack)
        stack.append((location, depth))
    return np.array(depths, np.int32), np.array(at_boundary)
