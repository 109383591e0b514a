"""Distributed Bloom filter stored as a table, so its size is not limited to a single machine.

This is a split block filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters",
2007). Each key maps to one block and sets one bit in each of the block's eight words. The filter is built with a
``bit_or`` aggregation and probed with a join on the block number, which the hash distributes evenly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from firstsight.functions.keys import all_of, key_hash
from firstsight.scratch import materialize

WORD_COLUMNS = [f"word_{word_index}" for word_index in range(8)]

# Two bytes per key, which gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast table at roughly 70 MB.
BROADCAST_BLOCK_LIMIT = 500_000


def _build_bit_masks(fingerprint_col: str) -> dict[str, Column]:
    """Return a key's bit mask for each word, using a second hash that is independent of the block number."""
    bit_hash = xxhash64(fingerprint_col)
    return {
        word: call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(bit_hash, 6 * word_index).bitwiseAND(63),
        )
        for word_index, word in enumerate(WORD_COLUMNS)
    }


def _compute_block_count(key_count: int) -> int:
    return max(1, math.ceil(key_count / KEYS_PER_BLOCK))


def _build_blocks(fingerprints: DataFrame, block_count: int) -> DataFrame:
    return fingerprints.groupBy(
        pmod("fingerprint", lit(block_count)).alias("block")
    ).agg(
        *[
            bit_or(mask).alias(word)
            for word, mask in _build_bit_masks("fingerprint").items()
        ]
    )


def _probe_filter(
    df: DataFrame, keys: Sequence[str], blocks: DataFrame, block_count: int, found: bool
) -> DataFrame:
    """Return the rows whose membership test result (all bits set) equals ``found``."""
    probes = df.withColumn("fingerprint", key_hash(keys))
    joined = probes.withColumn("block", pmod("fingerprint", lit(block_count))).join(
        blocks, "block", "left"
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0
        for word, mask in _build_bit_masks("fingerprint").items()
    )
    return joined.where(coalesce(all_bits_set, lit(False)) == found).select(*df.columns)


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a filter with one row per non-empty block: ``block``, ``WORD_COLUMNS`` and the total ``block_count``."""
    fingerprints = materialize(
        df.select(key_hash(keys).alias("fingerprint")).distinct(), "fingerprints"
    )
    block_count = _compute_block_count(fingerprints.count())
    return _build_blocks(fingerprints, block_count).withColumn(
        "block_count", lit(block_count).cast("long")
    )


def filter_definitely_absent(
    candidates: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidates whose key is definitely not in the Bloom filter."""
    first_block = bloom_filter.select("block_count").first()
    return (
        _probe_filter(
            candidates, keys, bloom_filter, first_block.block_count, found=False
        )
        if first_block
        else candidates
    )


def filter_possibly_present(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_count: int
) -> DataFrame:
    """Return the rows whose key may be in ``lookup``, using a broadcast Bloom filter sized for ``lookup_count`` keys.

    The filter size is capped. Beyond the cap, more keys only increase the false positive rate.
    """
    block_count = min(_compute_block_count(lookup_count), BROADCAST_BLOCK_LIMIT)
    blocks = _build_blocks(
        lookup.select(key_hash(keys).alias("fingerprint")), block_count
    )
    return _probe_filter(df, keys, broadcast(blocks), block_count, found=True)
