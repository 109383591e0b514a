"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from firstsight.functions.keys import key_hash
from firstsight.functions.quoting import quoted
from firstsight.operators.bloom import filter_possibly_present

# Two million 8-byte hashes produce a broadcast table of tens of megabytes, regardless of key length.
BROADCAST_HASH_LIMIT = 2_000_000
# At this key count, the largest broadcast Bloom filter still rejects 80% of non-matching rows.
BROADCAST_FILTER_LIMIT = 50_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join that treats null keys as equal.

    Also use this for skewed keys. Spark reshuffles both sides of a null-safe join, which adaptive query
    execution requires in order to split a skewed partition. A regular join to an aggregate reuses the
    aggregate's partitioning, so a single task processes the hot key.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(right_key)}"
            for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def with_match_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is true if the row's key is in ``lookup``, which must have unique keys."""
    return null_safe_join(
        df, lookup.select(*keys, lit(True).alias(output_col)), keys, "left"
    ).fillna({output_col: False})


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Drop rows during the scan if their key is definitely not in ``lookup``.

    All matching rows are kept, but false positives are possible, so an exact join must follow. Small key sets are
    broadcast as hashes and larger ones as a Bloom filter. Above ``BROADCAST_FILTER_LIMIT``, nothing is filtered.
    ``lookup`` is counted to choose the strategy unless ``at_most`` gives an upper bound on its row count.
    """
    lookup_count = lookup.count() if at_most is None else at_most
    if lookup_count > BROADCAST_FILTER_LIMIT:
        return df
    if lookup_count > BROADCAST_HASH_LIMIT:
        return filter_possibly_present(df, lookup, keys, lookup_count)
    hashes = lookup.select(key_hash(keys).alias("wanted_hash"))
    return df.join(broadcast(hashes), key_hash(keys) == col("wanted_hash"), "left_semi")
