"""Row numbering that avoids the single-task bottleneck of ``row_number`` over a whole table or a skewed group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from firstsight.functions.frames import collect_bounded, create_local_df
from firstsight.operators.joins import null_safe_join
from firstsight.scratch import checkpoint_frame

# ``monotonically_increasing_id`` stores the row's index within its partition in the lower 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1
MAX_PARTITIONS = 1_000_000


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1. The result preserves the sort order.

    Each range partition is numbered independently; only one count per partition is collected to the driver.
    """
    indexed = checkpoint_frame(
        df.orderBy(*order).withColumns(
            {
                "partition_no": spark_partition_id(),
                "row_index": monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK),
            }
        )
    )
    partition_sizes = sorted(
        collect_bounded(
            indexed.groupBy("partition_no").count(), "partitions", MAX_PARTITIONS
        )
    )
    start_numbers = accumulate((size for _, size in partition_sizes), initial=1)
    offset_rows = [
        (partition_id, start)
        for (partition_id, _), start in zip(partition_sizes, start_numbers)
    ]
    offsets = create_local_df(
        df.sparkSession, offset_rows, "partition_no int, first_number bigint"
    )
    return indexed.join(broadcast(offsets), "partition_no").select(
        *df.columns, (col("first_number") + col("row_index")).alias(output_col)
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add row numbers starting at 1 within each group. Scales to groups of any size."""
    numbered = with_global_row_number(df, [*keys, *order], output_col)
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("group_start"))
    return (
        null_safe_join(numbered, group_starts, keys)
        .withColumn(output_col, col(output_col) - col("group_start") + 1)
        .drop("group_start")
    )
