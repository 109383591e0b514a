"""Sessionize each key's activity based on inactivity gaps."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, lag, lit


def assign_session_numbers(
    slots: DataFrame,
    keys: Sequence[str],
    get_session_cutoff: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Number each key's sessions starting at 1.

    ``slots`` has ``first_occurrence`` and ``last_occurrence`` per key and time slot. Slots must be too short to contain
    a session-ending gap. Each window partition is therefore bounded by the number of slots, not the number of events.
    ``get_session_cutoff`` maps a timestamp to the earliest preceding timestamp that would be in the same session.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_occurrence")
    is_same_session = lag("last_occurrence").over(key_window) >= get_session_cutoff(
        col("first_occurrence")
    )
    flagged = slots.withColumn("opens_session", ~coalesce(is_same_session, lit(False)))
    return flagged.withColumn(
        output_col, count_if("opens_session").over(key_window).cast("int")
    ).drop("opens_session")
