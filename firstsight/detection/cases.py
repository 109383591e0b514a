"""Merge repeated alerts from successive runs into cases, with one row per new key."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, isnull, lit

from firstsight.clock import DEFAULT_CLOCK, TICK, RunClock, filter_by_periods
from firstsight.functions.frames import union_by_name, build_string_schema
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.joins import null_safe_join
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import UpsertTable, VersionedTable
from firstsight.sources.feeds import ACCOUNT_HOST, UNIX_ATTEMPTS

CASE_COLUMNS_SCHEMA = (
    "opened_run timestamp_ntz, latest_run timestamp_ntz, runs bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, records bigint"
)
MERGE_AGGREGATIONS = {
    "opened_run": F.min,
    "latest_run": F.max,
    "runs": F.sum,
    "first_ts": F.min,
    "last_ts": F.max,
    "records": F.sum,
}


class CaseTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = list(keys)
        table = VersionedTable(
            spark, path, f"{build_string_schema(keys)}, {CASE_COLUMNS_SCHEMA}"
        )
        min_columns = [
            column
            for column, agg_func in MERGE_AGGREGATIONS.items()
            if agg_func is F.min
        ]
        self._cases = UpsertTable(
            table,
            keys,
            min_columns,
            highest=[
                column for column in MERGE_AGGREGATIONS if column not in min_columns
            ],
        )

    def read(self) -> DataFrame:
        return self._cases.read().select(*self._keys, *MERGE_AGGREGATIONS)

    def upsert(self, alerts_df: DataFrame, run_time: datetime) -> None:
        """Upsert one run's ``first_ts``, ``last_ts`` and ``records`` per key, writing only the affected cases.

        Runs are applied in time order, so a case with ``latest_run >= run_time`` already includes this run and is skipped.
        """
        run_ts = timestamp_ntz_lit(run_time)
        incoming_df = materialize(
            alerts_df.withColumns(
                {"opened_run": run_ts, "latest_run": run_ts, "runs": lit(1)}
            ),
            "alerts",
        )
        existing_df = self._cases.read(near=incoming_df).withColumn(
            "applied", col("latest_run") >= run_ts
        )
        agg_exprs = [
            agg_func(column).alias(column)
            for column, agg_func in MERGE_AGGREGATIONS.items()
        ]
        needs_upsert = bool_or(isnull("applied")) & (count_if("applied") == 0)
        self._cases.upsert(
            union_by_name([existing_df, incoming_df])
            .groupBy(self._keys)
            .agg(*agg_exprs, needs_upsert.alias("due"))
            .where("due")
        )
        self._cases.compact()


def anomaly_case_upsert(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    runs: int = 4,
) -> DataFrame:
    """Run the Unix logon rule hourly and return the resulting cases. The first run reads from midnight."""
    attempts_df = UNIX_ATTEMPTS.read(spark, data_dir)
    baseline_keys_df = materialize(
        filter_by_periods(attempts_df, clock.baseline).select(ACCOUNT_HOST).distinct(),
        "known-keys",
    )
    case_table = CaseTable(
        spark, output or make_scratch_path(spark, "cases"), ACCOUNT_HOST
    )
    watermark = clock.midnight
    for run_clock in clock.series(runs, timedelta(hours=1)):
        activity_df = (
            filter_by_periods(attempts_df, run_clock.since(watermark + TICK))
            .groupBy(ACCOUNT_HOST)
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count_distinct("record_id").alias("records"),
            )
        )
        case_table.upsert(
            null_safe_join(activity_df, baseline_keys_df, ACCOUNT_HOST, "left_anti"),
            run_clock.run_time,
        )
        watermark = max(watermark, run_clock.run_time)
    return case_table.read()
