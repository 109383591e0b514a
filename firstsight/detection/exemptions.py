"""Suppress alerts for actors that analysts have exempted from a rule, such as bots and service accounts."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, isnull

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.continuous import period_id
from firstsight.detection.job import build_anomalies
from firstsight.detection.today import find_todays_alerts
from firstsight.folders import child_path
from firstsight.functions.frames import drop_null_rows, union_by_name
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.joins import null_safe_join, with_match_flag
from firstsight.operators.timejoins import asof_join
from firstsight.plans.rulebook import load_rulebook
from firstsight.plans.scans import RULE_KEY
from firstsight.scratch import materialize, make_scratch_path
from firstsight.session import run_pair_concurrently
from firstsight.sinks.anomalies import ANOMALY_SCHEMA, AnomalySink, AnomalyTable
from firstsight.sinks.tables import write_and_reload
from firstsight.sources.stores import read_table

RULE_ACTOR_KEY = ["anomaly_code", "target_value"]


def with_exemption_id(alerts_df: DataFrame, exemptions_df: DataFrame) -> DataFrame:
    """Add the minimum ``exemption_id`` valid for each alert's rule and actor at its ``ts``, or null if none applies.

    Each expiry time is mapped to the minimum ID still valid at that time. A forward as-of join then matches each alert
    to the first expiry at or after it, which avoids fanning out to all exemptions for the actor.
    """
    expiry_ts = coalesce("valid_until", timestamp_ntz_lit(datetime.max)).alias("ts")
    grouped_by_expiry = drop_null_rows(
        exemptions_df.withColumnRenamed("actor", "target_value"), RULE_ACTOR_KEY
    ).groupBy(*RULE_ACTOR_KEY, expiry_ts)
    running_min_id = F.min("exemption_id").over(
        Window.partitionBy(RULE_ACTOR_KEY).orderBy(desc("ts"))
    )
    min_ids_df = grouped_by_expiry.agg(
        F.min("exemption_id").alias("exemption_id")
    ).withColumn("exemption_id", running_min_id)
    joined_df = asof_join(
        alerts_df, min_ids_df, RULE_ACTOR_KEY, "exemption", forward=True
    )
    return joined_df.select(*alerts_df.columns, "exemption.exemption_id")


@dataclass(frozen=True)
class ExemptingSink:
    """Forwards non-exempt anomalies to the wrapped sink and writes suppressed anomalies to a separate table."""

    raised: AnomalySink
    hidden: AnomalyTable
    exemptions: DataFrame

    @classmethod
    def before(
        cls, sink: AnomalySink, exemptions_df: DataFrame, suppressed_path: str
    ) -> "ExemptingSink":
        schema = f"{ANOMALY_SCHEMA}, exemption_id bigint"
        return cls(
            sink,
            AnomalyTable.at(exemptions_df.sparkSession, suppressed_path, schema),
            exemptions_df,
        )

    def write(self, anomalies_df: DataFrame, run_day: date) -> None:
        annotated_df = materialize(
            with_exemption_id(materialize(anomalies_df, "alerts"), self.exemptions),
            "exempted",
        )
        run_pair_concurrently(
            annotated_df.sparkSession,
            lambda: self.raised.write(
                annotated_df.where(isnull("exemption_id")).drop("exemption_id"), run_day
            ),
            lambda: self.hidden.write(
                annotated_df.where(isnotnull("exemption_id")), run_day
            ),
        )

    def read(self, run_day: date | None = None) -> DataFrame:
        return self.raised.read(run_day)

    def report(self, run_day: date | None = None) -> DataFrame:
        """Return every exemption with its suppressed alert count in ``hidden_alerts``."""
        alert_counts_df = (
            self.hidden.read(run_day)
            .groupBy("exemption_id")
            .agg(count("*").alias("hidden_alerts"))
        )
        return self.exemptions.join(alert_counts_df, "exemption_id", "left").fillna(
            {"hidden_alerts": 0}
        )


def rule_exemptions(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Return today's alerts for all rules, flagging those suppressed by the ``rule_exemptions`` table as ``hidden``.

    Writes ``anomalies`` (raised), ``hidden`` (suppressed) and ``report`` (counts per exemption) under ``output``.
    """
    output = output or make_scratch_path(spark, "exemptions")
    anomaly_table = AnomalyTable.at(spark, child_path(output, "anomalies"))
    sink = ExemptingSink.before(
        anomaly_table,
        read_table(spark, data_dir, "rule_exemptions"),
        child_path(output, "hidden"),
    )
    alerts_df = find_todays_alerts(load_rulebook(spark, data_dir), clock)
    alerts_df = alerts_df.withColumn(
        "period_start", coalesce("slot_start", timestamp_ntz_lit(clock.midnight))
    )
    sink.write(build_anomalies(spark, [alerts_df], clock, period_id()), clock.day)
    write_and_reload(sink.report(clock.day), child_path(output, "report"))
    is_suppressed = isnotnull("exemption_id").alias("hidden")
    all_anomalies_df = union_by_name(
        [sink.read(clock.day), sink.hidden.read(clock.day)]
    )
    return all_anomalies_df.select(
        *RULE_KEY,
        "ts",
        col("target_value").alias("actor"),
        is_suppressed,
        "exemption_id",
    )


def exemption_expiry_preview(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    notice: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return active exemptions that expire within ``notice``, so that analysts can renew or remove them in time.

    ``alerts_today`` counts today's alerts for the rule and actor, showing what would be raised after expiry.
    ``is_renewed`` is true if another exemption for the same rule and actor is valid beyond the notice period.
    Exemptions with a null rule or actor are excluded.
    """
    join_keys = ["anomaly_code", "actor"]
    notice_end = timestamp_ntz_lit(clock.run_time + notice)
    exemptions_df = drop_null_rows(
        read_table(spark, data_dir, "rule_exemptions"), join_keys
    )
    expiring_df = exemptions_df.where(
        col("valid_until").between(timestamp_ntz_lit(clock.run_time), notice_end)
    )
    renewed_keys_df = (
        exemptions_df.where(isnull("valid_until") | (col("valid_until") > notice_end))
        .select(join_keys)
        .distinct()
    )
    alerts_df = find_todays_alerts(
        load_rulebook(spark, data_dir), clock
    ).withColumnRenamed("target_value", "actor")
    alert_counts_df = alerts_df.groupBy(join_keys).agg(count("*").alias("alerts_today"))
    expiring_with_counts_df = null_safe_join(
        expiring_df.select("exemption_id", *join_keys, "valid_until"),
        alert_counts_df,
        join_keys,
        "left",
    )
    return with_match_flag(
        expiring_with_counts_df.fillna({"alerts_today": 0}),
        renewed_keys_df,
        join_keys,
        "is_renewed",
    )
