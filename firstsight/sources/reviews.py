"""Read analyst verdicts on mail records as labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from firstsight.functions.times import timestamp_ntz_lit
from firstsight.sources.stores import read_table


def read_mail_labels(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Return a ``malicious`` flag per ``record_id`` from its latest benign or malicious verdict as of ``until``."""
    reviews_df = read_table(spark, data_dir, "mail_reviews").where(
        col("verdict").isin("benign", "malicious")
    )
    if until:
        reviews_df = reviews_df.where(col("reviewed_at") <= timestamp_ntz_lit(until))
    latest_label = max_by(
        col("verdict") == "malicious", struct("reviewed_at", "review_id")
    )
    return reviews_df.groupBy("record_id").agg(latest_label.alias("malicious"))
