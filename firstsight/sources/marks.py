"""Read watermarks: the arrival time up to which detection has processed each database and table."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)

from firstsight.folders import Folder, child_path
from firstsight.functions.frames import (
    collect_bounded,
    union_or_empty,
    build_string_schema,
)
from firstsight.functions.times import to_local_time
from firstsight.settings import DEFAULT_ZONE
from firstsight.sources.configs import CATALOG_SUFFIX

Watermarks = Mapping[tuple[str, str], datetime]

WATERMARK_KEY = ["database_name", "source_table"]
TIME_WITH_OFFSET_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
MISSING_SECONDS_PATTERN = r"([T ]\d\d:\d\d)(?=[Z+-])"


def read_watermark_files(
    spark: SparkSession, folder: str, tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read the JSON files in each table's ``<catalog>_<table>`` subfolder as ``WATERMARK_KEY`` and ``file_text``."""

    def read_table_files(database: str, table: str) -> DataFrame | None:
        path = child_path(folder, f"{database.lower()}{CATALOG_SUFFIX}_{table}")
        if not Folder(spark, path).exists():
            return None
        text_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
        return text_df.select(lit(database), lit(table), "value").toDF(
            *WATERMARK_KEY, "file_text"
        )

    dfs = (df for key in tables if (df := read_table_files(*key)) is not None)
    return union_or_empty(
        spark, dfs, build_string_schema([*WATERMARK_KEY, "file_text"])
    )


def parse_watermarks(files_df: DataFrame, zone: str = DEFAULT_ZONE) -> Watermarks:
    """Return each table's latest watermark in local time, skipping empty and malformed JSON files."""
    raw_timestamp = try_variant_get(
        try_parse_json("file_text"), "$.last_occurrence", "string"
    )
    with_seconds = regexp_replace(raw_timestamp, MISSING_SECONDS_PATTERN, "$1:00")
    timestamp = when(
        raw_timestamp.rlike(TIME_WITH_OFFSET_PATTERN),
        with_seconds.try_cast("timestamp_ltz"),
    )
    latest_df = files_df.groupBy(WATERMARK_KEY).agg(
        to_local_time(F.max(timestamp), zone)
    )
    return {
        (database, table): ts
        for database, table, ts in collect_bounded(latest_df, "marks")
        if ts
    }
