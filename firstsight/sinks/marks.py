"""Persist detection watermarks between runs."""

from pyspark.sql import DataFrame, SparkSession

from firstsight.functions.frames import collect_bounded, create_local_df
from firstsight.sinks.tables import VersionedTable
from firstsight.sources.marks import Watermarks

WATERMARK_SCHEMA = "database_name string, source_table string, mark timestamp_ntz"


class WatermarkTable:
    """Watermark storage with microsecond precision. A run's watermarks are committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, WATERMARK_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self) -> Watermarks:
        return {
            (database, table): watermark
            for database, table, watermark in collect_bounded(self.read(), "marks")
        }

    def advance(self, updates: Watermarks) -> Watermarks:
        """Advance watermarks and return them all. Those with a missing or older value in ``updates`` are unchanged."""
        stored = self.load()
        merged = {
            **stored,
            **{
                key: max(watermark, stored.get(key, watermark))
                for key, watermark in updates.items()
            },
        }
        if merged != stored:
            rows = [(*key, watermark) for key, watermark in merged.items()]
            self._table.replace(
                create_local_df(self._table.spark, rows, WATERMARK_SCHEMA).coalesce(1)
            )
        return merged
