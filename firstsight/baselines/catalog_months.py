"""Monthly baseline tables in the configured databases, written and read by qualified name."""

import threading
from collections import defaultdict
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from firstsight.baselines.month_tables import (
    RETENTION,
    MonthStore,
    MonthlyBaselineTable,
)
from firstsight.functions.frames import collect_bounded, create_local_df
from firstsight.functions.quoting import quoted
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.sinks.tables import CatalogTable
from firstsight.sources.catalogs import CatalogStore

LOG_SUFFIX = "_builds"
LOG_SCHEMA = "anomaly_class string, entry_no bigint, built_at timestamp_ntz, build string, column_list string"


class CatalogMonthlyBaselineTable(MonthlyBaselineTable):
    """Append-only table whose rows are tagged with a ``build`` id. A small log table tracks the active builds.

    The latest log entry for a build time takes precedence, and an entry with a null build id marks it as expired.
    Deleting expired rows is left to the database's own retention policy on ``built_at``.
    """

    def __init__(
        self,
        store: CatalogStore,
        name: str,
        anomaly_class: str,
        write_lock: threading.Lock,
    ):
        database, _, table = name.partition(".")
        self._spark = store.spark
        self._name = store.qualified_name(table, database)
        self._log = CatalogTable(
            store.spark, store.qualified_name(table + LOG_SUFFIX, database), LOG_SCHEMA
        )
        self._class = anomaly_class
        self._writing = write_lock
        with write_lock:
            class_log = self._log.read().where(col("anomaly_class") == anomaly_class)
        self._entries = sorted(
            collect_bounded(class_log, "logged builds"),
            key=lambda entry: entry.entry_no,
        )

    def add(self, df: DataFrame, built_at: datetime) -> None:
        build_id = uuid4().hex
        df = df.withColumns(
            {"built_at": timestamp_ntz_lit(built_at), "build": lit(build_id)}
        )
        with self._writing:
            CatalogTable(self._spark, self._name, df.schema).append(df)
        self._record(built_at, build_id, "\n".join(df.columns))

    def expire(self, now: datetime, retention: timedelta = RETENTION) -> None:
        for built_at in self.builds():
            if built_at <= now - retention:
                self._record(built_at, None, None)

    def builds(self) -> list[datetime]:
        return sorted(
            built_at for built_at, entry in self._in_force().items() if entry.build
        )

    def read(self, built_at: datetime) -> DataFrame:
        entry = self._in_force()[built_at]
        with self._writing:
            df = self._spark.table(self._name).where(col("build") == entry.build)
        return df.select(*map(quoted, entry.column_list.split("\n")))

    def _in_force(self) -> dict[datetime, Row]:
        return {entry.built_at: entry for entry in self._entries}

    def _record(
        self, built_at: datetime, build: str | None, column_list: str | None
    ) -> None:
        seq_no = self._entries[-1].entry_no + 1 if self._entries else 1
        entry = Row(
            anomaly_class=self._class,
            entry_no=seq_no,
            built_at=built_at,
            build=build,
            column_list=column_list,
        )
        with self._writing:
            self._log.append(create_local_df(self._spark, [entry], LOG_SCHEMA))
        self._entries.append(entry)


def create_catalog_month_store(store: CatalogStore) -> MonthStore:
    """Create a catalog-backed ``MonthStore``. A lock serializes writes from anomaly classes that share a table."""
    locks = defaultdict(threading.Lock)
    return MonthStore(
        lambda name, anomaly_class: CatalogMonthlyBaselineTable(
            store, name, anomaly_class, locks[name]
        )
    )
