"""Run the baseline and detection jobs on Spark catalogs, accessing events, baselines and anomalies by qualified name."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firstsight.baselines.catalog_months import create_catalog_month_store
from firstsight.baselines.month_tables import NIGHTLY_BUILD_TIME, build_month_tables
from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.job import find_anomalies
from firstsight.folders import Folder, child_path
from firstsight.functions.keys import map_lookup, short_digest
from firstsight.functions.quoting import quoted
from firstsight.plans.rulebook import UNROUTED, RuleBook, load_rulebook
from firstsight.plans.scans import RULE_KEY
from firstsight.plans.validation import LISTLIKE
from firstsight.scratch import make_scratch_path
from firstsight.session import run_concurrently
from firstsight.sinks.anomalies import AnomalyTable, RoutedAnomalies
from firstsight.sinks.tables import CatalogTable
from firstsight.sources.catalogs import (
    CatalogStore,
    Connection,
    get_configured_connections,
)
from firstsight.sources.configs import CATALOG_SUFFIX
from firstsight.sources.stores import read_table, table_path


def create_catalog_sink(
    rulebook: RuleBook, store: CatalogStore, unrouted_path: str | None = None
) -> RoutedAnomalies:
    """Create a sink that routes anomalies to ``database.table`` destinations in the store's catalogs.

    Anomalies without a destination are written to ``unrouted_path`` if given, otherwise to ``unrouted.anomalies``.
    """

    def open_table(destination: str, schema: str) -> AnomalyTable:
        if destination == UNROUTED and unrouted_path:
            return AnomalyTable.at(rulebook.spark, unrouted_path, schema)
        database, _, table = destination.partition(".")
        qualified_name = store.qualified_name(table or "anomalies", database)
        return AnomalyTable(
            CatalogTable(rulebook.spark, qualified_name, schema, "run_day")
        )

    return RoutedAnomalies(rulebook, open_table)


def register_parquet_databases(
    rulebook: RuleBook,
    connections: Sequence[Connection],
    data_dir: str,
    warehouse_dir: str,
) -> CatalogStore:
    """Register each Parquet-backed database once in the session catalog, recording its host and port as properties.

    Event tables are registered as external tables, and new tables are created under ``warehouse_dir``. Namespaces
    include a hash of both directory paths so that multiple sites can be registered without name collisions.
    """
    spark = rulebook.spark
    path_hash = short_digest(data_dir, warehouse_dir)
    store = CatalogStore(
        spark, lambda database: quoted(f"{database}{CATALOG_SUFFIX}_{path_hash}")
    )
    destination_databases = {
        rulebook.destination(rule, product).partition(".")[0]
        for rule, product in rulebook.applications
    }
    unconfigured_databases = destination_databases - {
        connection.database for connection in connections
    }
    for connection in [*connections, *map(Connection, unconfigured_databases)]:
        db_properties = {"host": connection.host or "", "port": connection.port or ""}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {store.namespace(connection.database)} LOCATION :location "
            "WITH DBPROPERTIES ('host' = :host, 'port' = :port)",
            args={
                "location": child_path(warehouse_dir, connection.database),
                **db_properties,
            },
        )

    def register_table(database_and_table: tuple[str, str]) -> None:
        database, table = database_and_table
        if not store.offers(table, database):
            location = Folder(spark, table_path(data_dir, table)).absolute_path()
            schema = rulebook.store.table(table, database).schema
            spark.catalog.createTable(
                store.qualified_name(table, database), location, "parquet", schema
            )

    run_concurrently(
        spark, register_table, {source.mark_key for source in rulebook.sources}
    )
    return store


def external_store_catalogs(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Run a daily cycle using only qualified table names: build the baselines, run detection, and read the anomalies."""
    rulebook = load_rulebook(spark, data_dir)
    connections = get_configured_connections(
        read_table(spark, data_dir, "source_configs")
    )
    store = register_parquet_databases(
        rulebook, connections, data_dir, output or make_scratch_path(spark, "warehouse")
    )
    rulebook, month_store = replace(rulebook, store=store), create_catalog_month_store(
        store
    )
    build_month_tables(
        rulebook, clock.at(min(NIGHTLY_BUILD_TIME, clock.run_time.time())), month_store
    )

    rulebook = rulebook.with_class_context().only(LISTLIKE)
    sink = create_catalog_sink(rulebook, store)
    sink.write(find_anomalies(rulebook, clock, months=month_store).anomalies, clock.day)
    month_table_by_rule = {
        rule.code: rulebook.month_tables.get(rule.anomaly_class)
        for rule in rulebook.rules
    }
    month_table_col = map_lookup(month_table_by_rule, col("anomaly_code")).alias(
        "month_table"
    )
    return sink.read().select(*RULE_KEY, "ts", month_table_col, "destination")
