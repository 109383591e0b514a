"""Access event and anomaly tables in external databases by qualified name through Spark catalogs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    flatten,
    inline,
    isnotnull,
    map_values,
    transform,
    try_parse_json,
)

from firstsight.clock import ARRIVAL_INSTANT_COLUMN
from firstsight.functions.frames import collect_bounded
from firstsight.functions.keys import key_hash
from firstsight.functions.quoting import quoted
from firstsight.functions.times import to_local_time
from firstsight.settings import DEFAULT_ZONE
from firstsight.sources.configs import CATALOG_SUFFIX
from firstsight.sources.schemas import COMMON_FIELDS, require_common_fields
from firstsight.sources.stores import EventStore

CONNECTION_FIELDS = ("database", "host", "port", "user", "password")

Namespace = Callable[[str], str]


@dataclass(frozen=True)
class Connection:
    database: str
    host: str | None = None
    port: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)


def get_configured_connections(configs_df: DataFrame) -> list[Connection]:
    """Return one connection per database, deduplicated across products and configurations."""
    fields_ddl = ", ".join(f"{name}: string" for name in CONNECTION_FIELDS)
    parsed_config = try_parse_json("config_text").try_cast(
        f"map<string, map<string, struct<{fields_ddl}>>>"
    )
    entries_df = configs_df.select(
        inline(flatten(transform(map_values(parsed_config), map_values)))
    )
    connections: dict[str, Connection] = {}
    for row in collect_bounded(
        entries_df.where(isnotnull("database")), "configured products"
    ):
        existing = connections.setdefault(row.database, Connection(*row))
        if (existing.host, existing.port) != (row.host, row.port):
            raise ValueError(
                f"database {row.database} is configured at two different addresses"
            )
    return list(connections.values())


def register_catalog(
    spark: SparkSession,
    connection: Connection,
    plugin_class: str,
    options: Mapping[str, str],
) -> None:
    """Register a database as a Spark catalog backed by the connector ``plugin_class``.

    ``options`` are connector-specific and may use the placeholders ``{host}``, ``{port}``, ``{database}``,
    ``{user}`` and ``{password}``.
    """
    config_key = f"spark.sql.catalog.{connection.database}{CATALOG_SUFFIX}"
    connection_params = {
        name: value for name, value in vars(connection).items() if value is not None
    }
    for option, template in options.items():
        try:
            spark.conf.set(
                f"{config_key}.{option}", template.format(**connection_params)
            )
        except KeyError as exc:
            raise ValueError(
                f"option {option} needs {exc}, which database {connection.database} lacks"
            ) from None
    spark.conf.set(config_key, plugin_class)


def own_catalog(database: str) -> str:
    """Return the qualified namespace of a database registered with ``register_catalog``."""
    return quoted(database + CATALOG_SUFFIX, database)


class CatalogStore(EventStore):
    """An event store over arbitrary catalog tables or views. ``namespace`` maps a database to its qualified name.

    ``time_column`` names the arrival time column. Zoned timestamps are converted to the site's local time, and columns
    outside ``COMMON_FIELDS`` are cast to string so any of them can be a key. Tables without a ``record_id`` column get
    a row hash instead, which works equally well for tie-breaking and deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace = own_catalog,
        time_column: str = "ts",
        zone: str = DEFAULT_ZONE,
    ):
        super().__init__(spark)
        self.namespace = namespace
        self.time_column = time_column
        self.zone = zone

    def qualified_name(self, table: str, database: str) -> str:
        return f"{self.namespace(database)}.{quoted(table)}"

    def offers(self, table: str, database: str | None = None) -> bool:
        return self.spark.catalog.tableExists(self.qualified_name(table, database))

    def table(self, table: str, database: str | None = None) -> DataFrame:
        df = self.spark.table(self.qualified_name(table, database)).withColumnRenamed(
            self.time_column, "ts"
        )
        dtypes = dict(df.dtypes)
        common_columns = {column.name for column in COMMON_FIELDS}
        if dtypes.get("ts") == "timestamp":
            df = df.select(
                "*",
                col("ts").alias(ARRIVAL_INSTANT_COLUMN, metadata={"zone": self.zone}),
            )
        local_times = {
            name: to_local_time(col(quoted(name)), self.zone)
            for name in dtypes
            if dtypes[name] == "timestamp"
        }
        string_casts = {
            name: col(quoted(name)).cast("string")
            for name in dtypes.keys() - common_columns
            if dtypes[name] != "string"
        }
        df = df.withColumns(local_times).withColumns(string_casts)
        if "record_id" not in dtypes:
            df = df.withColumn("record_id", key_hash(list(dtypes)))
        require_common_fields(table, df.schema)
        return df
