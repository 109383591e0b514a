"""Helpers for building small test tables. All names, addresses and verdicts in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firstsight.sources.schemas import EVENT_SCHEMAS

RULE_HEADER = "anomaly_class;anomaly_code;name;desc;type;fields;target_field;req_fields;write_database;write_table;threshold"
SCHEMAS = {
    **{table: to_arrow_schema(schema) for table, schema in EVENT_SCHEMAS.items()},
    "mail_reviews": pa.schema(
        {
            "review_id": "int64",
            "record_id": "int64",
            "reviewed_at": "timestamp[us]",
            "verdict": "string",
        }
    ),
    "rule_lines": pa.schema({"line_no": "int64", "line_text": "string"}),
    "proposed_rule_lines": pa.schema({"line_no": "int64", "line_text": "string"}),
    "rule_exemptions": pa.schema(
        {
            "exemption_id": "int64",
            "anomaly_code": "string",
            "actor": "string",
            "valid_until": "timestamp[us]",
        }
    ),
    "source_configs": pa.schema({"config_name": "string", "config_text": "string"}),
    "saved_marks": pa.schema(
        dict.fromkeys(
            ["file_name", "database_name", "source_table", "file_text"], "string"
        )
    ),
}

_record_ids = count(1)


def at(time: str | datetime) -> datetime:
    """Parse ``03-15 08:00`` as a time in 2025, or ``08:00`` as a time on the default run date."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(
        f"2025-{time}" if " " in time else f"2025-03-31 {time}"
    )


def make_event(time: str | datetime, **columns) -> dict:
    """Build an event with a unique record ID and no arrival lag."""
    return {
        "record_id": next(_record_ids),
        "ts": at(time),
        "end_time": at(time),
        **columns,
    }


def make_mail_event(
    time: str | datetime, sender: str | None, recipient: str | None, **columns
) -> dict:
    return make_event(
        time,
        **{
            "event_id": "SEND",
            "sender_address": sender,
            "recipient_address": recipient,
            **columns,
        },
    )


def logon(
    time: str | datetime, account: str | None, host: str | None, **columns
) -> dict:
    return make_event(
        time,
        **{
            "event_class_id": "LOGON",
            "target_user_name": account,
            "device_host": host,
            **columns,
        },
    )


def make_vpn_event(
    time: str | datetime, account: str | None, address: str | None, **columns
) -> dict:
    defaults = {
        "operation": "Access granted",
        "target_user_name": account,
        "attacker_address": address,
    }
    return make_event(time, **{**defaults, **columns})


def make_product_config(database: str, **tables: Mapping) -> dict:
    """Build the config entry for one product."""
    return {
        "host": f"{database}.invalid",
        "port": "1",
        "database": database,
        "tables": tables,
    }


class Site:
    """A directory of Parquet tables. Each ``add`` appends a part file to simulate newly arrived data."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, table: str, rows: Iterable[Mapping]) -> "Site":
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), SCHEMAS[table])
        pq.write_table(
            arrow_table,
            table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet",
        )
        return self

    def set_rules(self, rules: Sequence[str], table: str = "rule_lines") -> "Site":
        lines = [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate([RULE_HEADER, *rules], start=1)
        ]
        self.folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(lines, SCHEMAS[table]),
            self.folder / f"{table}.parquet",
        )
        return self

    def configure(self, rules: Sequence[str], **configs: Mapping | str) -> "Site":
        self.set_rules(rules)
        texts = {
            name: config if isinstance(config, str) else json.dumps(config)
            for name, config in configs.items()
        }
        return self.add(
            "source_configs",
            (
                {"config_name": name, "config_text": text}
                for name, text in texts.items()
            ),
        )

    def completed(self) -> "Site":
        """Create any missing tables as empty tables."""
        for table in SCHEMAS:
            if not (self.folder / f"{table}.parquet").exists():
                self.add(table, [])
        return self
