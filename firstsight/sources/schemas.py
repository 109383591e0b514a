"""Schemas for the event and control tables."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# record_id identifies a record within its table, ts is the arrival time and end_time is the device's event time.
COMMON_FIELDS = (
    StructField("record_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("end_time", TimestampNTZType()),
)


def _build_event_schema(string_columns: str) -> StructType:
    names = [*string_columns.split(), "device_product"]
    return StructType(
        [*COMMON_FIELDS, *(StructField(name, StringType()) for name in names)]
    )


_CHANGE_COLUMNS = "operation attacker_user_name device_host"
_LOGON_COLUMNS = "event_class_id target_user_name attacker_user_name device_host logon_type attacker_address target_address"

EVENT_SCHEMAS = {
    "mail_tracking": _build_event_schema(
        "event_id sender_address recipient_address server_hostname client_hostname message_id"
    ).add("total_bytes", LongType()),
    "windows_logons": _build_event_schema(_LOGON_COLUMNS),
    "unix_logons": _build_event_schema(f"{_LOGON_COLUMNS} outcome command_line"),
    "vpn_access": _build_event_schema(
        "operation target_user_name attacker_address target_address source_region device_host"
    ),
    "account_actions": _build_event_schema(f"{_CHANGE_COLUMNS} target_user_name"),
    "ou_changes": _build_event_schema(
        f"{_CHANGE_COLUMNS} target_user_name old_ou new_ou"
    ),
    "group_actions": _build_event_schema(f"{_CHANGE_COLUMNS} group_name group_scope"),
    "group_member_actions": _build_event_schema(
        f"{_CHANGE_COLUMNS} group_name target_user_name member_kind"
    ),
}

EVENT_TABLES = tuple(EVENT_SCHEMAS)

# Tables that control detection or hold feedback on it. Unlike event tables, they have no site-specific columns.
CONTROL_SCHEMAS = {
    "rule_lines": "line_no bigint, line_text string",
    "proposed_rule_lines": "line_no bigint, line_text string",
    "rule_exemptions": "exemption_id bigint, anomaly_code string, actor string, valid_until timestamp_ntz",
    "source_configs": "config_name string, config_text string",
    "saved_marks": "file_name string, database_name string, source_table string, file_text string",
    "mail_reviews": "review_id bigint, record_id bigint, reviewed_at timestamp_ntz, verdict string",
}


class SchemaMismatchError(ValueError):
    """Raised when a table's schema is not valid for an event table."""


def require_common_fields(table: str, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if a column required by every job is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in schema}
    mismatches = [
        field.simpleString()
        for field in COMMON_FIELDS
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"event table {table} needs the columns {', '.join(mismatches)}"
        )
