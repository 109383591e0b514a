"""Parse the rule file: a header followed by one rule per line, semicolon-delimited by default."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from firstsight.functions.frames import create_local_df
from firstsight.functions.keys import map_lookup
from firstsight.sources.files import DEFAULT_ENCODING, read_text_file
from firstsight.sources.schemas import CONTROL_SCHEMAS
from firstsight.sources.stores import read_table

# Standard header names, in their default order, mapped to output column names.
RULE_COLUMNS = {
    "anomaly_class": "anomaly_class",
    "anomaly_code": "anomaly_code",
    "name": "rule_name",
    "desc": "description",
    "type": "rule_type",
    "fields": "key_fields",
    "target_field": "target_field",
    "req_fields": "req_fields",
    "write_database": "write_database",
    "write_table": "write_table",
    "threshold": "threshold",
}
# Patterns for headers that have alternative spellings in rule files.
HEADER_PATTERNS = {"anomaly_code": r"(\w+_)?anomaly_code", "threshold": "th?reshold"}
BYTE_ORDER_MARK = "\ufeff"

# Aliases that rule authors can use for event columns.
COLUMN_ALIASES = {
    "duser": "target_user_name",
    "dhost": "device_host",
    "suser": "attacker_user_name",
    "daddr": "target_address",
    "saddr": "attacker_address",
}

DEFAULT_DELIMITER = ";"
DELIMITED_CELL_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|[^{0}]*+){0}'
QUOTED_CELL_PATTERN = r'\A"(?:[^"]++|"")*+"\z'
THRESHOLD_PATTERN = r"\A[0-9]{1,9}\z"


def _split_cells(line: Column, delimiter: str) -> Column:
    pattern = DELIMITED_CELL_PATTERN.format(rf"\x{{{ord(delimiter):x}}}")
    return transform(
        regexp_extract_all(concat(line, lit(delimiter)), lit(pattern)), _parse_cell
    )


def _parse_cell(raw: Column) -> Column:
    cell = trim(raw)
    unquoted = regexp_replace(regexp_replace(cell, r'\A"|"\z', ""), '""', '"')
    value = trim(when(cell.rlike(QUOTED_CELL_PATTERN), unquoted).otherwise(cell))
    return when(value != "", value)


def _resolve_column_alias(name: Column) -> Column:
    return coalesce(map_lookup(COLUMN_ALIASES, name), name)


def _parse_column_list(cell: Column) -> Column:
    names = transform(
        split(coalesce(cell, lit("")), ","),
        lambda item: _resolve_column_alias(trim(item)),
    )
    return array_distinct(array_remove(names, ""))


def _parse_header(lines_df: DataFrame, delimiter: str) -> list[str]:
    cells = _split_cells(ltrim("line_text", lit(BYTE_ORDER_MARK)), delimiter)
    header_row = lines_df.where(col("line_no") == 1).select(cells).first()
    return (
        [header or "" for header in header_row[0]] if header_row else list(RULE_COLUMNS)
    )


def parse_rules(lines_df: DataFrame, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Parse ``line_no`` and ``line_text`` into ``line_no``, the ``RULE_COLUMNS`` and ``fits_header``.

    Column positions come from the header on line 1, and columns missing from it are null. Every other non-blank line
    yields a row, even if it is not a valid rule.
    """
    headers = _parse_header(lines_df, delimiter)
    parsers = {
        "key_fields": _parse_column_list,
        "target_field": _resolve_column_alias,
        "req_fields": _parse_column_list,
        "threshold": lambda cell: when(
            cell.rlike(THRESHOLD_PATTERN), cell.try_cast("int")
        ),
    }
    columns = []
    for standard_header, name in RULE_COLUMNS.items():
        pattern = HEADER_PATTERNS.get(standard_header, standard_header)
        positions = [
            position
            for position, header in enumerate(headers)
            if re.fullmatch(pattern, header)
        ]
        cell = get("cells", positions[0]) if positions else lit(None).cast("string")
        columns.append(parsers[name](cell) if name in parsers else cell)

    rule_lines_df = lines_df.where((col("line_no") > 1) & (trim("line_text") != ""))
    return (
        rule_lines_df.withColumn("cells", _split_cells(col("line_text"), delimiter))
        .select("line_no", *columns, size("cells") == len(headers))
        .toDF("line_no", *RULE_COLUMNS.values(), "fits_header")
    )


def read_rule_file(
    spark: SparkSession, path: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read a rule file into one row of ``line_no`` and ``line_text`` per line."""
    lines = re.split(r"\r?\n", read_text_file(spark, path, encoding))
    return create_local_df(
        spark, enumerate(lines, start=1), CONTROL_SCHEMAS["rule_lines"]
    )


def rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rules, including invalid ones, as typed rows with column aliases resolved."""
    return parse_rules(read_table(spark, data_dir, "rule_lines")).drop("fits_header")
