"""Quote identifiers and format literals for Spark SQL expressions.

Expressions that are rebuilt for every source and rule are written as SQL strings. That takes one JVM call,
whereas the equivalent tree of ``Column`` objects takes hundreds.
"""

from collections.abc import Iterable
from datetime import datetime


def quoted(*name_parts: str) -> str:
    """Backtick-quote a column or table identifier so that it can contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def text_literal(value: str) -> str:
    """Return a hex-encoded string literal, so rule file values cannot inject SQL under any parser setting."""
    return f"CAST(X'{value.encode().hex()}' AS string)"


def time_literal(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat(' ', 'microseconds')}'"


def string_array_sql(columns: Iterable[str]) -> str:
    """Return SQL that combines string columns into an array, which is empty if no columns are given."""
    return f"CAST(array({', '.join(map(quoted, columns))}) AS array<string>)"
