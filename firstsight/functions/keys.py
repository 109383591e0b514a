"""Null-safe helpers for comparing, hashing and identifying keys."""

import hashlib
import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    hll_sketch_agg,
    lit,
    sha2,
    struct,
    to_json,
    try_element_at,
)

from firstsight.functions.quoting import quoted

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error below one percent.
SKETCH_PRECISION = 14


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def map_lookup(
    mapping: Mapping[str, object], key: Column, value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>"), key
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    quoted_keys = [quoted(key) for key in keys]
    hash_inputs = [*quoted_keys, *(f"{name} IS NULL" for name in quoted_keys)]
    return expr(f"xxhash64({', '.join(hash_inputs)})")


def prepend_key_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash column to ``keys`` to speed up sort-based operations without changing the grouping.

    Spark sorts fastest when the leading column has high cardinality, unlike a rule code or a skewed actor column.
    """
    return [key_hash(keys).alias("key_hash"), *keys] if keys else []


def distinct_sketch(*keys: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's keys, hashed first so nulls and empty strings are counted."""
    return hll_sketch_agg(key_hash(keys), SKETCH_PRECISION)


def deterministic_id(*parts: Column | str) -> Column:
    """Return an ID derived only from ``parts``, so it is stable across task retries and reruns.

    JSON encoding distinguishes null from an empty string and avoids collisions from delimiters inside values.
    """
    columns = [col(part) if isinstance(part, str) else part for part in parts]
    parts_struct = struct(
        *[column.alias(str(index)) for index, column in enumerate(columns)]
    )
    return sha2(to_json(parts_struct, {"ignoreNullFields": "false"}), 256)


def short_digest(*settings: object) -> str:
    """Return a short fingerprint of ``settings``, used to check whether stored data was built with them."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]
