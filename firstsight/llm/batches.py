"""Apply vectorized functions to a DataFrame in size-bounded chunks (slabs), so task memory is independent of input size.

Functions always receive valid UTF-8: invalid bytes are replaced with U+FFFD, matching Spark's own string functions.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema

from firstsight.functions.frames import to_nullable_schema
from firstsight.functions.quoting import quoted
from firstsight.llm.arrays import lengths_to_offsets, find_run_starts

SLAB_BYTES = 2 << 20
# Per-row overhead added to the text size, which bounds the number of rows in a slab.
ROW_BYTES = 64

Columns = Iterable[pa.Array | np.ndarray | list]


def iter_slab_slices(values: pa.Array, slab_bytes: int) -> Iterator[slice]:
    """Slice an array of texts or lists into evenly sized slabs of up to about ``slab_bytes``, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + ROW_BYTES)
    num_slabs = offsets[-1] // slab_bytes + 1
    starts = find_run_starts(offsets[:-1] * num_slabs // max(offsets[-1], 1))
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def repaired(values: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD. Non-string arrays are returned unchanged."""
    if values.type in (pa.string(), pa.large_string()):
        try:
            values.validate(full=True)
        except pa.ArrowInvalid:
            raw_texts = values.cast(pa.large_binary()).to_pylist()
            return pa.array(
                [
                    None if raw is None else raw.decode(errors="replace")
                    for raw in raw_texts
                ],
                values.type,
            )
    return values


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and the Arrow and NumPy allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
):
    """Apply ``mapInArrow`` with a function that yields columns instead of record batches."""
    arrow_schema = to_arrow_schema(to_nullable_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def map_slabs(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Map each slab of rows to any number of output rows."""

    def process_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_slab_slices(batch[sized_by], slab_bytes):
                yield func(
                    to_record_batch(
                        map(repaired, batch[row_slice].columns), batch.schema
                    )
                )

    return map_batches(df, process_slabs, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Columns], schema: str
) -> DataFrame:
    """Map each row to any number of output rows. Intended for a small number of large rows."""

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch.slice(i, 1).to_pylist()[0])
            for batch in batches
            for i in range(len(batch))
        )

    return map_batches(df, process_rows, schema)


def computed(
    input_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slab_bytes: int = SLAB_BYTES,
) -> Column:
    """Build a struct column by applying ``func`` to each slab of ``input_col``, with one output row per input row."""
    return_type = to_nullable_schema(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_slabs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slab_slices(values, slab_bytes):
                yield to_record_batch(
                    func(repaired(values[row_slice])), arrow_schema
                ).to_struct_array()
        _release_memory()

    # The UDF is deterministic, but is marked otherwise so the optimizer does not rerun it for each use of its result.
    return arrow_udf(process_slabs, return_type).asNondeterministic()(quoted(input_col))


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Add the ``computed`` columns, replacing any with the same names. Only ``input_col`` is serialized to Python."""
    output_cols = to_nullable_schema(schema).names
    passthrough = struct(
        *[quoted(name) for name in df.columns if name.lower() not in output_cols]
    )
    combined = df.select(
        passthrough.alias("kept"),
        computed(input_col, func, schema, slab_bytes).alias("added"),
    )
    return combined.select("kept.*", "added.*")
