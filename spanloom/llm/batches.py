"""Run vectorized code on slices of Arrow batches, so that task memory is independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.llm.tables import unique_column_name

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Takes one Arrow array per input column and returns one array or list per output column.
BatchFunction = Callable[..., Sequence]


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into ``offsets`` and ``data``; value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array whose value ``i`` holds the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose first column holds at most ``size`` bytes plus one value."""
    for batch in filter(len, batches):
        start_offsets = unpack_binary_array(batch.column(0))[0][:-1]
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(start_offsets // size)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Arrow's memory pool retains freed memory, and Python workers outlive their tasks.
            pa.default_memory_pool().release_unused()
    # The C heap, which backs NumPy arrays, also retains memory. Later slices reuse it, but an idle worker doesn't.
    pa.system_memory_pool().release_unused()


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function for use in tasks that builds a batch with this schema from one array or list per column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(dtype)
                if isinstance(values, pa.Array)
                else pa.array(values, dtype)
            )
            for values, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. Spark's 64 MB default uses several times that in off-heap memory per core."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batch_slices(
    df: DataFrame, batch_fn: BatchFunction, schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Map each slice to any number of rows with ``batch_fn``. The first column of ``df`` determines the slice size."""
    set_default_arrow_batch_size(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (
            build_batch(batch_fn(*batch.columns))
            for batch in slice_batches(batches, size)
        ),
        schema,
    )


def add_computed_columns(
    df: DataFrame, input_cols: Sequence[Column], batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from ``input_cols``, with one output row per input row.

    The first input column determines the slice size. Non-input columns never leave the JVM, and existing columns with
    the same name as an output column are replaced.
    """
    set_default_arrow_batch_size(df.sparkSession)
    build_batch = make_batch_builder(schema)
    output_schema = StructType.fromDDL(schema)
    result_col = unique_column_name(df, "derived")

    def compute_columns(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        ):
            yield build_batch(batch_fn(*batch.columns)).to_struct_array()

    # Mark the UDF nondeterministic, or a filter on an output column makes Spark run it twice, in two workers at once.
    result_df = df.withColumn(
        result_col,
        arrow_udf(compute_columns, output_schema).asNondeterministic()(
            struct(*input_cols)
        ),
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)
