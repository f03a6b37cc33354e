"""Utilities for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.session import new_scratch_path
from martwright.sources import files

# Processing a slice requires tens of times its size in intermediate arrays.
SLICE_SIZE = 1 << 21
# Fibonacci hashing multiplier (2**64 divided by the golden ratio): odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

type Columns = Sequence[pa.Array | np.ndarray | list]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of rows to produce columns matching ``schema``."""
    return map_partitions(
        df, lambda batches: map(func, slices(batches, sized_by)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group to produce columns matching ``schema``. The caller must bound the group size.

    Repartitions by all keys, since Spark could otherwise reuse a possibly skewed partitioning on a subset of them.
    """
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(group):
        return pa.Table.from_batches(
            [_batch(func(pa.concat_batches(group.to_batches())), arrow_schema)]
        )

    return df.repartition(*keys).groupBy(*keys).applyInArrow(process_group, schema)


def slices(
    batches: Iterator[pa.RecordBatch], sized_by: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, about every ``size`` bytes or elements of a string, binary or list column."""
    for batch in batches:
        column = batch[sized_by]
        lengths = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        slice_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
        for start, stop in runs(slice_ids):
            yield batch.slice(start, stop - start)


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal values."""
    bounds = run_bounds(values).tolist()
    return list(zip(bounds, bounds[1:]))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending with the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def sliding_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes preceding each position, including the end, as a zero-padded little-endian uint64."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([np.zeros(8, np.uint8), data]),
        strides=(1,),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unpack_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column. The column must not contain nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the segments of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column without nulls, in units of ``dtype``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


@lru_cache(maxsize=8)
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors. Skipped if it was loaded from an archive, which they already have."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(
        zip_buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.create_file_atomically(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
