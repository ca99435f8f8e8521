"""Helpers for processing a partition's Arrow record batches with NumPy in bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import clickweir
from clickweir.runtime import create_temp_folder

Batches = Iterable[pa.RecordBatch]

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it to the executors, unless it was already submitted as an archive."""
    package_dir = Path(clickweir.__file__).parent
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    temp_dir = create_temp_folder(spark, "library")
    zip_path = temp_dir / f"{temp_dir.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply a library function with `mapInArrow`. Workers are reused, so each task releases unused Arrow memory."""

    @wraps(func)
    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed `target_size` by less than its last item's size."""
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat `dtype` values and row offsets. The array must not contain nulls."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat values and row offsets into an Arrow binary array. Inverse of `unpack_binary`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_size(
    batches: Batches, col_name: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly `target_bytes` of data in the given column."""
    for batch in batches:
        for chunk_slice in chunk_slices(
            np.diff(unpack_binary(batch[col_name])[1]), target_bytes
        ):
            yield batch[chunk_slice]


def align_batches_to_key(batches: Batches, *key_cols: str) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no key spans two batches. The caller must bound the number of rows per key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_key_start = np.flatnonzero(
            run_start_mask(*(combined[name].to_numpy() for name in key_cols))
        )[-1]
        pending = [combined[last_key_start:]]
        if last_key_start:
            yield combined[:last_key_start]
    yield from pending
