"""Helpers for running numpy code over Arrow batches on executors, in size-bounded slices of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from orderloom.llm.columns import text_or_empty
from orderloom.sources.files import qualify_path, write_bytes
from orderloom.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]
Arrays = Iterator[pa.Array]

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this library so it need not be installed on the executors."""

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused, so release memory that other stages may need.
        pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def filter_texts(df: DataFrame, predicate: Callable[[Arrays], Arrays]) -> DataFrame:
    """Keep rows whose ``text`` satisfies ``predicate``. Only text is sent to Python, and only booleans return."""

    def run_task(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from predicate(texts)
        pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession)
    return df.filter(arrow_udf(run_task, "boolean")(text_or_empty()))


def _ship_library(spark: SparkSession) -> None:
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, files("orderloom"), "orderloom")
    folder = scratch_folder(spark, "code")
    path = f"{folder.path}/{folder.name}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an array of non-null strings, and the offsets that delimit each string."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = np.ascontiguousarray(
        offsets if data.itemsize == 1 else offsets * data.itemsize, np.int64
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def slice_by_text_size(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        _, offsets = flatten_to_bytes(batch["text"])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows so no group spans two batches. Rows with equal values in integer column ``key`` must be adjacent."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if buffered and buffered[-1][key][-1].as_py() == keys[-1]:
            buffered.append(batch)
            continue
        last_group_start = run_bounds(keys)[-2]
        if buffered or last_group_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
        buffered = [batch.slice(last_group_start)]
    if buffered:
        yield pa.concat_batches(buffered)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values in a non-empty array."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
