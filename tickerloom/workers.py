"""Utilities for running Arrow batch functions in Spark's Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.runtime import get_shared_dir

T = TypeVar("T")
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_PACKAGE_DIR = Path(__file__).parent
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_STALL_SECONDS = 1.0
_MAX_PREFETCH_BYTES = 128 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_worker_cache: dict[str, Any] = {}
_task_cache_keys: set[str] = set()


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package.

    Both the executor and its Python worker hold each batch off-heap, so batches are capped at a few
    megabytes unless the session sets its own limit. Workers release unused memory after each task.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Use the same allocator as NumPy so Arrow does not retain a separate pool of freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from map_with_prefetch(function, batches)
        _cleanup_task()

    return rows.mapInArrow(process_partition, schema)


def get_or_create_cached(key: str, factory: Callable[[], T]) -> T:
    """Get or create an expensive object, cached on the worker until a task finishes without using it."""
    if key not in _worker_cache:
        _worker_cache[key] = factory()
    _task_cache_keys.add(key)
    return _worker_cache[key]


def _cleanup_task() -> None:
    for key in _worker_cache.keys() - _task_cache_keys:
        del _worker_cache[key]
    _task_cache_keys.clear()
    pa.default_memory_pool().release_unused()


def map_with_prefetch(
    function: Callable[[Iterator[T]], Iterable[T]],
    batches: Iterator[T],
    stall_seconds: float = _STALL_SECONDS,
    max_bytes: int = _MAX_PREFETCH_BYTES,
) -> Iterator[T]:
    """Apply a function to a task's batches, prefetching input whenever writing output stalls.

    A worker alternates reads and writes on one socket. On some Linux kernels, a TCP socket whose
    receive buffer has overflowed also stops sending until it is read, which would deadlock the task.
    Prefetching stops at ``max_bytes`` to avoid buffering a whole partition when the consumer is slow.
    """
    prefetched: deque[T] = deque()

    def iter_inputs() -> Iterator[T]:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            yield batch

    def has_capacity() -> bool:
        return sum(batch.nbytes for batch in prefetched) < max_bytes

    def prefetch(output_sent: threading.Event) -> None:
        while (
            not output_sent.wait(stall_seconds)
            and has_capacity()
            and (batch := next(batches, None)) is not None
        ):
            prefetched.append(batch)

    with ThreadPoolExecutor(1) as pool:
        for output in function(iter_inputs()):
            output_sent = threading.Event()
            prefetch_future = pool.submit(prefetch, output_sent)
            try:
                yield output
            finally:
                output_sent.set()
            prefetch_future.result()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the workers, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or sc in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{get_shared_dir(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    files.create(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(sc)
