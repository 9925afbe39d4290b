"""Caching and allocator tuning for Python workers, which Spark reuses across tasks."""

import ctypes
import platform
from collections.abc import Callable, Hashable
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

REUSE_MEMORY_KEY = "spark.geomerge.worker.reuseMemory"
"""Spark config key. If true, operators tune the allocator of each worker they run in, for the worker's lifetime."""

# glibc mallopt parameters: how much free memory malloc retains, and the allocation size at which it uses mmap.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3

_worker_cache: dict[Hashable, Any] = {}


def kept[T](key: Hashable, factory: Callable[[], T]) -> T:
    """Get or create a large object that is cached across tasks. Each worker holds one entry, so a new key evicts it."""
    if key not in _worker_cache:
        clear_worker_cache()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def clear_worker_cache() -> None:
    """Evict any object cached by an earlier task."""
    _worker_cache.clear()


def enable_memory_reuse(spark: SparkSession) -> None:
    """Set ``REUSE_MEMORY_KEY`` to true unless it is already set. Intended for jobs with a dedicated session."""
    spark.conf.set(REUSE_MEMORY_KEY, spark.conf.get(REUSE_MEMORY_KEY, "true"))


def is_memory_reuse_enabled() -> bool:
    """Return whether the caller is running in a task whose session has ``REUSE_MEMORY_KEY`` enabled."""
    task_context = TaskContext.get()
    return (
        task_context is not None
        and str(task_context.getLocalProperty(REUSE_MEMORY_KEY)).lower() == "true"
    )


def configure_worker_memory() -> None:
    """Tune the worker's allocator to reuse memory across batches, if enabled for the session.

    By default the allocator returns freed memory to the OS. On virtual machines, the page faults from reallocating
    it can cost several times as much as the computation itself.
    """
    if is_memory_reuse_enabled():
        _tune_allocator()


@cache
def _tune_allocator() -> None:
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_TRIM_THRESHOLD, 128 * 2**20)
        mallopt(_MMAP_THRESHOLD, 32 * 2**20)
        pa.set_memory_pool(pa.system_memory_pool())
