"""Shared helpers for running numpy on Arrow batches: code shipping, size-bounded batches and document blocks."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from geomerge.files import Folder
from geomerge.functions.sql import quoted
from geomerge.llm.arrays import iter_slices_by_weight
from geomerge.llm.workers import clear_worker_cache, configure_worker_memory
from geomerge.plans.checkpoints import materialize, new_checkpoint_path
from geomerge.plans.partitions import get_shuffle_partitions

BATCH_BYTES = 2 * 2**20
"""Target bytes of text per numpy batch. A longer text gets its own batch."""

BLOCK_BYTES = 4 * 2**20
"""Average bytes of text per document block."""

_BLOCKS_PER_TASK, _MANY_TASKS = 8, 1024
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_PRIME, _MULTIPLIER = 2**31 - 1, 1_583_458_089
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_checkpoint_path(spark, "code"))
        archive_name = f"{_PACKAGE_DIR.name}-tasks.zip"
        folder.write_bytes(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
        _shipped_contexts.add(spark.sparkContext)


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return F.col(quoted(name))


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with operator columns. Null text becomes empty."""
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    return docs.select(
        column(id_column).cast("bigint").alias("doc_id"), text.alias("text")
    )


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of ``partition_bytes`` ``text`` needs, and at least the shuffle partition count."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(get_shuffle_partitions(texts), math.ceil(total_bytes / partition_bytes))


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a small result of large shuffles and delete their files without waiting for garbage collection."""
    materialized = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return materialized


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows, each with about ``batch_bytes`` of text."""
    configure_worker_memory()
    return iter_slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with at most about ``batch_bytes`` in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], batch_bytes)
    )


def map_text_batches(
    texts: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of a DataFrame with a ``text`` column, keeping no state between tasks."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        clear_worker_cache()
        return map(func, iter_text_batches(batches))

    ship_package(texts.sparkSession)
    return texts.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class Blocks:
    """Hash partitioning of documents by id into blocks that fit in memory, computed identically in Spark and numpy."""

    count: int

    @classmethod
    def sized_for(cls, texts: DataFrame) -> "Blocks":
        """Derive the block count from the measured size of ``text``, with at least one block per shuffle partition."""
        return cls(estimate_num_partitions(texts, BLOCK_BYTES))

    @property
    def tasks(self) -> int:
        """Number of tasks to distribute the blocks over. Each task processes one block at a time.

        Shuffle overhead grows with the number of map and reduce tasks, so beyond about a thousand tasks the count
        grows only with the square root of the data size.
        """
        linear_task_count = math.ceil(self.count / _BLOCKS_PER_TASK)
        return min(linear_task_count, math.isqrt(linear_task_count * _MANY_TASKS))

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the block index of each id."""
        return ids % _PRIME * _MULTIPLIER % _PRIME % self.count

    def of_column(self, name: str) -> Column:
        """Return the block index of each id in the named column."""
        return (F.pmod(name, F.lit(_PRIME)) * _MULTIPLIER % _PRIME % self.count).cast(
            "int"
        )

    def group(self, df: DataFrame, id_column: str | None = None) -> GroupedData:
        """Group by the block of ``id_column``, or by the existing ``block`` column, balancing blocks across tasks."""
        with_block = (
            df.withColumn("block", self.of_column(id_column)) if id_column else df
        )
        return with_block.repartitionById(
            max(get_shuffle_partitions(df), self.tasks), "block"
        ).groupBy("block")
