"""Helpers for partition counts and task parallelism."""

from pyspark.sql import DataFrame

_BYTES_PER_PARTITION = 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, from which operators derive their slice and salt counts."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def max_concurrent_tasks(df: DataFrame) -> int:
    """Return the number of tasks in a shuffle stage that can run concurrently."""
    return min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a compute-heavy step on little data.

    Adaptive query execution only considers data size and would coalesce such a step into one or two tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the input files of ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small_input(df: DataFrame) -> bool:
    """Check whether the input files of ``df`` are too small to fill the shuffle partitions."""
    return estimate_input_bytes(df) < _BYTES_PER_PARTITION * get_shuffle_partitions(df)
