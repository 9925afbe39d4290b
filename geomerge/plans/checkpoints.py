"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from geomerge.functions.sql import Sql, to_aliased_columns, quoted

MAX_BROADCAST_BYTES = 64 * 2**20
"""Maximum measured in-memory size of a broadcast table."""

_ROW_OVERHEAD_BYTES = 16
_SPARK_DEFAULT_THRESHOLD = 10 * 2**20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="geomerge-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True, eq=False)
class Measured:
    """A materialized DataFrame with the size statistics and metrics (``figures``) collected while writing it."""

    df: DataFrame
    rows: int
    column_bytes: dict[str, int]
    figures: dict[str, Any]

    @property
    def size_bytes(self) -> int:
        """Estimated in-memory size of the rows."""
        return _ROW_OVERHEAD_BYTES * self.rows + sum(self.column_bytes.values())

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, otherwise a sort-merge hint."""
        return with_join_hint(self.df, self.size_bytes)

    def part(self, *columns: str, where: Sql | None = None) -> "Measured":
        """Select ``columns`` and optionally filter rows, keeping the unfiltered sizes as an upper bound."""
        filtered_df = self.df.where(where) if where else self.df
        column_bytes = {name: self.column_bytes[name] for name in columns}
        return replace(
            self, df=filtered_df.selectExpr(*columns), column_bytes=column_bytes
        )


def materialize_with_stats(df: DataFrame | Measured, **figures: Sql) -> Measured:
    """Materialize ``df``, collecting its size and the given aggregates in one pass. A ``Measured`` is returned as is."""
    if isinstance(df, Measured):
        return df
    size_exprs = {
        f"_bytes_{i}": f"coalesce(sum({_estimate_value_bytes(quoted(field.name), field.dataType)}), 0)"
        for i, field in enumerate(df.schema)
    }
    observed_df, observation = watch(df, _rows="count(*)", **size_exprs, **figures)
    materialized_df = materialize(observed_df)
    metrics = observation.get
    column_bytes = {
        column: metrics[metric_name]
        for column, metric_name in zip(df.columns, size_exprs)
    }
    return Measured(
        materialized_df,
        metrics["_rows"],
        column_bytes,
        {name: metrics[name] for name in figures},
    )


def observe_metrics(df: DataFrame, **figures: Sql) -> dict[str, Any]:
    """Compute global aggregates over ``df`` without an extra shuffle."""
    observed_df, observation = watch(df, **figures)
    observed_df.write.save(format="noop", mode="append")
    return observation.get


def watch(df: DataFrame, **figures: Sql) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` to ``df`` and return both. The metrics are available after the first action."""
    observation = Observation()
    return df.observe(observation, *to_aliased_columns(**figures)), observation


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Check whether a table of this size can be broadcast, respecting a session threshold below Spark's default.

    Spark's own size estimate is unreliable for intermediate results: it ignores the rows that ``explode`` adds.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return size_bytes <= (
        threshold if threshold < _SPARK_DEFAULT_THRESHOLD else MAX_BROADCAST_BYTES
    )


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``size_bytes`` is small enough, otherwise a sort-merge hint."""
    return df.hint(
        "broadcast" if fits_broadcast(df.sparkSession, size_bytes) else "merge"
    )


def _estimate_value_bytes(expr: Sql, data_type: DataType) -> Sql:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimate_value_bytes(
                        f"{expr}.{quoted(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType | MapType):
        return f"32 + 4L * coalesce(octet_length(string({expr})), 0)"
    return "8"
