"""Replay historical data in batches to backfill a streaming job."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomerge.functions.sql import to_aliased_columns
from geomerge.plans.checkpoints import new_checkpoint_path
from geomerge.plans.partitions import estimate_input_bytes, get_shuffle_partitions
from geomerge.plans.windows import binary_search
from geomerge.sources.tables import read_table

MIN_BATCHES = 3
BATCH_BYTES_PER_PARTITION = 32 * 2**20
"""Default input bytes per shuffle partition in a batch, so that batch size scales with the cluster."""

MAX_SCANS = 4
"""If the batches would scan a table more than this many times, a range-partitioned copy is written first."""


class ReplayBatch(NamedTuple):
    """A batch of ``rows``, with its row count ``size`` and the inclusive upper bound ``end`` of its range."""

    rows: DataFrame
    size: int
    end: int | None


@dataclass(frozen=True, eq=False)
class Replay:
    """Splits ``table`` into approximately ``batches`` ranges of the integer column ``order``, with nulls first.

    Each batch is a filter on the table, which may grow between runs but must not change during a run.
    Parquet statistics let each batch skip the files that belong to other batches.
    """

    table: DataFrame
    order: str
    batches: int | None = None

    def spans(self, data_fraction: float = 1) -> Iterator[ReplayBatch]:
        """Yield one or more batches in order, scanning the table only a few times in total regardless of its layout.

        :param data_fraction: see ``ends``.
        """
        upper_bounds = self.ends(data_fraction) or [None]
        search_exprs, batch_index_expr = binary_search(
            "place", [end + 1 for end in upper_bounds[:-1]], "batch"
        )
        key_splits = self.table.select(
            F.col(self.order).alias("place"), F.spark_partition_id().alias("split")
        )
        aggregates = to_aliased_columns(
            size="count(*)",
            splits="approx_count_distinct(split, 0.2)",
            last_split="max(split)",
        )
        batch_stats = (
            key_splits.selectExpr("*", *search_exprs)
            .groupBy(*to_aliased_columns(number=batch_index_expr))
            .agg(*aggregates)
            .collect()
        )
        num_splits = 1 + max((row.last_split for row in batch_stats), default=0)
        needs_repartition = (
            min(len(upper_bounds), sum(row.splits for row in batch_stats) / num_splits)
            > MAX_SCANS
        )

        source = remaining = (
            self._copied_in_order(len(upper_bounds)) if needs_repartition else self
        )
        row_counts = {row.number: row.size for row in batch_stats}
        for batch_index, end in enumerate(upper_bounds):
            yield ReplayBatch(remaining.up_to(end), row_counts.get(batch_index, 0), end)
            remaining = source.after(end)

    def ends(self, data_fraction: float = 1) -> list[int]:
        """Return the inclusive upper bound of each batch. The last is the maximum of the ``order`` column.

        :param data_fraction: the fraction of the underlying files that the table's rows account for.
        """
        num_batches = self.batches
        if num_batches is None:
            batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(self.table)
            num_batches = math.ceil(
                data_fraction
                * max(MIN_BATCHES, estimate_input_bytes(self.table) / batch_bytes)
            )
        if num_batches < 1:
            raise ValueError(f"a replay needs at least one batch, got {num_batches}")
        probabilities = [(i + 1) / num_batches for i in range(num_batches)]
        quantiles = F.percentile_approx(
            self.order, probabilities, max(10_000, 10 * num_batches)
        )
        upper_bounds, low, high = self.table.agg(
            quantiles, F.min(self.order), F.max(self.order)
        ).first()
        # Quantiles are computed as doubles, so rounding can push them outside the column's range.
        return (
            []
            if high is None
            else [
                *sorted({end for end in upper_bounds[:-1] if low <= end < high}),
                high,
            ]
        )

    def up_to(self, end: int | None) -> DataFrame:
        """Return the rows whose ``order`` column is null or at most ``end``."""
        return self.table.where(F.col(self.order).isNull() | (F.col(self.order) <= end))

    def after(self, end: int | None) -> "Replay":
        """Return a replay of the rows that ``up_to(end)`` excludes."""
        order_col = F.col(self.order)
        return replace(
            self,
            table=self.table.where(
                order_col.isNotNull() if end is None else order_col > end
            ),
        )

    def _copied_in_order(self, num_batches: int) -> "Replay":
        spark = self.table.sparkSession
        repartitioned = self.table.repartitionByRange(
            num_batches * get_shuffle_partitions(self.table), self.order
        )
        repartitioned.write.parquet(path := new_checkpoint_path(spark, "replay"))
        return replace(self, table=spark.read.schema(self.table.schema).parquet(path))


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, without: Sequence[str] = ()
) -> Replay:
    """Replay a table from a data directory, ordered by its first column (the id)."""
    table = read_table(spark, data_dir, table_name).drop(*without)
    return Replay(table, table.columns[0])
