"""Incremental table updates that read and rewrite only the partitions affected by a batch."""

import json
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from geomerge.functions.sql import Sql, to_aliased_columns
from geomerge.plans.checkpoints import Measured, materialize_with_stats
from geomerge.sinks.store import Change, Version, Write


def read_affected_partitions(
    base: Version, table: str, rows: DataFrame, partition_expr: Sql
) -> tuple[Measured, DataFrame | None]:
    """Return the materialized batch, with its ``partitions`` as a statistic, and the existing rows of those partitions."""
    batch = materialize_with_stats(
        rows, partitions=f"to_json(collect_set(string({partition_expr})))"
    )
    batch = replace(
        batch, figures={"partitions": json.loads(batch.figures["partitions"])}
    )
    return batch, (
        base.read(table, batch.figures["partitions"]) if table in base else None
    )


def overwrite_partitions(
    rows: DataFrame, partition_expr: Sql, partitions: Collection[str] = ()
) -> Write:
    """Build a write that overwrites ``partitions`` with ``rows``, using as few files as their size allows."""
    rebalanced_df = (
        rows.selectExpr("*", f"{partition_expr} AS _partition")
        .hint("rebalance", "_partition")
        .drop("_partition")
    )
    return Write(rebalanced_df, partition_by=partition_expr, replaces=partitions)


def upsert_aggregates(
    base: Version,
    table: str,
    rows: DataFrame,
    key: list[str],
    partition_expr: Sql,
    /,
    **aggregates: Sql,
) -> Change:
    """Build the change that upserts a batch, with one row per key, into the affected partitions of a table.

    :param partition_expr: a partition expression over the key columns.
    :param aggregates: for each non-key column, an aggregate over the existing row and the new one. If none are given,
        the new row replaces the existing one.
    """
    batch, existing_df = read_affected_partitions(base, table, rows, partition_expr)
    if existing_df is None:
        rows = batch.df
    elif aggregates:
        rows = (
            existing_df.unionByName(batch.df)
            .groupBy(*key)
            .agg(*to_aliased_columns(**aggregates))
        )
    else:
        rows = existing_df.join(
            batch.part(*key).join_side, key, "left_anti"
        ).unionByName(batch.df)
    return Change(
        {table: overwrite_partitions(rows, partition_expr, batch.figures["partitions"])}
    )
