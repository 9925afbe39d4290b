"""Skew-tolerant joins that broadcast small tables and salt hot keys."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from geomerge.functions.sql import Sql, build_join_condition, to_aliased_columns, quoted
from geomerge.plans.checkpoints import (
    Measured,
    fits_broadcast,
    materialize,
    materialize_with_stats,
)
from geomerge.plans.partitions import get_shuffle_partitions

JOIN_KEYS = ("_cell", "_row")
"""The columns that partition the output of a left ``cell_join``. A broadcast join has only the first."""

_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 4
_COUNT_THRESHOLDS = (1, 2, 4, 8, 16, 64, 256, 4096, 2**16, 2**24)


def lookup(
    facts: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    *,
    counts: str | None = None,
    costly: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup table that has few rows per key.

    The table is materialized, and broadcast if it is small enough. Otherwise both sides are shuffled and
    hot keys are salted, with the table's rows for each hot key replicated across its salts.

    :param counts: a column of the table with the number of fact rows per key. If omitted, hot keys are
        detected by sampling the facts. This only affects load balancing, not the result.
    :param costly: whether the facts are expensive to compute and should be materialized before sampling.
    :param reused: whether the result is read more than once and should be materialized after a shuffle join.
    """
    table = materialize_with_stats(table)
    lookup_df = table.df.drop(counts) if counts else table.df
    if fits_broadcast(facts.sparkSession, table.size_bytes):
        return facts.join(lookup_df.hint("broadcast"), list(keys), how)

    key_hash = f"xxhash64({', '.join(keys)})"
    facts = materialize(facts) if costly else facts
    salter = (
        _Lanes(table.df, key_hash, counts)
        if counts
        else _Lanes.sampled(facts, key_hash)
    )
    replicated_df = salter.copy(lookup_df, key_hash).hint("merge")
    joined_df = (
        salter.spread(facts, key_hash)
        .join(replicated_df, ["_key", "_lane", *keys], how)
        .drop("_key", "_lane")
    )
    return materialize(joined_df) if reused else joined_df


def split_hot_keys(table: DataFrame, counts: str) -> tuple[DataFrame, Measured]:
    """Split ``table`` into the keys with the highest positive ``counts``, as many as can be broadcast, and the rest."""
    measured = materialize_with_stats(
        table,
        **{
            f"from_{threshold}": f"count_if({counts} >= {threshold})"
            for threshold in _COUNT_THRESHOLDS
        },
    )

    def filter_with_stats(condition: Sql, row_count: int) -> Measured:
        column_bytes = {
            name: size * row_count // max(measured.rows, 1)
            for name, size in measured.column_bytes.items()
        }
        return Measured(measured.df.where(condition), row_count, column_bytes, {})

    for threshold, row_count in zip(_COUNT_THRESHOLDS, measured.figures.values()):
        hot_keys = filter_with_stats(f"{counts} >= {threshold}", row_count).part(
            *table.drop(counts).columns
        )
        if fits_broadcast(table.sparkSession, hot_keys.size_bytes):
            return hot_keys.join_side, filter_with_stats(
                f"{counts} < {threshold}", measured.rows - row_count
            )
    return measured.df.drop(counts).limit(0), measured


def cell_join(
    left: DataFrame,
    right: DataFrame,
    conditions: Sequence[Sql],
    how: str,
    right_bytes: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join on ``left._cell = right._other_cell`` and ``conditions``, dropping these two integer columns.

    ``right`` is broadcast if ``right_bytes`` is small enough. Otherwise ``left`` is sampled and its hot
    cells are salted, so it should be cheap to read twice.
    An inner join also salts the hot cells of ``right``, so a cell that is skewed on both sides
    is split across a grid of tasks.

    :param keep: columns of ``JOIN_KEYS`` to retain. A grouping that includes them all needs no further shuffle.
    """
    conditions = ["_cell = _other_cell", *conditions]
    drop_columns = {
        *JOIN_KEYS,
        "_other_cell",
        "_other_row",
        "_column",
        "_other_column",
    }.difference(keep)
    if fits_broadcast(left.sparkSession, right_bytes):
        return left.join(
            right.hint("broadcast"), build_join_condition(conditions), how
        ).drop(*drop_columns & {"_cell", "_other_cell"})
    left_salter = _Lanes.sampled(left, "_cell")
    right_salter = how == "inner" and _Lanes.sampled(right, "_other_cell")
    left = _rename_salt_column(left_salter.spread(left, "_cell"), "_row")
    right = _rename_salt_column(left_salter.copy(right, "_other_cell"), "_other_row")
    conditions.append("_row = _other_row")
    if right_salter:
        left = _rename_salt_column(right_salter.copy(left, "_cell"), "_column")
        right = _rename_salt_column(
            right_salter.spread(right, "_other_cell"), "_other_column"
        )
        conditions.append("_column = _other_column")
    joined_df = left.join(right.hint("merge"), build_join_condition(conditions), how)
    return joined_df.drop(*drop_columns)


def skew_join(
    left: DataFrame, right: DataFrame | Measured, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, handling skew on either side."""
    right = materialize_with_stats(right)
    key_hash = f"xxhash64({', '.join(keys)})"
    if fits_broadcast(left.sparkSession, right.size_bytes):
        return left.join(right.join_side, list(keys))
    hashed_right_df = right.df.selectExpr(
        "*", f"{key_hash} AS _other_cell", f"struct({', '.join(keys)}) AS _keys"
    ).drop(*keys)
    key_conditions = [f"{key} = _keys.{key}" for key in keys]
    hashed_left_df = materialize(left).selectExpr("*", f"{key_hash} AS _cell")
    return cell_join(
        hashed_left_df, hashed_right_df, key_conditions, "inner", right.size_bytes
    ).drop("_keys")


def filter_unseen_rows(
    rows: DataFrame,
    load_history: Callable[[], DataFrame],
    key: str,
    high_watermark: int,
) -> Measured:
    """Return the distinct rows whose integer ``key`` is not in the history, whose maximum key is ``high_watermark``.

    Ids mostly increase over time, so the history is rarely loaded. When it is, only the incoming key range is
    read, and Parquet statistics skip the rest. The ``high`` metric of the result is the new high watermark.
    """
    watermark_expr = f"greatest(max({key}), {high_watermark}L)"
    incoming = materialize_with_stats(
        rows.distinct(), low=f"min({key})", high=watermark_expr
    )
    if not incoming.rows or incoming.figures["low"] > high_watermark:
        return incoming
    history_df = load_history().where(
        f"{key} BETWEEN {incoming.figures['low']}L AND {incoming.figures['high']}L"
    )
    return materialize_with_stats(
        incoming.df.join(history_df, key, "left_anti"), high=watermark_expr
    )


def _rename_salt_column(salted_df: DataFrame, name: str) -> DataFrame:
    return salted_df.selectExpr("* EXCEPT (_key, _lane)", f"_lane AS {name}")


class _Lanes:
    """Salts hot keys in proportion to their weight. There are always fewer hot keys than total salts."""

    def __init__(self, rows: DataFrame, key: Sql, weight: Sql):
        total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows)
        weights_df = rows.groupBy(*to_aliased_columns(_key=key)).agg(
            *to_aliased_columns(weight=f"sum({weight})")
        )
        key_weights = materialize_with_stats(
            weights_df, total="coalesce(sum(weight), 1)"
        )
        salt_count_expr = f"int(ceil(weight / {key_weights.figures['total']} * {total_salts})) AS _lanes"
        self._hot = (
            key_weights.df.selectExpr("_key", salt_count_expr)
            .where("_lanes > 1")
            .hint("broadcast")
        )

    @classmethod
    def sampled(cls, rows: DataFrame, key: Sql) -> "_Lanes":
        return cls(rows.sample(_SAMPLE_FRACTION, seed=0), key, "1")

    def spread(self, df: DataFrame, key: Sql) -> DataFrame:
        """Assign each row a salt (``_lane``) by hashing its values and input partition, so retries are deterministic."""
        hash_columns = [
            quoted(name)
            for name, dtype in df.dtypes
            if not re.search("map<|array<|binary", dtype)
        ]
        row_hash = f"xxhash64({', '.join(['spark_partition_id()', *hash_columns])})"
        return self._with_lane(
            df, key, f"if(_lanes IS NULL, 0, int(pmod({row_hash}, _lanes)))"
        )

    def copy(self, df: DataFrame, key: Sql) -> DataFrame:
        """Replicate each row for every salt (``_lane``) of its ``_key``."""
        return self._with_lane(df, key, "explode(sequence(0, coalesce(_lanes, 1) - 1))")

    def _with_lane(self, df: DataFrame, key: Sql, salt_expr: Sql) -> DataFrame:
        with_salt_count_df = df.selectExpr("*", f"{key} AS _key").join(
            self._hot, "_key", "left"
        )
        return with_salt_count_df.selectExpr(
            "* EXCEPT (_lanes)", f"{salt_expr} AS _lane"
        )
