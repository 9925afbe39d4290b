"""Skew-tolerant ranks and running totals.

A plain window sends all rows of a key to one task. Here rows are first range-partitioned into *slices* at quantiles
of the sort order. Windows run per key and slice, and a small table carries totals over from preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.functions.sql import Sql, to_aliased_columns, number_array, quoted
from geomerge.plans.checkpoints import materialize_with_stats
from geomerge.plans.partitions import get_shuffle_partitions

_SLICES_PER_PARTITION = 4
_FEW_RANGES = 8
_MAX_LONG = 2**63 - 1
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_n_per_key(
    df: DataFrame, keys: Sequence[Sql], order_by: Sequence[Sql], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``rank`` column.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so hot keys stay small.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS rank").where(
        f"rank <= {n}"
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Sql],
    *,
    totals: Mapping[str, Sql] | None = None,
    latest: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    :param df: read three times, so it should be a plain scan or materialized.
    :param keys: non-null partition columns.
    :param order_by: non-null sort expressions that together are unique within a key. The first two must be integers.
    :param totals: new columns holding the running sum of an expression; null until a non-null value is seen.
    :param latest: new columns holding the last non-null value of an expression.
    """
    totals, latest = totals or {}, latest or {}
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order_by)
    sliced_df = _with_slice(df, order_by)
    slice_aggs_df = sliced_df.groupBy(*keys, "_slice").agg(
        *to_aliased_columns(
            **{name: f"sum({expr})" for name, expr in totals.items()},
            **{
                name: f"max_by({expr}, if({expr} IS NULL, NULL, struct({order_sql})))"
                for name, expr in latest.items()
            },
        )
    )
    slice_window = (
        f"OVER (PARTITION BY {keys_sql} ORDER BY _slice {_PRECEDING_ROWS_FRAME})"
    )
    carry_exprs = [
        *(f"sum({name}) {slice_window} AS {name}" for name in totals),
        *(f"last({name}, true) {slice_window} AS {name}" for name in latest),
    ]
    carry_df = slice_aggs_df.selectExpr(
        *keys, "_slice", f"struct({', '.join(carry_exprs)}) AS _carry"
    )

    row_window = f"OVER (PARTITION BY {keys_sql}, _slice ORDER BY {order_sql} {_PRECEDING_ROWS_FRAME})"
    in_slice_exprs = [
        *(f"sum({expr}) {row_window} AS {name}" for name, expr in totals.items()),
        *(
            f"last({expr}, true) {row_window} AS {name}"
            for name, expr in latest.items()
        ),
    ]
    return (
        sliced_df.join(carry_df, [*keys, "_slice"], "left")
        .selectExpr("*", f"struct({', '.join(in_slice_exprs)}) AS _own")
        .selectExpr(
            "* EXCEPT (_slice, _carry, _own)",
            *(
                f"coalesce(_carry.{name} + _own.{name}, _own.{name}, _carry.{name}) AS {name}"
                for name in totals
            ),
            *(f"coalesce(_own.{name}, _carry.{name}) AS {name}" for name in latest),
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Sql], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row number column, per key if ``keys`` is given and otherwise over the whole table."""
    if keys:
        return with_preceding_aggregates(df, keys, order_by, totals={name: "1"}).fillna(
            0, [name]
        )
    # Row ids are consecutive within each range partition of a sort. Materializing fixes the sampled range boundaries.
    # The first few partitions are counted in the same pass, so only a table with more needs a second scan.
    sorted_df = df.orderBy(*map(F.expr, order_by))
    range_stat_exprs = (
        f"array({i}, min(if(_range = {i}, _id, NULL)), count_if(_range = {i}))"
        for i in range(_FEW_RANGES)
    )
    ranked = materialize_with_stats(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        ),
        last_range="coalesce(max(_range), 0)",
        ranges=f"array({', '.join(range_stat_exprs)})",
    )
    offsets = [0] * (ranked.figures["last_range"] + 1)
    range_stats = ranked.figures["ranges"]
    rows_before = 0
    if len(offsets) > _FEW_RANGES:
        range_stats = sorted(
            ranked.df.groupBy("_range")
            .agg(*to_aliased_columns(first_id="min(_id)", rows="count(*)"))
            .collect()
        )
    for partition_id, first_id, row_count in range_stats:
        if row_count:
            offsets[partition_id] = rows_before - first_id
            rows_before += row_count
    return ranked.df.selectExpr(
        "* EXCEPT (_range, _id)", f"_id + {number_array(offsets)}[_range] AS {name}"
    )


def _with_slice(df: DataFrame, order_by: Sequence[Sql]) -> DataFrame:
    """Add ``_slice``, a quantile bucket id that is non-decreasing in the sort order and shared by few rows."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    sort_keys_df = df.selectExpr(
        *(f"double({expr}) AS order_{i}" for i, expr in enumerate(order_by[:2]))
    )
    quantiles = sort_keys_df.approxQuantile(
        sort_keys_df.columns,
        [i / num_slices for i in range(1, num_slices)],
        0.5 / num_slices,
    )
    boundaries = [
        sorted({min(int(value), _MAX_LONG) for value in values}) for values in quantiles
    ]
    search_exprs, slice_id = binary_search(order_by[0], boundaries[0], "_major")
    if len(boundaries) == 2:
        # A frequent value becomes a boundary itself, so split its rows by the second sort column.
        minor_exprs, minor_id = binary_search(order_by[1], boundaries[1], "_minor")
        on_boundary = (
            f"get({number_array(boundaries[0])}, {slice_id} - 1) = {order_by[0]}"
        )
        search_exprs = search_exprs + minor_exprs
        slice_id = f"{slice_id} * {num_slices + 1}L + if({on_boundary}, {minor_id}, {num_slices})"
    return df.selectExpr("*", *search_exprs).selectExpr(
        *map(quoted, df.columns), f"{slice_id} AS _slice"
    )


def binary_search(
    value: Sql, sorted_values: Sequence[int], prefix: str
) -> tuple[list[Sql], Sql]:
    """Build an unrolled binary search, returning one column per step and the count of ``sorted_values <= value``."""
    step_exprs, index_expr = [], "0"
    for power in reversed(range(len(sorted_values).bit_length())):
        condition = f"get({number_array(sorted_values)}, {index_expr} + {2**power - 1}) <= {value}"
        step_exprs.append(
            f"{index_expr} + if({condition}, {2**power}, 0) AS {prefix}_{power}"
        )
        index_expr = f"{prefix}_{power}"
    return step_exprs, index_expr
