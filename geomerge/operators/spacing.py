"""Greedy spatial thinning: keep each point of a sequence as a feature unless an earlier kept point is in range.

This computes the greedy maximal independent set of the "within radius" graph without building the
graph. Space is partitioned into tiles that overlap by a halo, and each tile sweeps its points in order.
A point whose outcome may depend on points outside the tile stays undecided. Points that are neither kept
nor covered after a pass go into the next pass, which uses different tile boundaries. An isolated point,
whose cell is out of range of all other points, is kept without being swept.

A tile sweeps at most its earliest ``SWEEP_SIZE`` points per pass. No decision depends on a later
point, so the result is exact, and those few points cover most of a dense tile. The earliest undecided
point is always kept, so every pass makes progress and no pass limit is needed.

A pass that leaves most points undecided indicates a long dependency chain, as on an ordered track. The
remaining points are then partitioned by order instead (see ``tracks``) for as long as that outperforms tiling.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from geomerge.functions.metrics import (
    FLOAT_MARGIN,
    Grid,
    DistanceMetric,
    get_search_radius,
)
from geomerge.functions.sql import Sql, double
from geomerge.operators.radius_join import filter_by_neighbour
from geomerge.operators.tracks import RoundResult, iter_thinning_rounds
from geomerge.plans.checkpoints import Measured, materialize_with_stats
from geomerge.plans.windows import with_row_number

SWEEP_SIZE = 100_000

# Sizes in multiples of the radius.
_TILE_SIDE = 256
_HALO_WIDTH = 16

_TILE_GROWTH_FACTOR = 4
_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


class ConvergenceError(RuntimeError):
    """The pass limit was reached while some points were still undecided."""


def thin_points(
    points: DataFrame,
    order: Sequence[Sql],
    radius: float,
    metric: DistanceMetric,
    max_passes: int | None = None,
    sweep_size: int = SWEEP_SIZE,
) -> Measured:
    """Return the rows that have no earlier kept row within ``radius``.

    The returned size statistics are those of the input, so they are an upper bound.

    :param points: ``x``, ``y`` and any other columns. ``ROW_RADIUS_COLUMN``, if present, sets a per-row search radius.
    :param order: non-null integer expressions that together form a unique sort key.
    :raises ConvergenceError: if points remain undecided after ``max_passes``. No partial result is returned.
    """
    min_tile_size = tile_size = _TILE_SIDE * (radius + FLOAT_MARGIN)
    all_points = pending = materialize_with_stats(points)
    kept_dfs, num_passes, next_track_pass = [], 0, 0

    def start_pass() -> None:
        nonlocal num_passes
        if num_passes == max_passes:
            raise ConvergenceError(
                f"{pending.rows} points are still undecided after {max_passes} passes"
            )
        num_passes += 1

    def get_undecided_points() -> Measured:
        return materialize_with_stats(
            filter_by_neighbour(
                pending.df, kept_dfs[-1], radius, metric, how="left_anti"
            )
        )

    while pending.rows:
        start_pass()
        tiled_df = _partition_into_tiles(
            pending,
            order,
            radius,
            metric,
            tile_size,
            tile_size * (len(kept_dfs) * _GOLDEN_RATIO % 1),
            sweep_size,
        )
        result_schema = tiled_df.schema[:2].add("kept", "boolean")
        sweep_result = materialize_with_stats(
            tiled_df.mapInArrow(_make_sweep_task(metric.chord_error), result_schema),
            undecided="count_if(NOT kept)",
            overflows="count_if(last_of_full_tile)",
        )
        kept_dfs.append(sweep_result.df.where("kept").selectExpr("row.*"))
        if not any(sweep_result.figures.values()):
            break
        previous_count, pending = pending.rows, get_undecided_points()
        tile_size = (
            max(tile_size / _TILE_GROWTH_FACTOR, min_tile_size)
            if sweep_result.figures["overflows"]
            else tile_size * _TILE_GROWTH_FACTOR
        )

        if 2 * pending.rows > previous_count and num_passes >= next_track_pass:
            last_round = _run_until_stalled(
                iter_thinning_rounds(pending, order, radius, metric, sweep_size),
                sweep_size,
                start_pass,
            )
            kept_dfs.append(last_round.kept)
            if not last_round.unsure:
                break
            pending, next_track_pass = get_undecided_points(), 2 * num_passes
    return (
        replace(all_points, df=reduce(DataFrame.union, kept_dfs))
        if kept_dfs
        else all_points
    )


def _run_until_stalled(
    rounds: Iterator[RoundResult], sweep_size: int, start_pass: Callable[[], None]
) -> RoundResult:
    """Run rounds until all points are resolved or a round makes too little progress, and return the last result."""
    current = None
    while current is None or current.unsure:
        start_pass()
        previous, current = current, next(rounds)
        if (
            previous
            and current.settled - previous.settled <= sweep_size
            and 4 * current.unsure > 3 * previous.unsure
        ):
            break
    return current


def _partition_into_tiles(
    pending: Measured,
    order: Sequence[Sql],
    radius: float,
    metric: DistanceMetric,
    tile_size: float,
    offset: float,
    sweep_size: int,
) -> DataFrame:
    """Return the earliest points of each tile and its halo, partitioned by tile and sorted by ``order``."""
    tile_grid = Grid(tile_size)
    cell_grid = Grid.for_radius(radius)
    shifted_axes = [f"({axis} + {double(offset)})" for axis in metric.axes]
    halo = _HALO_WIDTH * radius
    order_columns = [f"order_{i}" for i in range(len(order))]
    tiled_df = pending.df.selectExpr(
        "struct(*) AS row",
        f"{metric.chord_of(get_search_radius(pending.df.columns, radius))} AS reach",
        *(f"{expr} AS {alias}" for expr, alias in zip(order, order_columns)),
        *metric.axis_columns(),
    ).selectExpr(
        "*",
        f"explode({tile_grid.cells_near(shifted_axes, halo + radius + 2 * FLOAT_MARGIN)}) AS tile",
    )
    is_last = "false"
    if pending.rows > sweep_size:
        tiled_df = with_row_number(tiled_df, order_columns, "turn", ["tile"]).where(
            f"turn < {sweep_size}"
        )
        is_last = f"turn = {sweep_size - 1}"
    cell_columns = (
        f"{cell_grid.cell(metric.axes)} AS cell",
        f"{cell_grid.cells_near(metric.axes, radius)} AS cells_near",
    )
    return (
        tiled_df.repartition("tile")
        .selectExpr("*", *cell_columns)
        .selectExpr("*", "explode(cells_near) AS reached")
        .selectExpr("*", "count(*) OVER (PARTITION BY tile, reached) AS company")
        .where("reached = cell")
        .sortWithinPartitions("tile", *order_columns)
        .selectExpr(
            "row",
            f"{is_last} AS last_of_full_tile",
            f"company = 1 AND NOT {is_last} AS is_alone",
            "tile",
            f"tile = {tile_grid.cell(shifted_axes)} AS at_home",
            f"array_contains({tile_grid.cells_near(shifted_axes, halo)}, tile) AS sees_all_neighbours",
            "cell",
            "cells_near",
            "reach",
            *[*metric.axes, "0D AS flat"][:3],
        )
    )


def _make_sweep_task(
    tolerance: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that sweeps tiles and emits the kept and undecided points each tile owns.

    If a point's distance to a kept point is within ``tolerance`` of its ``reach``, it stays undecided until the
    exact distance check between passes.
    """

    def any_within(
        max_distance: float, position: list[float], neighbours: Sequence[list[float]]
    ) -> bool:
        x, y, z = position
        squared_distances = (
            (nx - x) * (nx - x) + (ny - y) * (ny - y) + (nz - z) * (nz - z)
            for nx, ny, nz in reversed(neighbours)
        )
        return any(
            math.sqrt(squared_distance) <= max_distance
            for squared_distance in squared_distances
        )

    def with_kept_flag(points: pa.RecordBatch, is_kept: pa.Array) -> pa.RecordBatch:
        return points.select([0, 1]).append_column("kept", is_kept)

    def sweep_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile = None
        kept_by_cell = {}
        uncovered_by_cell = {}
        for batch in batches:
            isolated = batch.filter(pc.and_(batch["is_alone"], batch["at_home"]))
            yield with_kept_flag(isolated, isolated["is_alone"])
            batch, kept_flags = (
                batch.filter(pc.invert(batch["is_alone"])).drop_columns("is_alone"),
                {},
            )
            rows = zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns[1:]
                )
            )
            for index, (
                is_last,
                tile,
                is_owned,
                has_all_neighbours,
                cell,
                nearby_cells,
                search_radius,
                *position,
            ) in enumerate(rows):
                if tile != current_tile:
                    current_tile = tile
                    kept_by_cell = {}
                    uncovered_by_cell = {}
                if is_last:
                    kept_flags[index] = False
                if cell in kept_by_cell and any_within(
                    search_radius - tolerance, position, kept_by_cell[cell]
                ):
                    continue
                is_kept = has_all_neighbours and not any_within(
                    search_radius + tolerance, position, uncovered_by_cell.get(cell, ())
                )
                for nearby_cell in nearby_cells.tolist():
                    uncovered_by_cell.setdefault(nearby_cell, []).append(position)
                    if is_kept:
                        kept_by_cell.setdefault(nearby_cell, []).append(position)
                if is_owned:
                    kept_flags[index] = is_kept
            output_batch = batch.take(pa.array(kept_flags.keys(), pa.int64()))
            yield with_kept_flag(
                output_batch, pa.array(kept_flags.values(), pa.bool_())
            )

    return sweep_tiles
