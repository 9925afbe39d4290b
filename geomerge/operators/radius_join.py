"""Find all pairs of points within a radius, using an equi-join on grid cells followed by an exact distance filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geomerge.functions.geometry import XY, Point
from geomerge.functions.metrics import (
    FLOAT_MARGIN,
    Grid,
    DistanceMetric,
    get_search_radius,
)
from geomerge.functions.sql import Sql, double
from geomerge.plans.checkpoints import (
    Measured,
    fits_broadcast,
    materialize,
    materialize_with_stats,
)
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.joins import cell_join, skew_join

_OTHER = Point.of("other")
_RADIUS_CLASS_RATIO = 4
_AXES_AND_CELL_BYTES = 64


def near_pairs(
    points: DataFrame,
    others: DataFrame | Measured,
    radius: float,
    metric: DistanceMetric,
) -> DataFrame:
    """Pair each row of ``points`` with each row of ``others`` within ``radius``.

    Both inputs have ``x`` and ``y``. ``others`` is replicated to every cell within the radius, so it should be
    the smaller side. Rows with identical coordinates are compared individually; use ``radius_join`` if there
    may be many.

    :return: the columns of ``points``, the matching row as an ``other`` struct, and ``distance``.
    """
    return _select_pairs(
        _grid_join(points, others, radius, metric, [], "inner"), points, metric
    )


def filter_by_neighbour(
    points: DataFrame,
    others: DataFrame | Measured,
    radius: float,
    metric: DistanceMetric,
    join_keys: Sequence[str] = (),
    how: str = "left_semi",
    where: Sequence[Sql] = (),
) -> DataFrame:
    """Return the points that have a row of ``others`` within ``radius``, or with ``left_anti`` those that have none.

    :param join_keys: additional columns that must be equal in both rows.
    :param where: additional join conditions, which refer to the row of ``others`` as the ``other`` struct.
    """
    key_conditions = [f"{key} = other.{key}" for key in join_keys]
    return _grid_join(
        points, others, radius, metric, [*key_conditions, *where], how
    ).drop(*metric.axes)


def radius_join(
    points: DataFrame, features: DataFrame, radius: float | str, metric: DistanceMetric
) -> DataFrame:
    """Join each row of ``points`` to every feature within ``radius`` of it, boundary included.

    Distances are computed between distinct points only. The original rows are joined back afterwards,
    so duplicates cost no more than the pairs they add to the result.

    :param points: ``x``, ``y`` and any other columns.
    :param features: ``x``, ``y`` and any other columns, whose names must not collide with those of ``points``.
    :param radius: a constant, or the column of ``points`` that holds a finite per-row radius.
    :return: the columns of ``points``, the other columns of ``features``, and ``distance``.
    """
    position_keys = ["x", "y", radius] if isinstance(radius, str) else ["x", "y"]
    probes = points.selectExpr(*position_keys).distinct()
    feature_positions = features.selectExpr("x", "y").distinct()
    find_pairs = _join_by_radius_class if isinstance(radius, str) else near_pairs
    pairs, keyed_features = run_concurrently(
        points.sparkSession,
        [
            lambda: find_pairs(probes, feature_positions, radius, metric),
            lambda: materialize_with_stats(
                features.withColumnsRenamed({"x": "_x", "y": "_y"})
            ),
        ],
    )
    matched_features = skew_join(
        pairs.selectExpr(*position_keys, "other.x AS _x", "other.y AS _y", "distance"),
        keyed_features,
        ["_x", "_y"],
    )
    return skew_join(points, matched_features.drop("_x", "_y"), position_keys)


def _grid_join(
    points: DataFrame,
    others: DataFrame | Measured,
    radius: float,
    metric: DistanceMetric,
    conditions: list[Sql],
    how: str,
) -> DataFrame:
    grid = Grid.for_radius(radius)
    others = materialize_with_stats(others)
    right_bytes = _estimate_replicated_bytes(others, copies=2 ** len(metric.axes))
    if not fits_broadcast(points.sparkSession, right_bytes):
        points = materialize(points)
    left = _with_axis_columns(points, metric).selectExpr(
        "*", f"{grid.cell(metric.axes)} AS _cell"
    )
    right = _prepare_right_side(
        others.df, metric, f"explode({grid.cells_near(metric.axes, radius)})"
    )
    return cell_join(
        left,
        right,
        [
            *conditions,
            _within_radius(get_search_radius(points.columns, radius), metric),
        ],
        how,
        right_bytes,
    )


def _join_by_radius_class(
    circles: DataFrame, spots: DataFrame, radius: str, metric: DistanceMetric
) -> DataFrame:
    """Join using a separate grid per radius class, since very different radii cannot share one grid."""
    radius_class = f"int(ceil(log({_RADIUS_CLASS_RATIO}, greatest({radius}, 1))))"
    valid_circles, spots = run_concurrently(
        circles.sparkSession,
        [
            lambda: materialize_with_stats(
                circles.where(f"{radius} >= 0"),
                classes=f"array_join(collect_set({radius_class}), ', ')",
            ),
            lambda: materialize_with_stats(spots),
        ],
    )
    circles, classes = valid_circles.df, valid_circles.figures["classes"] or "0"
    class_grid = Grid(f"(3 * pow({_RADIUS_CLASS_RATIO}, _class))")
    left = circles.selectExpr(
        "*", f"{radius_class} AS _class", *metric.axis_columns()
    ).selectExpr("*", f"explode({class_grid.cells_near(metric.axes, radius)}) AS _cell")
    replicated_per_class = spots.df.selectExpr(
        "*", f"explode(array({classes})) AS _class"
    )
    right = _prepare_right_side(
        replicated_per_class, metric, class_grid.cell(metric.axes)
    )
    conditions = ["_class = other._class", _within_radius(radius, metric)]
    right_bytes = _estimate_replicated_bytes(spots, copies=len(classes.split()))
    return _select_pairs(
        cell_join(left, right, conditions, "inner", right_bytes), circles, metric
    )


def _estimate_replicated_bytes(others: Measured, copies: int) -> int:
    return copies * (others.size_bytes + others.rows * _AXES_AND_CELL_BYTES)


def _select_pairs(
    joined: DataFrame, points: DataFrame, metric: DistanceMetric
) -> DataFrame:
    return joined.selectExpr(
        *points.columns, "other", f"{metric.distance(XY, _OTHER)} AS distance"
    )


def _with_axis_columns(points: DataFrame, metric: DistanceMetric) -> DataFrame:
    return points.selectExpr("*", *metric.axis_columns())


def _prepare_right_side(
    others: DataFrame, metric: DistanceMetric, cell_expr: Sql
) -> DataFrame:
    return _with_axis_columns(others, metric).selectExpr(
        f"struct({', '.join(others.columns)}) AS other",
        f"struct({', '.join(metric.axes)}) AS _at",
        f"{cell_expr} AS _other_cell",
    )


def _within_radius(radius: Sql, metric: DistanceMetric) -> Sql:
    """Build the exact distance predicate. A bounding-box prefilter skips the trigonometry for most candidates."""
    bbox_conditions = [
        f"abs({axis} - _at.{axis}) <= {radius} + {double(FLOAT_MARGIN)}"
        for axis in metric.axes
    ]
    return " AND ".join(
        [*bbox_conditions, f"{metric.distance(XY, _OTHER)} <= {radius}"]
    )
