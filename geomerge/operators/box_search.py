"""Exact spatial search for cases where a grid is ineffective: densely packed sites, or an unbounded radius.

Sites are sorted along a Z-order curve and packed into a bounding box hierarchy with ``FAN_OUT`` children
per box. A search joins its probes to each level from the top down, and after each join prunes the boxes
that cannot affect the result. Each probe therefore visits only a few boxes per level, regardless of skew.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from geomerge.functions.geometry import DISTANCE_RESOLUTION, XY, Point
from geomerge.functions.metrics import FLOAT_MARGIN, DistanceMetric, length
from geomerge.functions.sql import Sql, double, to_aliased_columns
from geomerge.plans.checkpoints import (
    materialize,
    materialize_with_stats,
    with_join_hint,
)
from geomerge.plans.partitions import spread
from geomerge.plans.windows import with_row_number

FAN_OUT = 16
SITE = Point.of("site")

_BOX_BYTES = 200
_EXACT_BITS = 52


def build_sites(
    points: DataFrame, metric: DistanceMetric, *keys: str, are_distinct: bool = False
) -> DataFrame:
    """Return ``keys`` and a ``site`` struct per distinct point, with its lowest ``oid`` and feature count ``weight``."""
    born_expr = "born" if "born" in points.columns else "bigint(NULL)"
    axis_columns = ", ".join(metric.axis_columns())
    if are_distinct:
        return points.selectExpr(
            *keys,
            f"struct({born_expr} AS born, oid, x, y, 1L AS weight, {axis_columns}) AS site",
        )
    site_expr = f"struct(min({born_expr}) AS born, min(oid) AS oid, x, y, count(*) AS weight, {axis_columns})"
    return (
        points.groupBy(*keys, "x", "y")
        .agg(*to_aliased_columns(site=site_expr))
        .drop("x", "y")
    )


def bounding_box(position: Sequence[Sql], metric: DistanceMetric) -> dict[str, Sql]:
    """Return the ``low_<axis>`` and ``high_<axis>`` aggregate expressions for a position on the metric's axes."""
    return {
        f"{side}_{axis}": f"{agg_fn}({coord})"
        for coord, axis in zip(position, metric.axes)
        for side, agg_fn in (("low", "min"), ("high", "max"))
    }


def is_visible(as_of: str | None) -> Sql:
    """Return a predicate for whether ``site`` exists at the time in column ``as_of``; always true if that is None."""
    return f"site.born <= {as_of}" if as_of else "true"


class BoxSearch:
    """A bounding box hierarchy over sites, stored as one DataFrame per level.

    :param sites: the result of ``build_sites`` with a ``bucket`` column. A probe only matches sites in its own bucket.
    """

    def __init__(self, sites: DataFrame, metric: DistanceMetric):
        self._metric = metric
        self._site_axes = [f"site.{axis}" for axis in metric.axes]
        high_bits, low_bits = _z_order_key(self._site_axes)
        keyed_df = materialize(
            sites.selectExpr(
                "bucket", "site", f"{high_bits} AS coarse", f"{low_bits} AS fine"
            )
        )
        ranked = materialize_with_stats(
            with_row_number(
                keyed_df, ["coarse", "fine", "site.x", "site.y"], "rank", ["bucket"]
            ).drop("coarse", "fine"),
            last_rank="coalesce(max(rank), 0)",
            buckets="count_if(rank = 0)",
        )
        height = next(
            level
            for level in range(1, 64)
            if FAN_OUT**level > ranked.figures["last_rank"]
        )
        bbox_columns = [
            f"site.{axis} AS {side}_{axis}"
            for axis in metric.axes
            for side in ("low", "high")
        ]
        levels = [
            ranked.df.selectExpr(
                "bucket", "rank AS box", "site", "site.weight AS weight", *bbox_columns
            )
        ]
        if height > 1:
            boxes = materialize(self._enclosing_boxes(levels[0], height))
            levels += [
                boxes.where(f"level = {level}").drop("level")
                for level in range(1, height)
            ]
        self._top_down = [
            with_join_hint(
                boxes.selectExpr("*", f"box DIV {FAN_OUT} AS parent"),
                (ranked.rows // FAN_OUT**level + ranked.figures["buckets"])
                * _BOX_BYTES,
            )
            for level, boxes in enumerate(levels)
        ][::-1]

    def closest(
        self,
        probes: DataFrame,
        radius: float = math.inf,
        k: int = 1,
        as_of: str | None = None,
    ) -> DataFrame:
        """Pair each probe with its ``k`` nearest sites within ``radius``, including any potential ties.

        :param probes: distinct rows of ``bucket``, ``x``, ``y`` and any other columns.
        :return: the columns of ``probes``, ``site`` and ``distance``.
        """
        probe_columns = ", ".join(probes.columns)
        site_distance = length([f"{axis} - site.{axis}" for axis in self._metric.axes])
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        # Each box is represented by one of its sites, so the k-th nearest representative gives an upper bound.
        kth_distance = f"nth_value({site_distance}, {k}) OVER (PARTITION BY {probe_columns} ORDER BY {site_distance} {window_frame})"
        frontier = self._start(probes, radius)
        for boxes in self._top_down:
            frontier = (
                self._descend(frontier.drop("site"), boxes)
                .where(is_visible(as_of))
                .selectExpr(
                    *probes.columns,
                    *self._metric.axes,
                    "box AS parent",
                    "site",
                    f"{self._gap} AS gap",
                    f"least(bound, {kth_distance} + {double(DISTANCE_RESOLUTION + FLOAT_MARGIN)}) AS bound",
                )
                .where("gap <= bound")
            )
        distance = self._metric.distance(XY, SITE)
        return frontier.selectExpr(
            *probes.columns, "site", f"{distance} AS distance"
        ).where(f"distance <= {double(radius)}")

    def weights_within(self, probes: DataFrame, radius: float) -> DataFrame:
        """Return the probe columns with partial ``weight`` values that sum to the weight of each probe's sites in range.

        A box that lies entirely within the radius is counted without visiting its children.
        """
        max_distance = length(
            [
                f"greatest({axis} - low_{axis}, high_{axis} - {axis})"
                for axis in self._metric.axes
            ]
        )
        is_contained = (
            f"{max_distance} < {double(self._metric.chord(radius) - FLOAT_MARGIN)}"
        )
        frontier = self._start(probes, radius)
        partial_dfs = []
        for boxes in self._top_down[:-1]:
            intersecting_df = self._descend(frontier, boxes)
            partial_dfs.append(intersecting_df.where(is_contained))
            frontier = intersecting_df.where(f"NOT {is_contained}").selectExpr(
                *probes.columns, *self._metric.axes, "box AS parent", "bound"
            )
        in_range = (
            f"{is_contained} OR {self._metric.distance(XY, SITE)} <= {double(radius)}"
        )
        partial_dfs.append(self._descend(frontier, self._top_down[-1]).where(in_range))
        return reduce(
            DataFrame.union,
            (df.selectExpr(*probes.columns, "weight") for df in partial_dfs),
        )

    @property
    def _gap(self) -> Sql:
        """The minimum Euclidean distance from a probe to a box."""
        return length(
            [
                f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)"
                for axis in self._metric.axes
            ]
        )

    def _start(self, probes: DataFrame, radius: float) -> DataFrame:
        bound = double(radius + FLOAT_MARGIN)
        return spread(probes, *probes.columns).selectExpr(
            "*", *self._metric.axis_columns(), "0L AS parent", f"{bound} AS bound"
        )

    def _descend(self, frontier: DataFrame, boxes: DataFrame) -> DataFrame:
        return frontier.join(boxes, ["bucket", "parent"]).where(f"{self._gap} <= bound")

    def _enclosing_boxes(self, leaves: DataFrame, height: int) -> DataFrame:
        """Build all levels above the leaves. Each box is represented by its oldest site."""
        ancestors = ", ".join(
            f"struct({level} AS level, box DIV {FAN_OUT**level} AS box)"
            for level in range(1, height)
        )
        return (
            leaves.selectExpr("* EXCEPT (box)", f"inline(array({ancestors}))")
            .groupBy("bucket", "level", "box")
            .agg(
                *to_aliased_columns(
                    site="min(site)",
                    weight="sum(weight)",
                    **bounding_box(self._site_axes, self._metric),
                )
            )
        )


def _z_order_key(position: list[Sql]) -> tuple[Sql, Sql]:
    """Return the high and low halves of a position's Z-order key."""
    bits_per_axis = _EXACT_BITS // len(position)

    def interleave_bits(shift: int) -> Sql:
        axis_bits = [
            f"shiftright(floor({coord} / {double(DISTANCE_RESOLUTION)}), {shift}) & {2**bits_per_axis - 1}"
            for coord in position
        ]
        # Parsing binary digits as base 4 or 8 inserts zero bits between them, leaving room for the other axes.
        dilated_bits = [
            f"bigint(conv(bin({value}), {2 ** len(position)}, 10))"
            for value in axis_bits
        ]
        return " + ".join(
            f"shiftleft({value}, {axis})" for axis, value in enumerate(dilated_bits)
        )

    return interleave_bits(bits_per_axis), interleave_bits(0)
