"""Spatial partitioning of a layer's points into areas: a uniform grid, or a k-d tree that caps the size of each area.

The tree is built from a sample, many levels at a time, and then checked against exact counts. Areas that still exceed
the limit are split again. A split never separates features with identical coordinates, so a heavily duplicated point
ends up in its own area.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from geomerge.functions.boxes import BBOX_AGGREGATES, Box
from geomerge.functions.geometry import XY, Point
from geomerge.functions.sql import Sql, double, let, to_aliased_columns, number_array
from geomerge.plans.checkpoints import materialize

SAMPLE_SIZE = 1_000_000
"""Approximate maximum number of points sampled per round of splits. It only affects how balanced the splits are."""

_SAMPLES_PER_AREA = 256
_FILL_FACTOR = 0.75
_SAMPLING_RESOLUTION = 2**40
_MAX_SQUARE_INDEX = 2**20
_SPELLED_NODES, _SPELLED_LEVELS = 1024, 24


@dataclass(frozen=True)
class SquareGrid:
    """A uniform grid of areas with length ``side`` in coordinate units, labelled by column and row, e.g. ``-2:0``."""

    side: float

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata that a store persists for this partitioning."""
        return {"area_side": self.side, "area_tree": None}

    def label(self, point: Point) -> Sql:
        """Return a SQL expression for the area label of a point with finite coordinates."""
        side = double(self.side)
        max_index = _MAX_SQUARE_INDEX
        return " || ':' || ".join(
            f"floor(greatest(least({coord} / {side}, {max_index}), -{max_index}))"
            for coord in point
        )

    def inside(self, point: Point, label: Sql) -> Point:
        """Return the point's position within its area, normalized to the range 0 to 1 on each axis."""
        return Point(*(f"pmod({coord} / {double(self.side)}, 1)" for coord in point))

    def reached(self, boxes: Iterable[Box], labels: Collection[str]) -> set[str]:
        """Return the subset of ``labels`` whose areas may contain a point in any of the boxes."""
        cells = {label: tuple(map(int, label.split(":"))) for label in labels}
        cell_ranges = (
            np.floor(
                np.clip(
                    np.divide(box, self.side), -_MAX_SQUARE_INDEX, _MAX_SQUARE_INDEX
                )
            )
            for box in boxes
        )
        return _find_overlapping_areas(
            {label: Box(x, x, y, y) for label, (x, y) in cells.items()}, cell_ranges
        )


class SplitNode(NamedTuple):
    """An internal node: points below ``value`` on ``axis`` go to node ``lower``, and the rest to ``lower + 1``."""

    axis: int
    value: float
    lower: int


class Extent(NamedTuple):
    """The feature count and bounding box of an area."""

    features: int
    box: Box

    def joined(self, other: "Extent | None") -> "Extent":
        """Merge two extents by summing their counts and combining their bounding boxes."""
        if other is None:
            return self
        edges = (
            agg_fn(pair)
            for agg_fn, pair in zip((min, max, min, max), zip(self.box, other.box))
        )
        return Extent(self.features + other.features, Box(*edges))


@dataclass(frozen=True)
class AreaTree:
    """A k-d tree of areas with disjoint bounding boxes.

    Each area holds at most ``limit`` features, unless they all have the same coordinates.

    :param nodes: a split for each internal node, or None for a leaf. A leaf is an area, labelled by its list index.
    :param extents: the extent of each non-empty area.
    """

    limit: int
    nodes: Sequence[SplitNode | None] = (None,)
    extents: Mapping[str, Extent] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError(
                f"an area must hold at least one feature, got {self.limit}"
            )

    @classmethod
    def from_note(cls, limit: int, nodes: list, extents: dict) -> "AreaTree":
        """Deserialize a tree from store metadata."""
        parsed_extents = {
            label: Extent(feature_count, Box(*box))
            for label, (feature_count, box) in extents.items()
        }
        return cls(
            limit, [split and SplitNode(*split) for split in nodes], parsed_extents
        )

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata that a store persists for this partitioning."""
        return {"area_side": None, "area_tree": [self.limit, self.nodes, self.extents]}

    @property
    def overfull(self) -> set[str]:
        """The labels of the areas that exceed the limit and can be split."""
        return {
            label
            for label, (feature_count, box) in self.extents.items()
            if feature_count > self.limit
            and (box.west < box.east or box.south < box.north)
        }

    def label(self, point: Point) -> Sql:
        """Return a SQL expression for the area label of a point with finite coordinates.

        The top splits are inlined as nested conditionals for speed. Deeper splits are looked up in a loop, which keeps
        the expression small and shallow regardless of the tree's size.
        """
        heights = [0] * len(self.nodes)
        remaining_heights = []
        for node, split in reversed(list(enumerate(self.nodes))):
            if split:
                heights[node] = 1 + max(heights[split.lower], heights[split.lower + 1])

        def inline_splits(node: int, level: int) -> Sql:
            if (
                not (split := self.nodes[node])
                or node >= _SPELLED_NODES
                or level == _SPELLED_LEVELS
            ):
                remaining_heights.append(heights[node])
                return str(node)
            lower_expr, upper_expr = (
                inline_splits(split.lower + offset, level + 1) for offset in (0, 1)
            )
            return f"if({point[split.axis]} >= {double(split.value)}, {upper_expr}, {lower_expr})"

        inlined_expr = inline_splits(0, 0)
        area_expr = "_top"
        if any(remaining_heights):
            # Leaves point to themselves, so every point under a node can run the same number of iterations.
            columns = zip(
                *(
                    split or SplitNode(0, math.inf, node)
                    for node, split in enumerate(self.nodes)
                )
            )
            axis, value, lower = (
                f"{array}[node]"
                for array in map(number_array, columns, ("INT", "DOUBLE", "INT"))
            )
            child_expr = (
                f"{lower} + int(if({axis} = 0, {point.x}, {point.y}) >= {value})"
            )
            area_expr = f"aggregate(array_repeat(0, {number_array(heights, 'INT')}[_top]), _top, (node, level) -> {child_expr})"
        # Under codegen, the conditionals would produce a method too large for the JVM to compile.
        return f"string({let('_top', inlined_expr, area_expr)})"

    def parts(self, label: Sql, max_part_size: int) -> Sql:
        """Return how many parts of at most ``max_part_size`` features an area needs, or null for a non-area label."""
        part_counts = {
            int(area): math.ceil(extent.features / max_part_size)
            for area, extent in self.extents.items()
        }
        return f"{number_array(part_counts.get(node, 1) for node in range(len(self.nodes)))}[try_cast({label} AS INT)]"

    def inside(self, point: Point, label: Sql) -> Point:
        """Return the point's position within its area's bounding box, normalized to the range 0 to 1 on each axis."""
        boxes = [
            self.extents.get(str(node), Extent(0, Box(0, 0, 0, 0))).box
            for node in range(len(self.nodes))
        ]
        west, east, south, north = (
            f"{number_array(edge, 'DOUBLE')}[try_cast({label} AS INT)]"
            for edge in zip(*boxes)
        )
        axis_ranges = zip(point, (west, south), (east, north))
        return Point(
            *(
                f"try_divide({coord} - {low}, {high} - {low})"
                for coord, low, high in axis_ranges
            )
        )

    def reached(self, boxes: Iterable[Box], labels: Collection[str]) -> set[str]:
        """Return the subset of ``labels`` whose areas may contain a point in any of the boxes."""
        return _find_overlapping_areas(
            {label: self.extents[label].box for label in labels}, boxes
        )

    def counting(self, points: DataFrame) -> "AreaTree":
        """Return a copy whose extents include ``points`` (``x``, ``y``). Some areas may then exceed the limit."""
        area_stats = (
            points.groupBy(*to_aliased_columns(area=self.label(XY)))
            .agg(*to_aliased_columns(features="count(*)", **BBOX_AGGREGATES))
            .collect()
        )
        updated_extents = {
            area: Extent(count, Box(*box)).joined(self.extents.get(area))
            for area, count, *box in area_stats
        }
        return replace(self, extents={**self.extents, **updated_extents})

    def balanced(self, points: DataFrame) -> "AreaTree":
        """Return a tree with all oversized areas split, given the ``oid``, ``x`` and ``y`` of all their features."""
        tree = self
        while oversized_labels := tree.overfull:
            total_features = sum(
                tree.extents[label].features for label in oversized_labels
            )
            base_fraction = min(
                _SAMPLES_PER_AREA / self.limit, SAMPLE_SIZE / total_features
            )
            sample_fractions = [0.0] * len(tree.nodes)
            for label in oversized_labels:
                sample_fractions[int(label)] = max(
                    base_fraction, _SAMPLES_PER_AREA / tree.extents[label].features
                )
            fraction_expr = f"{number_array(sample_fractions, 'DOUBLE')}[area]"
            labelled_df = points.selectExpr(
                "oid", "x", "y", f"int({tree.label(XY)}) AS area"
            )
            points = materialize(labelled_df.where(f"{fraction_expr} > 0"))
            sample = (
                points.where(
                    f"pmod(xxhash64(oid, area), {_SAMPLING_RESOLUTION}) < {fraction_expr} * {_SAMPLING_RESOLUTION}"
                )
                .drop("oid")
                .toArrow()
            )

            nodes = list(tree.nodes)
            extents = dict(tree.extents)
            for node, area_sample in sample.to_pandas().groupby("area"):
                feature_count, box = extents.pop(str(node))
                max_leaf_samples = max(
                    1, _FILL_FACTOR * self.limit * len(area_sample) / feature_count
                )
                _grow_tree(
                    nodes,
                    node,
                    area_sample[["x", "y"]].to_numpy(),
                    box,
                    max_leaf_samples,
                )
            tree = replace(tree, nodes=nodes, extents=extents).counting(points)
        return tree


AreaPartitioning = SquareGrid | AreaTree


def get_area_partitioning(metadata: Mapping[str, Any]) -> AreaPartitioning | None:
    """Return the partitioning recorded in a version's metadata, or None if the layer is unpartitioned."""
    if metadata.get("area_tree"):
        return AreaTree.from_note(*metadata["area_tree"])
    return SquareGrid(metadata["area_side"]) if metadata["area_side"] else None


def _find_overlapping_areas(
    areas: Mapping[str, Box], boxes: Iterable[Sequence[float]]
) -> set[str]:
    bounds, overlap_mask = Box(
        *np.array(list(areas.values())).reshape(-1, 4).T
    ), np.zeros(len(areas), bool)
    for west, east, south, north in boxes:
        overlap_mask |= (
            (bounds.west <= east)
            & (bounds.east >= west)
            & (bounds.south <= north)
            & (bounds.north >= south)
        )
    return {label for label, overlaps in zip(areas, overlap_mask) if overlaps}


def _grow_tree(
    nodes: list[SplitNode | None],
    root: int,
    sample: np.ndarray,
    box: Box,
    max_leaf_samples: float,
) -> None:
    """Split ``root`` in place until each leaf has at most ``max_leaf_samples`` samples or covers a single point."""
    stack = [(root, sample, np.reshape(box, (2, 2)))]
    while stack:
        node, points, bounds = stack.pop()
        if len(points) > max_leaf_samples and (
            best_split := _find_best_split(points, bounds)
        ):
            nodes[node] = split = SplitNode(*best_split, lower=len(nodes))
            nodes += [None, None]
            is_lower = points[:, split.axis] < split.value
            lower_bounds = bounds.copy()
            upper_bounds = bounds.copy()
            lower_bounds[split.axis, 1], upper_bounds[split.axis, 0] = (
                math.nextafter(split.value, -math.inf),
                split.value,
            )
            stack += [
                (split.lower, points[is_lower], lower_bounds),
                (split.lower + 1, points[~is_lower], upper_bounds),
            ]


def _find_best_split(
    points: np.ndarray, bounds: np.ndarray
) -> tuple[int, float] | None:
    """Return the axis and value of a split just before or after a median, or None if there is no valid split.

    Prefers the longer axis if its split is reasonably balanced, and otherwise picks the most balanced split.
    """
    scores = {}
    for axis, (values, (low, high)) in enumerate(zip(np.sort(points.T), bounds)):
        median = float(values[len(values) // 2])
        axis_length = float(values[-1]) - float(values[0])
        for value in (median, math.nextafter(median, math.inf)):
            if low < value <= high:
                smaller_count = min(
                    lower_count := np.searchsorted(values, value),
                    len(values) - lower_count,
                )
                scores[axis, value] = (
                    min(smaller_count, len(values) / 3),
                    axis_length,
                    smaller_count,
                )
    return max(scores, key=scores.get, default=None)
