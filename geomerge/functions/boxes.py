"""Bounding boxes in a layer's coordinate system, used for data skipping in spatial searches."""

import math
import sys
from collections.abc import Iterable
from typing import NamedTuple

from pyspark import cloudpickle

from geomerge.functions.geometry import EARTH_RADIUS, WGS84, Point
from geomerge.functions.metrics import FLOAT_MARGIN
from geomerge.functions.sql import Sql, double

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BBOX_AGGREGATES = {
    "west": "min(x)",
    "east": "max(x)",
    "south": "min(y)",
    "north": "max(y)",
}
"""Aggregate expressions that compute the bounding box of a set of points."""


class Box(NamedTuple):
    """An axis-aligned bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def widened(self, radius: float, srid: int | None) -> list["Box"]:
        """Return boxes that cover this box buffered by ``radius``, handling the antimeridian and the poles."""
        padding = radius + FLOAT_MARGIN
        if srid != WGS84:
            return [
                Box(
                    self.west - padding,
                    self.east + padding,
                    self.south - padding,
                    self.north + padding,
                )
            ]
        lat_delta = math.degrees(padding / EARTH_RADIUS)
        lon_delta = _longitude_half_width(
            max(abs(self.south), abs(self.north)), lat_delta
        )
        west = self.west - lon_delta
        east = self.east + lon_delta
        south = self.south - lat_delta
        north = self.north + lat_delta
        lon_offsets = [0, *[360] * bool(west <= -180), *[-360] * bool(east >= 180)]
        return [
            Box(west + offset, east + offset, south, north) for offset in lon_offsets
        ]


def in_any_box(boxes: Iterable[Box], point: Point) -> Sql:
    """Build a predicate that checks whether a point is in any box, using literal bounds to allow pushdown."""

    def in_box(west: Sql, east: Sql, south: Sql, north: Sql) -> Sql:
        return f"{point.x} >= {west} AND {point.x} <= {east} AND {point.y} >= {south} AND {point.y} <= {north}"

    return f"({' OR '.join(in_box(*map(double, box)) for box in boxes) or 'false'})"


def _longitude_half_width(latitude: float, angular_radius: float) -> float:
    """Return the longitude half-width of a circle of ``angular_radius`` degrees, or 180 if it covers a pole."""
    if abs(latitude) + abs(angular_radius) >= 90:
        return 180
    return math.degrees(
        math.asin(
            math.sin(math.radians(angular_radius)) / math.cos(math.radians(latitude))
        )
    )
