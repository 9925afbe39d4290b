"""Distance metrics and the spatial grids that turn a distance join into an equi-join.

Each metric also embeds its points in Cartesian *axes*, where the Euclidean distance between two points never
exceeds their metric distance. Grids and bounding boxes operate on these axes. The sphere is embedded in 3D, so
the antimeridian and the poles need no special handling.
"""

import itertools
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from geomerge.functions.geometry import (
    EARTH_RADIUS,
    XY,
    Point,
    great_circle_distance,
    planar_distance,
    to_degrees,
)
from geomerge.functions.sql import Sql, double

ROW_RADIUS_COLUMN = "own_radius"
"""Optional column that overrides the global search radius with a smaller per-row radius."""

FLOAT_MARGIN = 1e-6
"""A tolerance above the floating-point error of any distance on Earth and well below the ranking resolution."""


class DistanceMetric(ABC):
    """A distance function and the Cartesian embedding used to bound it."""

    axes: tuple[str, ...]
    """Names of the axis columns."""

    chord_error: float
    """Maximum floating-point error between the Euclidean distance on the axes and ``chord(distance)``."""

    @abstractmethod
    def distance(self, a: Point, b: Point) -> Sql:
        """Compute the distance between two points."""

    @abstractmethod
    def place(self, point: Point) -> list[Sql]:
        """Return the Cartesian coordinates of a point, one per axis."""

    @abstractmethod
    def chord(self, distance: float) -> float:
        """Convert a metric distance to the corresponding Euclidean (chord) distance on the axes."""

    @abstractmethod
    def chord_of(self, distance: Sql) -> Sql:
        """Return the SQL equivalent of ``chord`` for a per-row distance."""

    def axis_columns(self, point: Point = XY) -> list[Sql]:
        """Return the expressions from ``place(point)``, each aliased to its axis name."""
        return [
            f"{coord} AS {axis}" for coord, axis in zip(self.place(point), self.axes)
        ]


@dataclass(frozen=True)
class PlanarMetric(DistanceMetric):
    """Euclidean distance in coordinate units."""

    axes = ("axis_0", "axis_1")
    chord_error = 0.0

    def distance(self, a: Point, b: Point) -> Sql:
        return planar_distance(a, b)

    def place(self, point: Point) -> list[Sql]:
        return list(point)

    def chord(self, distance: float) -> float:
        return distance

    def chord_of(self, distance: Sql) -> Sql:
        return f"double({distance})"


@dataclass(frozen=True)
class Geodesic(DistanceMetric):
    """Great-circle distance in metres. Points are in degrees, or in Web Mercator if ``projected`` is set."""

    projected: bool = False

    axes = ("axis_0", "axis_1", "axis_2")
    chord_error = FLOAT_MARGIN

    def distance(self, a: Point, b: Point) -> Sql:
        return great_circle_distance(self._degrees(a), self._degrees(b))

    def place(self, point: Point) -> list[Sql]:
        longitude, latitude = (f"radians({angle})" for angle in self._degrees(point))
        radius = double(EARTH_RADIUS)
        return [
            f"({radius} * cos({latitude}) * cos({longitude}))",
            f"({radius} * cos({latitude}) * sin({longitude}))",
            f"({radius} * sin({latitude}))",
        ]

    def chord(self, distance: float) -> float:
        return 2 * EARTH_RADIUS * math.sin(min(distance / EARTH_RADIUS, math.pi) / 2)

    def chord_of(self, distance: Sql) -> Sql:
        return f"({double(2 * EARTH_RADIUS)} * sin(least({distance} / {double(EARTH_RADIUS)}, pi()) / 2))"

    def _degrees(self, point: Point) -> Point:
        return to_degrees(point) if self.projected else point


PLANAR = PlanarMetric()
GEODESIC = Geodesic()


def get_search_radius(columns: Sequence[str], radius: float) -> Sql:
    """Return the per-row radius column if it is in ``columns``, otherwise ``radius`` as a literal."""
    return ROW_RADIUS_COLUMN if ROW_RADIUS_COLUMN in columns else double(radius)


def validate_radius(radius: float) -> None:
    """Raise ``ValueError`` unless the radius is finite and non-negative."""
    if not 0 <= radius < math.inf:
        raise ValueError(f"the radius must be finite and not negative, got {radius}")


@dataclass(frozen=True)
class Grid:
    """A uniform grid of square or cubic cells on a metric's axes, with one cell centred on the origin."""

    side: float | Sql

    @classmethod
    def for_radius(cls, radius: float) -> "Grid":
        """Create a grid sized so that a search within ``radius`` intersects two or three cells on average."""
        validate_radius(radius)
        return cls(4 * (radius + FLOAT_MARGIN))

    def coordinates(self, position: Sequence[Sql]) -> list[Sql]:
        """Return the per-axis indices of the cell that contains a position."""
        return [
            f"floor({coord} * (1D / {_to_sql(self.side)}) + 0.5D)" for coord in position
        ]

    def cell(self, position: Sequence[Sql]) -> Sql:
        """Return the join key of the cell that contains a position. Hash collisions only add extra candidates."""
        return _key(self.coordinates(position))

    def cells_near(self, position: Sequence[Sql], radius: float | Sql) -> Sql:
        """Return the distinct keys of the cells within ``radius`` of a position. The radius must be under half a side."""
        padded_radius = f"({_to_sql(radius)} + {double(FLOAT_MARGIN)})"
        cell_bounds = [
            self.coordinates(
                [f"({coord} - {padded_radius})", f"({coord} + {padded_radius})"]
            )
            for coord in position
        ]
        return f"array_distinct(array({', '.join(map(_key, itertools.product(*cell_bounds)))}))"


def _to_sql(size: float | Sql) -> Sql:
    return size if isinstance(size, str) else double(size)


def _key(coordinates: Sequence[Sql]) -> Sql:
    return f"xxhash64({', '.join(coordinates)})"


def length(components: Sequence[Sql]) -> Sql:
    """Compute the Euclidean norm of a vector."""
    return (
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )
