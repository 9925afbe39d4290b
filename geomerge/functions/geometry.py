"""Spatial references, projections and distances. In geographic coordinates, x is longitude and y is latitude."""

from typing import NamedTuple

from geomerge.functions.sql import Sql, double

WGS84 = 4326
WEB_MERCATOR = 3857

# Spatial reference names as they appear in settings and records.
SRID_BY_NAME = {"Wgs84": WGS84, "WebMercator": WEB_MERCATOR}

# Sphere radii in metres, for great-circle distances and the Web Mercator projection respectively.
EARTH_RADIUS = 6_371_000.0
MERCATOR_RADIUS = 6_378_137.0

DISTANCE_RESOLUTION = 0.001
"""Distances are ranked and reported at this resolution so that floating-point error never breaks a tie."""


class Point(NamedTuple):
    """SQL expressions for the x and y coordinates of a point."""

    x: Sql = "x"
    y: Sql = "y"

    @classmethod
    def of(cls, struct: Sql) -> "Point":
        """Create a point from the ``x`` and ``y`` fields of a struct."""
        return cls(f"{struct}.x", f"{struct}.y")


XY = Point()
"""The point defined by the ``x`` and ``y`` columns."""


def srid_from_name(name: Sql) -> Sql:
    """Map a spatial reference name to its SRID, or to null if the name is null or unknown."""
    branches = " ".join(
        f"WHEN '{srid_name}' THEN {srid}" for srid_name, srid in SRID_BY_NAME.items()
    )
    return f"CASE {name} {branches} END"


def in_degree_range(point: Point) -> Sql:
    """Check that the longitude is in [-180, 180] and the latitude is in [-90, 90]."""
    return f"(abs({point.x}) <= 180 AND abs({point.y}) <= 90)"


def is_pole(point: Point) -> Sql:
    """Check whether the point is at a pole, where Web Mercator is undefined."""
    return f"abs({point.y}) = 90"


def to_mercator(point: Point) -> Point:
    """Project a point from degrees to Web Mercator without clipping high latitudes."""
    radius = double(MERCATOR_RADIUS)
    return Point(
        f"({radius} * radians({point.x}))",
        f"({radius} * ln(tan(pi() / 4 + radians({point.y}) / 2)))",
    )


def to_degrees(point: Point) -> Point:
    """Convert a point from Web Mercator to degrees without wrapping the longitude."""
    radius = double(MERCATOR_RADIUS)
    return Point(
        f"degrees({point.x} / {radius})",
        f"degrees(2 * atan(exp({point.y} / {radius})) - pi() / 2)",
    )


def great_circle_distance(a: Point, b: Point) -> Sql:
    """Compute the haversine distance in metres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({b.y} - {a.y}) / 2), 2)"
        f" + cos(radians({a.y})) * cos(radians({b.y})) * pow(sin(radians({b.x} - {a.x}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the haversine above 1, where asin returns NaN.
    return f"({double(2 * EARTH_RADIUS)} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def planar_distance(a: Point, b: Point) -> Sql:
    """Compute the Euclidean distance between two points, in coordinate units."""
    return f"sqrt(pow({b.x} - {a.x}, 2) + pow({b.y} - {a.y}, 2))"


def slope_distance(ground_distance: Sql, height_a: Sql, height_b: Sql) -> Sql:
    """Compute the 3D distance from a ground distance and two heights. The result is null if either height is null."""
    return f"hypot({ground_distance}, {height_a} - {height_b})"


def to_resolution_units(distance: Sql) -> Sql:
    """Convert a distance to a whole number of ``DISTANCE_RESOLUTION`` units."""
    return f"rint({distance} * 1000)"


def round_distance(distance: Sql) -> Sql:
    """Round a distance to the nearest multiple of ``DISTANCE_RESOLUTION``."""
    return f"({to_resolution_units(distance)} / 1000)"


def map_tile(point: Point, zoom: int) -> Point:
    """Return the column and row of the web map tile that contains a point given in degrees."""
    tiles_per_axis = 2**zoom
    return Point(
        f"int(least(floor(({point.x} + 180) / 360 * {tiles_per_axis}), {tiles_per_axis - 1}))",
        f"int(floor((1 - asinh(tan(radians({point.y}))) / pi()) / 2 * {tiles_per_axis}))",
    )
