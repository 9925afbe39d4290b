"""Point geometry, reprojection and distance reports for survey readings and stored layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.geometry import (
    WEB_MERCATOR,
    WGS84,
    XY,
    Point,
    great_circle_distance,
    in_degree_range,
    is_pole,
    round_distance,
    slope_distance,
    srid_from_name,
    to_degrees,
    to_mercator,
)
from geomerge.functions.sql import (
    Sql,
    first_matching_label,
    literal,
    to_aliased_columns,
)
from geomerge.operators.placement import DEFAULT_RADIUS
from geomerge.operators.records import (
    POSITION_FIELDS,
    validate_and_cast_records,
    with_point,
)
from geomerge.plans.checkpoints import materialize
from geomerge.plans.windows import with_preceding_aggregates
from geomerge.sources.layers import GEOM, Layer, open_assets, open_places
from geomerge.sources.tables import read_table


def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each reading's point from x, y and z, falling back to latitude and longitude, or report an error."""
    return _points(_read_survey_records(spark, data_dir), "point.source")


def point_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each reading's point from x, y and z only, for targets that do not accept a fallback position."""
    return _points(_read_survey_records(spark, data_dir).drop(*POSITION_FIELDS))


def point_latlon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point for each hit log record from its latitude and longitude."""
    return _points(read_table(spark, data_dir, "hit_records")).drop("z")


def tag_srid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spatial references each device reports, with the SRID of each and whether it is accepted."""
    srid = srid_from_name("spatial_reference")
    return (
        _read_survey_records(spark, data_dir)
        .groupBy("device_id", "spatial_reference")
        .agg(
            *to_aliased_columns(
                srid=srid,
                accepted=f"spatial_reference IS NULL OR {srid} IS NOT NULL",
                readings="count(*)",
            )
        )
    )


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each reading to Web Mercator, as a load into the assets layer would."""
    projected = validate_and_cast_records(
        _read_survey_records(spark, data_dir), {}, WEB_MERCATOR, keep=["seq"]
    )
    return projected.selectExpr(
        "seq", *_null_on_error("error", x="x", y="y", z="z"), "error"
    )


def track_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground and slope distance from each reading to the previous one on the same walk."""
    return _compute_walk_steps(spark, data_dir).selectExpr(
        "seq",
        "previous_seq",
        f"{round_distance('ground')} AS ground_m",
        f"{round_distance('slope')} AS slope_m",
    )


def haversine_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each walk's great-circle length and longest step, which reveals jumps in the position fix."""
    aggregations = to_aliased_columns(
        steps="count(*)",
        length_m=round_distance("sum(ground)"),
        longest_step_m=round_distance("max(ground)"),
    )
    return _compute_walk_steps(spark, data_dir).groupBy("upload_id").agg(*aggregations)


def distance_3d_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each walk's slope length and elevation gain, using only steps with an elevation at both ends."""
    aggregations = to_aliased_columns(
        steps="count(*)",
        slope_length_m=round_distance("sum(slope)"),
        climb_m=round_distance("sum(greatest(rise, 0))"),
    )
    return (
        _compute_walk_steps(spark, data_dir)
        .where("rise IS NOT NULL")
        .groupBy("upload_id")
        .agg(*aggregations)
    )


def scan_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the places and assets layers with their geometry state."""
    return _union_layers(
        spark,
        data_dir,
        lambda layer: ["name", "geom.*", f"{layer.geometry_state} AS state"],
    )


def reproject_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject places to Web Mercator and assets to WGS84."""

    def build_reprojected_columns(layer: Layer) -> list[Sql]:
        error_conditions = {"unlocated": f"{layer.is_located} IS NOT TRUE"}
        if layer.srid == WGS84:
            point = to_mercator(GEOM)
            srid = WEB_MERCATOR
            error_conditions = {**error_conditions, "pole": is_pole(GEOM)}
        else:
            point, srid = to_degrees(GEOM), WGS84
        error = first_matching_label(error_conditions)
        return [
            *_null_on_error(error, x=point.x, y=point.y, z="geom.z", srid=str(srid)),
            f"{error} AS error",
        ]

    return _union_layers(spark, data_dir, build_reprojected_columns)


def geometry_drift(
    spark: SparkSession, data_dir: str, tolerance: float = DEFAULT_RADIUS
) -> DataFrame:
    """Report how far each place's geometry is from its latitude and longitude attributes, and the likely cause."""
    places = open_places(spark, data_dir)
    attribute_point = Point("longitude", "latitude")
    drift = f"if({in_degree_range(attribute_point)} AND {places.is_located}, {great_circle_distance(attribute_point, GEOM)}, NULL)"
    verdict_conditions = {
        "no_attributes": f"{in_degree_range(attribute_point)} IS NOT TRUE",
        "ok": f"drift <= {tolerance}",
        "swapped": "geom.x = latitude AND geom.y = longitude",
        "unlocated": "drift IS NULL",
    }
    return places.features.selectExpr("*", f"{drift} AS drift").selectExpr(
        "oid",
        f"{first_matching_label(verdict_conditions, 'drifted')} AS verdict",
        f"{round_distance('drift')} AS drift_m",
    )


def _read_survey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_records")


def _null_on_error(error: Sql, **columns: Sql) -> list[Sql]:
    return [
        f"if({error} IS NULL, {value}, NULL) AS {name}"
        for name, value in columns.items()
    ]


def _points(records: DataFrame, *extra_columns: Sql) -> DataFrame:
    coordinates = _null_on_error(
        "point.error", x="point.x", y="point.y", z="point.z", srid="point.srid"
    )
    return with_point(records).selectExpr(
        "seq", *extra_columns, *coordinates, "point.error"
    )


def _compute_walk_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``ground``, ``rise`` and ``slope`` between consecutive valid points of each walk."""
    point = Point.of("point")
    x, y = (
        f"if(point.srid = {WGS84}, {original}, {converted})"
        for original, converted in zip(point, to_degrees(point))
    )
    valid_points = (
        with_point(_read_survey_records(spark, data_dir))
        .where("point.error IS NULL")
        .selectExpr("upload_id", "seq", f"{x} AS x", f"{y} AS y", "point.z AS z")
    )
    return (
        with_preceding_aggregates(
            materialize(valid_points),
            ["upload_id"],
            ["seq"],
            latest={"previous": "struct(seq, x, y, z)"},
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "upload_id",
            "seq",
            "previous.seq AS previous_seq",
            f"{great_circle_distance(Point.of('previous'), XY)} AS ground",
            "z - previous.z AS rise",
            f"{slope_distance('ground', 'z', 'previous.z')} AS slope",
        )
    )


def _union_layers(
    spark: SparkSession, data_dir: str, columns_of: Callable[[Layer], list[Sql]]
) -> DataFrame:
    places, assets = (
        layer.features.selectExpr(
            f"{literal(name)} AS layer", "oid", *columns_of(layer)
        )
        for name, layer in (
            ("places", open_places(spark, data_dir)),
            ("assets", open_assets(spark, data_dir)),
        )
    )
    return places.union(assets)
