"""Transformations for the hit log, whose geolocated records are matched to the places layer and aggregated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.geometry import WGS84
from geomerge.functions.sql import Sql, to_aliased_columns
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.records import validate_and_cast_records
from geomerge.plans.checkpoints import Measured, materialize
from geomerge.sources.layers import FieldType, open_places

PLACE_RADIUS = 1000
"""Maximum distance in metres at which a logged position matches a place."""

HIT_FIELDS = {
    "name": FieldType.TEXT,
    "latitude": FieldType.DOUBLE,
    "longitude": FieldType.DOUBLE,
    "hit": FieldType.INTEGER,
    "score": FieldType.DOUBLE,
}


def with_position(records: DataFrame, *passthrough_cols: Sql) -> DataFrame:
    """Select ``passthrough_cols`` plus ``x`` and ``y``, which are null for records without a position."""
    return validate_and_cast_records(records, {}, WGS84, passthrough_cols).drop(
        "z", "fields", "error"
    )


def filter_with_position(records: DataFrame, *passthrough_cols: Sql) -> DataFrame:
    """Select ``passthrough_cols``, ``x`` and ``y`` for records with a position, without validating other fields."""
    return with_position(records, *passthrough_cols).where("x IS NOT NULL")


def aggregate_by_position(records: DataFrame) -> DataFrame:
    """Return one row per ``x`` and ``y``, with its lowest sequence number (``first_seq``) and row count (``records``)."""
    return (
        filter_with_position(records, "seq")
        .groupBy("x", "y")
        .agg(*to_aliased_columns(first_seq="min(seq)", records="count(*)"))
    )


def filter_valid_hits(records: DataFrame, *passthrough_cols: Sql) -> DataFrame:
    """Select ``passthrough_cols``, ``x``, ``y`` and ``hit`` for valid records. A null hit defaults to 0."""
    valid_df = validate_and_cast_records(
        records, HIT_FIELDS, WGS84, passthrough_cols
    ).where("error IS NULL")
    return valid_df.selectExpr(
        "* EXCEPT (z, fields, error)", "bigint(coalesce(fields.hit, 0)) AS hit"
    )


def build_place_index(
    spark: SparkSession, data_dir: str, radius: float = PLACE_RADIUS
) -> FeatureIndex:
    """Build a spatial index over the places in ``data_dir``."""
    return FeatureIndex.of(open_places(spark, data_dir), radius)


def match_to_places(
    records: DataFrame | Measured, place_index: FeatureIndex
) -> DataFrame:
    """Replace each record's position with the ``oid`` of the nearest place in range, dropping unmatched records."""
    materialized_df = (
        records.df if isinstance(records, Measured) else materialize(records)
    )
    return _replace_position_with_oid(
        place_index.nearest(materialized_df).where("match IS NOT NULL")
    )


def aggregate_by_place(
    records: DataFrame,
    place_index: FeatureIndex,
    group_cols: Sequence[str],
    /,
    **measures: Sql,
) -> DataFrame:
    """Sum ``measures`` by the nearest place's ``oid`` and ``group_cols``, pre-aggregating by position before matching."""
    position_totals_df = records.groupBy("x", "y", *group_cols).agg(
        *to_aliased_columns(**{name: f"sum({expr})" for name, expr in measures.items()})
    )
    return (
        _replace_position_with_oid(place_index.matches(position_totals_df))
        .groupBy("oid", *group_cols)
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in measures}))
    )


def _replace_position_with_oid(matched_df: DataFrame) -> DataFrame:
    return matched_df.selectExpr("match.oid", "* EXCEPT (x, y, match)")
