"""Preprocessing steps for loading the hit log, each exposed as a separate report."""

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.geometry import WGS84
from geomerge.functions.sql import to_aliased_columns
from geomerge.hits import HIT_FIELDS, filter_with_position
from geomerge.operators.chunks import DEFAULT_CHUNK_SIZE, with_chunk_number
from geomerge.operators.deltas import last_per_position, sum_deltas
from geomerge.operators.records import (
    convert_fields,
    select_layer_fields,
    validate_and_cast_records,
    with_point,
)
from geomerge.operators.rules import Operation, Rule
from geomerge.sinks.store import TableStore
from geomerge.sources.layers import open_places
from geomerge.sources.tables import read_table


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the hit log onto the attributes of the places layer, leaving the values as strings."""
    return select_layer_fields(
        _read_hit_records(spark, data_dir), open_places(spark, data_dir), keep=["seq"]
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the hit log to the attribute types of the places layer, listing the fields that fail to cast."""
    return convert_fields(
        _read_hit_records(spark, data_dir), open_places(spark, data_dir), keep=["seq"]
    )


def require_coordinates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return records without a valid position, with reasons. Write the rest to ``passed`` with numeric coordinates."""
    validated = with_point(_read_hit_records(spark, data_dir))
    passed = validated.where("point.error IS NULL").selectExpr(
        "* EXCEPT (latitude, longitude, point)",
        "point.y AS latitude",
        "point.x AS longitude",
    )
    rejected = validated.where("point.error IS NOT NULL").selectExpr(
        "seq", "upload_id", "latitude", "longitude", "point.error AS reason"
    )
    return (
        TableStore.at(spark, output)
        .replace(passed=passed, rejected=rejected)
        .read("rejected")
    )


def coalesce_deltas(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = Rule(Operation.UPSERT, "+hit;-score"),
) -> DataFrame:
    """Sum each upload's valid records per position if the rule allows it; otherwise return them unaggregated."""
    passthrough_columns = ["seq", "upload_id", "remark", "1L AS records"]
    valid = validate_and_cast_records(
        _read_hit_records(spark, data_dir), HIT_FIELDS, WGS84, passthrough_columns
    ).where("error IS NULL")
    return sum_deltas(
        valid.drop("z", "error"), rule.bind(HIT_FIELDS), ["upload_id"]
    ).selectExpr(
        "seq AS first_seq",
        "upload_id",
        "y AS latitude",
        "x AS longitude",
        "records",
        "bigint(fields.hit) AS hit",
        "fields.score",
        "fields.name",
        "remark",
    )


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each position, by arrival order."""
    detail_columns = ["feed_id", "logged_at", "name", "remark"]
    latest = last_per_position(
        filter_with_position(_read_hit_records(spark, data_dir), "seq", *detail_columns)
    )
    return latest.selectExpr("seq", "y AS latitude", "x AS longitude", *detail_columns)


def edit_batches(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Summarize the chunks in which each upload would be sent to a target."""
    chunked = with_chunk_number(
        _read_hit_records(spark, data_dir), ["seq"], size, within=["upload_id"]
    )
    return chunked.groupBy(
        "upload_id", *to_aliased_columns(chunk_no="int(chunk_no)")
    ).agg(
        *to_aliased_columns(
            records="count(*)", first_seq="min(seq)", last_seq="max(seq)"
        )
    )


def _read_hit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_records")
