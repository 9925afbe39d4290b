"""Clustering reports for stored places and unmatched positions."""

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.metrics import GEODESIC
from geomerge.functions.sql import to_aliased_columns
from geomerge.hits import aggregate_by_position, build_place_index
from geomerge.operators.density import find_density_clusters
from geomerge.operators.linkage import with_linkage_groups
from geomerge.operators.placement import DEFAULT_RADIUS
from geomerge.plans.checkpoints import materialize
from geomerge.plans.joins import lookup
from geomerge.sources.layers import open_places
from geomerge.sources.tables import read_table

HOTSPOT_RADIUS = 500
HOTSPOT_MIN_RECORDS = 10


def duplicate_feature_groups(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Find duplicate or near-duplicate places left by repeated inserts, with each group's size and total hits."""
    places = open_places(spark, data_dir)
    members_df = materialize(
        with_linkage_groups(places.points("hit"), radius, places.metric).drop("x", "y")
    )
    groups_df = members_df.groupBy("group_oid").agg(
        *to_aliased_columns(group_size="count(*)", group_hit="coalesce(sum(hit), 0)")
    )
    return lookup(
        members_df, groups_df.where("group_size > 1"), ["group_oid"], "inner"
    ).selectExpr("oid", "group_oid", "group_size", "group_hit")


def unknown_hotspots(
    spark: SparkSession,
    data_dir: str,
    radius: float = HOTSPOT_RADIUS,
    min_records: int = HOTSPOT_MIN_RECORDS,
) -> DataFrame:
    """Find dense clusters of unmatched records as candidates for new places. Noise points belong to no cluster."""
    unmatched_df = build_place_index(spark, data_dir).unmatched(
        aggregate_by_position(read_table(spark, data_dir, "hit_records"))
    )
    positions_df = unmatched_df.selectExpr(
        "first_seq AS oid", "x", "y", "records AS weight"
    )
    return find_density_clusters(positions_df, radius, min_records, GEODESIC).toDF(
        "first_seq", "records", "is_core", "hotspot_id"
    )
