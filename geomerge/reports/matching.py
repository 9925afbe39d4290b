"""Spatial join and match quality reports for the records in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.geometry import (
    XY,
    Point,
    in_degree_range,
    round_distance,
    to_degrees,
)
from geomerge.functions.sql import first_matching_label, to_aliased_columns
from geomerge.hits import (
    PLACE_RADIUS,
    aggregate_by_position,
    build_place_index,
    filter_with_position,
    aggregate_by_place,
    with_position,
)
from geomerge.operators.nearest import (
    NEAREST_SORT_KEY,
    FeatureIndex,
    with_global_nearest,
)
from geomerge.operators.placement import DEFAULT_RADIUS
from geomerge.operators.radius_join import radius_join
from geomerge.operators.records import validate_and_cast_records
from geomerge.plans.checkpoints import materialize_with_stats
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.joins import lookup
from geomerge.plans.windows import top_n_per_key
from geomerge.sinks.store import TableStore
from geomerge.sources.layers import open_assets, open_places
from geomerge.sources.tables import read_table

CANDIDATE_RADII = (10, 50, 250, 1000, 2500)
AMBIGUITY_MARGIN = 10


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places inside each search circle. A circle with an invalid centre or radius yields no rows."""
    places = open_places(spark, data_dir)
    circles = (
        read_table(spark, data_dir, "area_searches")
        .where(in_degree_range(Point("longitude", "latitude")))
        .selectExpr(
            "search_id",
            "longitude AS x",
            "latitude AS y",
            f"coalesce(radius, {DEFAULT_RADIUS}) AS radius",
        )
    )
    matches = radius_join(circles, places.points("name"), "radius", places.metric)
    return matches.selectExpr(
        "search_id", "oid", "name", f"{round_distance('distance')} AS distance_m"
    )


def radius_join_geodesic(
    spark: SparkSession, data_dir: str, radius: float = PLACE_RADIUS
) -> DataFrame:
    """Join each hit log record to every place within ``radius`` metres."""
    places = open_places(spark, data_dir)
    pairs = radius_join(
        filter_with_position(_read_hit_log(spark, data_dir), "seq"),
        places.points(),
        radius,
        places.metric,
    )
    return pairs.selectExpr("seq", "oid", f"{round_distance('distance')} AS distance_m")


def radius_join_planar(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Join each reading to every asset within ``radius`` Web Mercator units."""
    assets = open_assets(spark, data_dir)
    readings = validate_and_cast_records(
        read_table(spark, data_dir, "survey_records"), {}, assets.srid, keep=["seq"]
    )
    pairs = radius_join(
        readings.where("error IS NULL").selectExpr("seq", "x", "y"),
        assets.points(),
        radius,
        assets.metric,
    )
    return pairs.selectExpr("seq", "oid", f"{round_distance('distance')} AS distance")


def nearest_join(
    spark: SparkSession, data_dir: str, radius: float = PLACE_RADIUS
) -> DataFrame:
    """Left join each hit log record to the attributes of its nearest place within ``radius``."""
    places = open_places(spark, data_dir)
    records = with_position(_read_hit_log(spark, data_dir), "seq")
    attributes = places.features.selectExpr(
        "oid", "name AS place_name", "hit AS place_hit", "score AS place_score"
    )
    index, materialized_attributes = run_concurrently(
        spark,
        [
            lambda: FeatureIndex.of(places, radius),
            lambda: materialize_with_stats(attributes),
        ],
    )
    matches = index.matches(records.groupBy("x", "y").count(), how="left").selectExpr(
        "x",
        "y",
        "count",
        "match.oid",
        f"{round_distance('match.distance')} AS distance_m",
    )
    # All unmatched positions share the null oid, which is split like any other hot key.
    enriched_positions = lookup(matches, materialized_attributes, ["oid"], costly=True)
    return lookup(records, enriched_positions, ["x", "y"], counts="count").selectExpr(
        "seq", *attributes.columns, "distance_m"
    )


def split_matched(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Write each hit log record, unchanged, to the ``matched``, ``unmatched`` or ``no_position`` partition."""
    records = _read_hit_log(spark, data_dir)
    records_with_match = build_place_index(spark, data_dir, radius).nearest(
        with_position(records, *records.columns)
    )
    match_status = first_matching_label(
        {"no_position": "x IS NULL", "unmatched": "match IS NULL"}, "matched"
    )
    labelled = records_with_match.selectExpr(
        *records.columns, f"{match_status} AS side"
    )
    stored = TableStore.at(spark, output).save("records", labelled, partition_by="side")
    return stored.selectExpr("seq", "upload_id", "side")


def ambiguous_matches(
    spark: SparkSession, data_dir: str, margin: float = AMBIGUITY_MARGIN
) -> DataFrame:
    """Find positions whose second-nearest place is at most ``margin`` metres farther away than the nearest."""
    places = open_places(spark, data_dir)
    index = FeatureIndex.of(places, PLACE_RADIUS)
    positions = aggregate_by_position(_read_hit_log(spark, data_dir))
    nearest_two = (
        top_n_per_key(
            index.candidates(positions, 2).selectExpr(
                "*", f"{NEAREST_SORT_KEY} AS match"
            ),
            ["first_seq"],
            ["match"],
            2,
        )
        .groupBy(*positions.columns)
        .agg(
            *to_aliased_columns(
                winner="min(match)", next_site="min(if(rank = 2, match, NULL))"
            )
        )
    )
    # The runner-up is either at the second-nearest point or another feature co-located with the nearest match.
    colocated_places = (
        top_n_per_key(places.points(), ["x", "y"], ["oid"], 2)
        .groupBy("x", "y")
        .agg(*to_aliased_columns(oid="min(oid)", twin_oid="max(oid)"))
        .where("twin_oid > oid")
        .drop("x", "y")
    )
    runner_up = (
        "least(if(twin_oid IS NULL, NULL, struct(winner.steps, twin_oid AS oid)),"
        " if(next_site IS NULL, NULL, struct(next_site.steps, next_site.oid)))"
    )
    ambiguous = (
        lookup(
            nearest_two.selectExpr("*", "winner.oid"),
            colocated_places,
            ["oid"],
            costly=True,
        )
        .where(f"{runner_up}.steps - winner.steps <= {margin * 1000}")
        .selectExpr(*positions.columns, "oid", f"{runner_up}.oid AS runner_up_oid")
    )
    return index.count_in_range(ambiguous, "candidates").drop("x", "y")


def match_rate_by_radius(
    spark: SparkSession, data_dir: str, radii: Sequence[int] = CANDIDATE_RADII
) -> DataFrame:
    """Count the records that would match zero, one or multiple places at each candidate radius."""
    positions = materialize_with_stats(
        aggregate_by_position(_read_hit_log(spark, data_dir)),
        records="coalesce(sum(records), 0)",
    )
    explode_radii_expr = (
        f"explode(array({', '.join(map(str, sorted(set(radii))))})) AS radius_m"
    )
    match_counts = (
        build_place_index(spark, data_dir, max(radii))
        .candidates(positions.df, 2)
        .selectExpr(
            "first_seq",
            "records",
            "site.weight",
            "distance",
            f"{NEAREST_SORT_KEY} AS match",
            explode_radii_expr,
        )
        .where("distance <= radius_m")
        .groupBy("first_seq", "radius_m", "records")
        .agg(*to_aliased_columns(places="sum(weight)", oid="min(match).oid"))
        .groupBy("radius_m")
        .agg(
            *to_aliased_columns(
                single="sum(if(places = 1, records, 0))",
                several="sum(if(places > 1, records, 0))",
                places_reached="count(DISTINCT oid)",
            )
        )
    )
    return (
        spark.sql(f"SELECT {explode_radii_expr}")
        .join(match_counts, "radius_m", "left")
        .fillna(0)
        .selectExpr(
            "radius_m",
            f"{positions.figures['records']} - single - several AS unmatched",
            "single",
            "several",
            "places_reached",
        )
    )


def nearest_beyond_radius(
    spark: SparkSession, data_dir: str, radius: float = PLACE_RADIUS
) -> DataFrame:
    """Find the nearest place at any distance for each position with no match within ``radius``."""
    places = open_places(spark, data_dir)
    unmatched = FeatureIndex.of(places, radius).unmatched(
        aggregate_by_position(_read_hit_log(spark, data_dir))
    )
    return with_global_nearest(unmatched, places.points(), places.metric).selectExpr(
        "first_seq",
        "records",
        "match.oid",
        f"{round_distance('match.distance')} AS distance_m",
    )


def cross_layer_rollup(
    spark: SparkSession, data_dir: str, radius: float = PLACE_RADIUS
) -> DataFrame:
    """Aggregate asset count, stock and volume by each asset's nearest place within ``radius``."""
    places = open_places(spark, data_dir)
    position = to_degrees(XY)
    assets = (
        open_assets(spark, data_dir)
        .points("stock", "volume")
        .selectExpr(f"{position.x} AS x", f"{position.y} AS y", "stock", "volume")
    )
    totals = aggregate_by_place(
        assets,
        FeatureIndex.of(places, radius),
        [],
        assets="1",
        stock="stock",
        volume="volume",
    )
    total_columns = (
        f"coalesce({name}, 0) AS {name}" for name in ("assets", "stock", "volume")
    )
    return (
        places.features.selectExpr("oid")
        .join(totals, "oid", "left")
        .selectExpr("oid", *total_columns)
    )


def _read_hit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_records")
