"""Reports on how the hit log changes place counters and names."""

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.geometry import WGS84, XY, map_tile
from geomerge.functions.sql import to_aliased_columns
from geomerge.functions.times import utc_day
from geomerge.hits import (
    HIT_FIELDS,
    PLACE_RADIUS,
    match_to_places,
    aggregate_by_place,
    filter_valid_hits,
)
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.records import validate_and_cast_records
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.joins import lookup
from geomerge.plans.windows import (
    top_n_per_key,
    with_row_number,
    with_preceding_aggregates,
)
from geomerge.sinks.store import TableStore
from geomerge.sources.layers import Layer, open_places
from geomerge.sources.tables import read_table

TOP_PLACES = 10
MAX_ZOOM = 12
MAP_LATITUDE_LIMIT = 85.05

_CONTENT_COLUMNS = "feed_id, unix_micros(logged_at) AS logged_at, name, latitude, longitude, hit, score, remark"


def merge_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the audit log of the ``+hit;name`` update: the matched place's values before and after each record."""
    records_df, places, index = _load_inputs(spark, data_dir)
    valid_df = validate_and_cast_records(
        records_df, HIT_FIELDS, WGS84, keep=["seq"]
    ).where("error IS NULL")
    matched_df = match_to_places(
        valid_df.selectExpr(
            "seq", "x", "y", "fields.hit AS added", "fields.name AS assigned"
        ),
        index,
    )
    # Seed each place's history with its stored values, as an extra record that sorts first.
    initial_df = places.features.selectExpr(
        "oid", "0L AS seq", "hit AS added", "name AS assigned", "0 AS phase"
    )
    history_df = materialize(
        initial_df.unionByName(matched_df.selectExpr("*", "1 AS phase"))
    )
    changes_df = (
        with_preceding_aggregates(
            history_df,
            ["oid"],
            ["phase", "seq"],
            totals={"hit": "added"},
            latest={"name": "assigned"},
        )
        .where("phase = 1")
        .selectExpr(
            "seq",
            "oid",
            "hit AS hit_before",
            "coalesce(hit + added, hit, added) AS hit_after",
            "name AS name_before",
            "coalesce(assigned, name) AS name_after",
        )
    )
    return TableStore.at(spark, output).save("change_log", changes_df)


def find_duplicate_uploads(records: DataFrame) -> DataFrame:
    """Return the ``upload_id`` of every upload that exactly duplicates one with a lower id.

    A cheap order-independent checksum finds candidates without shuffling the records. The few uploads
    that share a checksum are then compared by SHA-256 digests of their records in order.
    """
    checksums_df = records.groupBy("upload_id").agg(
        *to_aliased_columns(
            checksum=f"struct(count(*), bit_xor(xxhash64(struct({_CONTENT_COLUMNS}))))"
        )
    )
    duplicate_checksums_df = checksums_df.groupBy("checksum").count().where("count > 1")
    candidates_df = lookup(
        checksums_df, duplicate_checksums_df, ["checksum"], "left_semi"
    )
    digests_df = lookup(records, candidates_df, ["upload_id"], "left_semi").selectExpr(
        "upload_id", "seq", f"sha2(to_json(struct({_CONTENT_COLUMNS})), 256) AS digest"
    )
    digest_chunk_sums = (
        f"sum(CAST(conv(substring(digest, {1 + 16 * i}, 16), 16, 10) AS DECIMAL(28)))"
        for i in range(4)
    )
    uploads_df = (
        with_row_number(materialize(digests_df), ["seq"], "rank", ["upload_id"])
        .selectExpr("upload_id", "sha2(rank || ':' || digest, 256) AS digest")
        .groupBy("upload_id")
        .agg(
            *to_aliased_columns(
                content=f"concat_ws(':', {', '.join(digest_chunk_sums)})"
            )
        )
    )
    originals_df = uploads_df.groupBy("content").agg(
        *to_aliased_columns(original="min(upload_id)")
    )
    return (
        lookup(uploads_df, originals_df, ["content"], "inner")
        .where("upload_id > original")
        .selectExpr("upload_id")
    )


def rollback_resent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excess hits from duplicate uploads and the corrected counter for each affected place."""
    records_df, places, index = _load_inputs(spark, data_dir)
    matched_df, duplicate_uploads = run_concurrently(
        spark,
        [
            lambda: match_to_places(filter_valid_hits(records_df, "upload_id"), index),
            lambda: materialize_with_stats(
                find_duplicate_uploads(records_df).selectExpr(
                    "*", "upload_id AS resend"
                )
            ),
        ],
    )
    return (
        lookup(matched_df, duplicate_uploads, ["upload_id"])
        .groupBy("oid", "resend")
        .agg(*to_aliased_columns(added="sum(hit)"))
        .groupBy("oid")
        .agg(
            *to_aliased_columns(
                resends="count(resend)",
                added="sum(added)",
                hit_excess="sum(if(resend IS NULL, 0, added))",
            )
        )
        .where("resends > 0")
        .join(places.features, "oid")
        .selectExpr(
            "oid",
            "resends",
            "coalesce(hit, 0) + added AS hit_loaded",
            "hit_excess",
            "hit_loaded - hit_excess AS hit_corrected",
        )
    )


def fill_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent name among each unnamed place's records, breaking ties by first occurrence."""
    records_df, places, index = _load_inputs(spark, data_dir)
    name_counts_df = (
        filter_valid_hits(
            records_df.where("trim(name) <> ''"), "seq", "trim(name) AS name"
        )
        .groupBy("x", "y", "name")
        .agg(*to_aliased_columns(votes="count(*)", first_seq="min(seq)"))
    )
    matched_df = index.matches(name_counts_df).selectExpr(
        "match.oid", "name", "votes", "first_seq"
    )
    unnamed_df = places.features.where("coalesce(trim(name), '') = ''").selectExpr(
        "oid"
    )
    return (
        lookup(matched_df, unnamed_df, ["oid"], "left_semi", costly=True)
        .groupBy("oid", "name")
        .agg(*to_aliased_columns(votes="sum(votes)", first_seq="min(first_seq)"))
        .groupBy("oid")
        .agg(
            *to_aliased_columns(
                name="min_by(name, struct(-votes, first_seq))",
                votes="max(votes)",
                all_votes="sum(votes)",
            )
        )
    )


def counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's counter history (SCD type 2), with one row per UTC day on which it received records."""
    records_df, places, index = _load_inputs(spark, data_dir)
    hits_df = filter_valid_hits(records_df, f"{utc_day('received_at')} AS valid_from")
    # There is one row per place and day here, so window partitions stay small even for hot keys.
    window = "OVER (PARTITION BY oid ORDER BY valid_from)"
    return (
        aggregate_by_place(hits_df, index, ["valid_from"], added="hit")
        .join(places.features, "oid")
        .selectExpr(
            "oid",
            "valid_from",
            f"lead(valid_from) {window} AS valid_to",
            "added",
            f"coalesce(hit, 0) + sum(added) {window} AS hit",
        )
    )


def top_places_daily(
    spark: SparkSession, data_dir: str, count: int = TOP_PLACES
) -> DataFrame:
    """Return the top ``count`` places by hits for each UTC date of ``logged_at``."""
    records_df, places, index = _load_inputs(spark, data_dir)
    hits_df = filter_valid_hits(
        records_df.where("logged_at IS NOT NULL"), f"{utc_day('logged_at')} AS log_date"
    )
    daily_df = aggregate_by_place(hits_df, index, ["log_date"], hits="hit")
    return (
        top_n_per_key(daily_df, ["log_date"], ["hits DESC", "oid"], count)
        .join(places.features, "oid")
        .selectExpr("log_date", "rank AS place_rank", "oid", "name", "hits")
    )


def hit_tile_pyramid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_zoom: int = MAX_ZOOM,
) -> DataFrame:
    """Write record and hit counts per web map tile, partitioned by zoom. Lower zooms are rolled up from ``max_zoom``."""
    tile = map_tile(XY, max_zoom)
    tiles_df = (
        filter_valid_hits(read_table(spark, data_dir, "hit_records"))
        .where(f"abs(y) <= {MAP_LATITUDE_LIMIT}D")
        .groupBy(*to_aliased_columns(tile_x=tile.x, tile_y=tile.y))
        .agg(*to_aliased_columns(records="count(*)", hits="sum(hit)"))
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *to_aliased_columns(
                **{
                    name: f"shiftright({name}, {max_zoom} - zoom)"
                    for name in ("tile_x", "tile_y")
                }
            ),
        )
        .agg(*to_aliased_columns(records="sum(records)", hits="sum(hits)"))
    )
    return TableStore.at(spark, output).save("tiles", tiles_df, partition_by="zoom")


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Layer, FeatureIndex]:
    places = open_places(spark, data_dir)
    return (
        read_table(spark, data_dir, "hit_records"),
        places,
        FeatureIndex.of(places, PLACE_RADIUS),
    )
