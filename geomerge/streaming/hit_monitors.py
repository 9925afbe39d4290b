"""Streaming aggregations of the hit log against a static layer of places.

Late records are always counted, so a watermark could never evict state. State is kept in the stored tables
instead, and each batch reads and rewrites only the affected partitions (by date, area or oid range).
For a large layer, a batch reads only the areas around its records.

Each ``start_*`` function takes a live stream. Each ``stream_*`` function backfills: it replays the hit
log of a data folder through the same job, into the store at ``output`` or a new one in the shared folder.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geomerge.functions.sql import Sql, to_aliased_columns
from geomerge.functions.times import utc_day, utc_hour
from geomerge.hits import (
    PLACE_RADIUS,
    match_to_places,
    aggregate_by_place,
    filter_valid_hits,
)
from geomerge.operators.nearest import FeatureIndex
from geomerge.plans.bloom import bloom_lookup
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.windows import with_preceding_aggregates
from geomerge.sinks.layers import AREA_SIZE, ensure_partitioned_by_area
from geomerge.sinks.partitions import (
    upsert_aggregates,
    overwrite_partitions,
    read_affected_partitions,
)
from geomerge.sinks.store import Change, TableStore, Version, Write
from geomerge.sources.layers import Layer, open_places
from geomerge.sources.replay import replay_table
from geomerge.streaming.runner import (
    AVAILABLE_NOW,
    StreamSource,
    Trigger,
    await_final_version,
    start,
)

HOURLY_HITS = "hourly_hits"
UNKNOWN_LOCATIONS = "unknown_locations"
ALERTS = "alerts"
COUNTERS = "counters"

THRESHOLDS = (100, 1_000, 10_000, 2**31)
"""Counter values that trigger an alert. The last one overflows a signed 32-bit integer."""

OIDS_PER_PARTITION = 1_000_000


def start_hourly_hits(
    records: StreamSource,
    places: Layer,
    store: TableStore,
    radius: float = PLACE_RADIUS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Maintain ``records`` and ``hits`` totals per place and UTC hour of ``logged_at``."""
    get_index = _indexes(places, radius)

    def process_batch(batch_df: DataFrame, base_version: Version) -> Change:
        hits_df = filter_valid_hits(
            batch_df.where("logged_at IS NOT NULL"),
            f"{utc_hour('logged_at')} AS hour_start",
        )
        totals_df = aggregate_by_place(
            hits_df, get_index(hits_df), ["hour_start"], records="1", hits="hit"
        )
        key_columns = ["oid", "hour_start"]
        partition_expr = utc_day("hour_start")
        return upsert_aggregates(
            base_version,
            HOURLY_HITS,
            totals_df,
            key_columns,
            partition_expr,
            records="sum(records)",
            hits="sum(hits)",
        )

    return start(records, store, HOURLY_HITS, process_batch, trigger)


def start_unknown_locations(
    records: StreamSource,
    places: Layer,
    store: TableStore,
    radius: float = PLACE_RADIUS,
    trigger: Trigger = AVAILABLE_NOW,
    area_side: float = AREA_SIZE,
) -> StreamingQuery | None:
    """Maintain a review table of the positions that match no place within ``radius``.

    :param area_side: side length, in degrees, of the grid cells that partition the table. Applies only to a new store.
    """
    get_index = _indexes(places, radius)
    aggregations = {
        "first_seq": "min(first_seq)",
        "last_seq": "max(last_seq)",
        "records": "sum(records)",
        "hit": "sum(hit)",
        "name": "max_by(name, last_seq)",
        "logged_at": "max(logged_at)",
    }

    def process_batch(batch_df: DataFrame, base_version: Version) -> Change:
        hits_df = filter_valid_hits(
            batch_df,
            "seq AS first_seq",
            "seq AS last_seq",
            "1 AS records",
            "name",
            "logged_at",
        )
        unmatched_df = get_index(hits_df).unmatched(
            hits_df.groupBy("x", "y").agg(*to_aliased_columns(**aggregations))
        )
        cell_size = base_version.notes.get("review_area_side", area_side)
        partition_expr = f"floor(x / {cell_size}) || ':' || floor(y / {cell_size})"
        change = upsert_aggregates(
            base_version,
            UNKNOWN_LOCATIONS,
            unmatched_df,
            ["x", "y"],
            partition_expr,
            **aggregations,
        )
        return change.noting(review_area_side=cell_size)

    return start(records, store, UNKNOWN_LOCATIONS, process_batch, trigger)


def read_unknown_locations(version: Version) -> DataFrame:
    """Return each unmatched position with its totals, the name from its last record and its latest log time."""
    return version.read(UNKNOWN_LOCATIONS).selectExpr(
        "first_seq",
        "y AS latitude",
        "x AS longitude",
        "records",
        "hit AS hits",
        "name",
        "logged_at AS last_logged_at",
    )


def start_counter_alerts(
    records: StreamSource,
    places: Layer,
    store: TableStore,
    radius: float = PLACE_RADIUS,
    thresholds: Sequence[int] = THRESHOLDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Write one alert when a place's counter first reaches a threshold. Records must arrive in ``seq`` order."""
    get_index = _indexes(places, radius)
    thresholds_expr = (
        f"array({', '.join(f'{threshold}L' for threshold in sorted(set(thresholds)))})"
    )
    # ``reached`` is the highest value that needs no further alert: the initial count, or the last alerted threshold.
    initial_state_df = places.features.selectExpr(
        "oid", "bigint(coalesce(hit, 0)) AS counter", "counter AS reached"
    )
    partition_expr = f"oid DIV {OIDS_PER_PARTITION}"

    def process_batch(batch_df: DataFrame, base_version: Version) -> Change:
        hits = materialize_with_stats(filter_valid_hits(batch_df, "seq"))
        # Both the sums and the alerts read the matched records, so materialize them to run the join only once.
        matched_df = materialize(match_to_places(hits, get_index(hits.df)))
        sums_df = matched_df.groupBy("oid").agg(
            *to_aliased_columns(
                added="sum(hit)", climb="sum(greatest(hit, 0))", records="count(*)"
            )
        )
        totals, stored_df = read_affected_partitions(
            base_version, COUNTERS, sums_df, partition_expr
        )
        # Initialize each oid partition from the layer the first time a batch affects it.
        affected_partitions = totals.figures["partitions"]
        new_partitions = (
            set(affected_partitions) - base_version.partitions(COUNTERS)
            if COUNTERS in base_version
            else affected_partitions
        )
        state_df = initial_state_df.where(
            f"{partition_expr} IN ({', '.join(new_partitions)})"
            if new_partitions
            else "false"
        )
        state_df = state_df if stored_df is None else state_df.union(stored_df)

        counters_df = materialize(state_df.join(totals.join_side, "oid", "left"))
        alerts_df = materialize(
            _first_threshold_crossings(matched_df, counters_df, thresholds_expr)
        )
        max_alerted = materialize_with_stats(
            alerts_df.groupBy("oid").agg(*to_aliased_columns(alerted="max(threshold)"))
        )
        updated_df = counters_df.join(max_alerted.join_side, "oid", "left").selectExpr(
            "oid",
            "counter + coalesce(added, 0) AS counter",
            "greatest(reached, alerted) AS reached",
        )
        return Change(
            {
                ALERTS: Write(alerts_df),
                COUNTERS: overwrite_partitions(
                    updated_df, partition_expr, affected_partitions
                ),
            }
        )

    return start(records, store, ALERTS, process_batch, trigger)


def stream_hourly_place_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hits per place and event-time hour, including late records."""
    return _backfill(spark, data_dir, output, start_hourly_hits).read(HOURLY_HITS)


def stream_unknown_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the reported positions that match no place, with their totals and latest name."""
    return read_unknown_locations(
        _backfill(spark, data_dir, output, start_unknown_locations)
    )


def stream_counter_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first record at which each place's counter reached each threshold."""
    return _backfill(spark, data_dir, output, start_counter_alerts).read(ALERTS)


def _indexes(places: Layer, radius: float) -> Callable[[DataFrame], FeatureIndex]:
    """Return a function that indexes the places near a batch. A small layer reuses one cached index for all batches."""
    places = ensure_partitioned_by_area(places)
    get_full_index = cache(lambda: FeatureIndex.of(places, radius))

    def get_index(hits_df: DataFrame) -> FeatureIndex:
        nearby_places = places.around(hits_df, radius, places.metric)
        return (
            get_full_index()
            if nearby_places is places
            else FeatureIndex.of(nearby_places, radius)
        )

    return get_index


def _first_threshold_crossings(
    applied: DataFrame, counters_df: DataFrame, thresholds_expr: Sql
) -> DataFrame:
    """Return the first record in the batch at which a counter reaches each threshold it had not reached before."""
    # Only the few places that could cross a threshold in this batch need their records sorted.
    can_cross = f"exists({thresholds_expr}, level -> level > reached AND level <= counter + climb)"
    candidate_places_df = counters_df.where(can_cross).select(
        "oid", "counter", "reached", "records"
    )
    candidate_records_df = bloom_lookup(
        applied, candidate_places_df, ["oid"], "records"
    )
    return (
        with_preceding_aggregates(
            materialize(candidate_records_df),
            ["oid"],
            ["seq"],
            totals={"earlier": "hit"},
        )
        .selectExpr(
            "*",
            "counter + coalesce(earlier, 0) + hit AS after",
            f"explode({thresholds_expr}) AS threshold",
        )
        .where("threshold > reached AND after >= threshold")
        .groupBy("oid", "threshold")
        .agg(*to_aliased_columns(seq="min(seq)", hit="min_by(after, seq)"))
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job: Callable[[DataFrame, Layer, TableStore], StreamingQuery],
) -> Version:
    store = TableStore.at(spark, output)
    records = replay_table(
        spark, data_dir, "hit_records", without=["upload_id", "received_at", "remark"]
    )
    return await_final_version(job(records, open_places(spark, data_dir), store), store)
