"""Jobs that load a data folder's payload queue into its places layer, and its survey queue into its assets layer.

Each job publishes to the store at ``output`` (by default a new store in the shared folder) and returns a
view of the published data.
"""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomerge.files import Folder
from geomerge.functions.charsets import DEFAULT_CHARSETS
from geomerge.functions.geometry import WGS84
from geomerge.functions.sql import literal, literal_array, to_aliased_columns
from geomerge.hits import HIT_FIELDS
from geomerge.jobs.loads import STATUSES, get_features_with_lineage, load_payloads
from geomerge.jobs.queue import QueueLoad
from geomerge.jobs.record_jobs import PLACE_ATTRIBUTES
from geomerge.jobs.remote import PAYLOAD_EDITS_TABLE, load_to_target
from geomerge.operators.chunks import DEFAULT_CHUNK_SIZE
from geomerge.operators.differences import layer_differences
from geomerge.operators.failures import UNMATCHED
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.placement import DEFAULT_RADIUS
from geomerge.operators.records import COORDINATE_FIELDS, POINT_ERRORS
from geomerge.operators.routing import Reading, validate_payloads
from geomerge.operators.rules import FeedRules, Operation, Rule
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.joins import lookup
from geomerge.plans.windows import with_preceding_aggregates
from geomerge.sinks.delivery import FolderTarget, LayerTarget
from geomerge.sinks.layers import LAYER, store_with_layer
from geomerge.sinks.store import TableStore, Version
from geomerge.sources.folders import PayloadFolder
from geomerge.sources.layers import Layer, open_assets, open_places
from geomerge.sources.load_log import FAILED, LOAD_LOG, SUCCESS
from geomerge.sources.payloads import PayloadFormat, deduplicate_stored_payloads
from geomerge.sources.tables import read_table

UPDATE_HITS_RULE = Rule(Operation.EDIT, "+hit")
UPSERT_HITS_RULE = Rule(Operation.UPSERT, "+hit")
SURVEY_CHARSETS = (
    *DEFAULT_CHARSETS,
    "Shift_JIS",
    "GBK",
    "EUC-KR",
    "UTF-32BE",
    "UTF-32LE",
    "windows-1252",
)
FIRST_RUN_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def run_configured_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the payload queue using each feed's configured format, operation and update list."""
    return load_places(*_read_inputs(spark, data_dir), FeedRules(), output)


def run_survey_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the survey queue into the assets layer using each feed's spatial reference, radius and charset."""
    payloads, feeds = (
        read_table(spark, data_dir, name)
        for name in ("survey_payloads", "survey_feeds")
    )
    read_options = Reading(PayloadFormat(charsets=SURVEY_CHARSETS), COORDINATE_FIELDS)
    load = load_payloads(
        open_assets(spark, data_dir), payloads, feeds, reading=read_options
    )
    return get_features_with_lineage(
        load.publish(TableStore.at(spark, output)), "geom.z", "name", "stock", "volume"
    )


def log_feed_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the queue with a persistent load log, and return the log with each feed's running record total.

    The load log reports accept the store's path in place of a data folder.
    """
    places, payloads, feeds = _read_inputs(spark, data_dir)
    load_log_df = (
        QueueLoad(payloads, feeds, keep_log=True)
        .run(store_with_layer(output, places))
        .read(LOAD_LOG)
    )
    return with_preceding_aggregates(
        load_log_df, ["feed_id"], ["load_id"], totals={"earlier": "records"}
    ).selectExpr(
        *(
            "load_id",
            "feed_id",
            "file_name",
            "operation",
            "payload_bytes",
            "status",
            "records",
            "duration_ms",
        ),
        "coalesce(earlier, 0) + coalesce(records, 0) AS total_records",
    )


def deliver_payload_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: LayerTarget | None = None,
    call_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Upsert the queue's hit counts into an external target, failing the payloads that contributed to a rejected edit.

    The default target is the ``target`` folder inside the output.
    """
    store = TableStore.at(spark, output)
    target = target or FolderTarget(Folder(spark, f"{store.path}/target").create())
    version = load_to_target(
        *_read_inputs(spark, data_dir),
        target,
        store,
        UPSERT_HITS_RULE,
        call_size=call_size,
    )
    target_hits_df = target.read(spark, StructType.fromDDL("oid bigint, hit bigint"))
    accepted_edits_df = lookup(
        version.read(PAYLOAD_EDITS_TABLE).where("accepted"), target_hits_df, ["oid"]
    )
    hit_totals_df = accepted_edits_df.groupBy("payload_id").agg(
        *to_aliased_columns(target_hit="sum(hit)")
    )
    statuses_df = version.read(STATUSES).selectExpr(
        "payload_id", "status", "reason", "accepted", "refused", "inserted"
    )
    return statuses_df.join(hit_totals_df, "payload_id", "left").fillna(
        0, ["target_hit"]
    )


def preview_configured_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the queue and return the places it would insert or update, with the changed fields. Publishes nothing."""
    places, payloads, feeds = _read_inputs(spark, data_dir)
    return layer_differences(
        places, load_payloads(places, payloads, feeds).merged.layer
    ).selectExpr(
        "oid",
        "change",
        "changed_fields",
        "after.name",
        "bigint(before.hit) AS hit_before",
        "after.hit AS hit_after",
    )


def payload_upsert_overwrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert into the places layer: overwrite matched places with all supplied values and insert the other records."""
    return load_places(
        *_read_inputs(spark, data_dir),
        Rule(Operation.UPSERT),
        output,
        "latitude",
        "longitude",
    )


def insert_folder(
    places: Layer, folder: PayloadFolder, feeds: DataFrame, output: str | None = None
) -> DataFrame:
    """Insert every record from the folder's valid files as a new place."""
    return load_places(
        places, folder.read(feeds.sparkSession), feeds, Rule(Operation.ADD), output
    )


def count_folder_hits(
    places: Layer, folder: PayloadFolder, feeds: DataFrame, output: str | None = None
) -> DataFrame:
    """Increment each place's hit counter from a folder of logs, inserting places that do not exist yet."""
    return load_places(
        places, folder.read(feeds.sparkSession), feeds, UPSERT_HITS_RULE, output
    )


def load_places(
    places: Layer,
    payloads: DataFrame,
    feeds: DataFrame,
    rule: Rule | FeedRules,
    output: str | None,
    *columns: str,
) -> DataFrame:
    """Load and publish the payloads, and return the resulting places with the record that created each new one."""
    version = load_payloads(places, payloads, feeds, rule).publish(
        TableStore.at(payloads.sparkSession, output)
    )
    return get_features_with_lineage(version, *PLACE_ATTRIBUTES, *columns)


def payload_update_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Increment hits and update names of existing places only. An unmatched location fails its entire payload."""
    load = load_payloads(
        *_read_inputs(spark, data_dir), Rule(Operation.EDIT, "+hit;name")
    )
    update_counts_df = load.merged.edits.updates.groupBy("oid").agg(
        *to_aliased_columns(updates="count(*)")
    )
    return (
        load.publish(TableStore.at(spark, output))
        .read(LAYER)
        .join(update_counts_df, "oid", "left")
        .selectExpr("oid", *PLACE_ATTRIBUTES, "coalesce(updates, 0) AS updates")
    )


def route_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every payload without loading it, and write its original bytes to the SUCCESS or FAILED partition."""
    places, payloads, feeds = _read_inputs(spark, data_dir)
    validated, feature_index = run_concurrently(
        spark,
        [
            lambda: validate_payloads(payloads, feeds, places.fields, places.srid),
            lambda: FeatureIndex.of(places, DEFAULT_RADIUS),
        ],
    )
    edits_df = validated.sound_records("rule").where(
        f"rule.operation = {literal(Operation.EDIT)}"
    )
    unmatched_df = (
        feature_index.nearest(edits_df)
        .where("match IS NULL")
        .groupBy("unit")
        .agg(*to_aliased_columns(reason=literal(UNMATCHED), first_bad_seq="min(seq)"))
    )
    statuses_df = validated.statuses(unmatched_df)
    routed_df = lookup(
        deduplicate_stored_payloads(payloads).drop("feed_id"),
        statuses_df,
        ["payload_id"],
        "inner",
    )
    return (
        TableStore.at(spark, output)
        .save("payloads", routed_df, partition_by="status")
        .selectExpr(*statuses_df.columns)
    )


def salvage_failed_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split payloads that fail only on invalid values into loadable typed records and quarantined records."""
    raw_text_expr = f"struct({', '.join(HIT_FIELDS)}) AS text"
    payloads, feeds = (
        read_table(spark, data_dir, name) for name in ("payloads", "feeds")
    )
    records_df = validate_payloads(
        payloads, feeds, HIT_FIELDS, WGS84, keep=[raw_text_expr]
    ).rows.where("reason = 'value'")
    error_expr = f"if(array_contains({literal_array(POINT_ERRORS)}, error), 'position', error) AS error"
    raw_records_df = records_df.selectExpr(
        "payload_id", "record_no", "text.*", error_expr
    )
    TableStore.at(spark, output).replace(
        salvaged=records_df.where("error IS NULL").selectExpr(
            "payload_id", "record_no", "feed_id", "x", "y", "fields.*"
        ),
        quarantine=raw_records_df.where("error IS NOT NULL"),
    )
    return raw_records_df


def incremental_load_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load hit counts from the payloads before the cutoff, then twice from the full queue; return per-run metrics."""
    places, payloads, feeds = _read_inputs(spark, data_dir)
    store = store_with_layer(output, places)
    version = store.latest()
    early_payloads_df = payloads.where(
        f"sent_at < timestamp '{FIRST_RUN_CUTOFF.isoformat()}'"
    )
    run_metrics_dfs = []
    for run_no, offered in enumerate([early_payloads_df, payloads, payloads], start=1):
        before = version
        version = QueueLoad(offered, feeds, UPDATE_HITS_RULE).run(store)
        run_metrics_dfs.append(_collect_run_metrics(run_no, offered, before, version))
    return (
        reduce(DataFrame.union, run_metrics_dfs)
        .groupBy("run_no")
        .agg(
            *to_aliased_columns(
                offered="count(outcome)",
                skipped="count_if(outcome = 'SKIPPED')",
                succeeded=f"count_if(outcome = '{SUCCESS}')",
                failed=f"count_if(outcome = '{FAILED}')",
                total_hit="coalesce(sum(hit), 0)",
            )
        )
    )


def concurrent_feed_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Increment hit counts in one stored layer from three independent, concurrent loads.

    Feeds are assigned to the loads by their configured operation. Regardless of commit order, each
    place ends with its stored count plus the hits from every successful payload.
    """
    places, payloads, feeds = _read_inputs(spark, data_dir)
    store = store_with_layer(output, places)
    add_feeds_df, edit_feeds_df = (
        feeds.where(f"operation = {literal(operation)}")
        for operation in (Operation.ADD, Operation.EDIT)
    )
    queues = [
        payloads.join(add_feeds_df, "feed_id", "left_semi"),
        payloads.join(edit_feeds_df, "feed_id", "left_semi"),
        payloads.join(add_feeds_df.union(edit_feeds_df), "feed_id", "left_anti"),
    ]
    run_concurrently(
        spark,
        [
            partial(QueueLoad(queue, feeds, UPDATE_HITS_RULE).run, store)
            for queue in queues
        ],
    )
    initial_hits_df = places.features.selectExpr("oid", "bigint(hit) AS hit_before")
    return (
        store.latest()
        .read(LAYER)
        .join(initial_hits_df, "oid")
        .selectExpr("oid", "name", "hit_before", "bigint(hit) AS hit")
    )


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Layer, DataFrame, DataFrame]:
    return (
        open_places(spark, data_dir),
        read_table(spark, data_dir, "payloads"),
        read_table(spark, data_dir, "feeds"),
    )


def _collect_run_metrics(
    run_no: int, offered: DataFrame, before: Version, after: Version
) -> DataFrame:
    """Return one row with the outcome of each input payload, plus one with the layer's total hits after the run."""
    statuses_df = after.read(STATUSES).join(offered, "payload_id", "left_semi")
    previous_statuses_df = (
        before.read(STATUSES) if STATUSES in before else statuses_df.where("false")
    )
    return (
        statuses_df.join(
            previous_statuses_df.selectExpr("payload_id", "'SKIPPED' AS skipped"),
            "payload_id",
            "left",
        )
        .selectExpr(
            f"{run_no} AS run_no", "coalesce(skipped, status) AS outcome", "0L AS hit"
        )
        .union(after.read(LAYER).selectExpr(f"{run_no}", "NULL", "sum(hit)"))
    )
