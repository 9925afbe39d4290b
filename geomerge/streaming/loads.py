"""Streaming jobs that load data into a stored layer. The layer is the only state, since matches can span any key.

Each ``start_*`` function takes a live stream. Each ``stream_*`` function backfills: it replays a table
of a data folder through the same job, into the store at ``output`` or a new one in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geomerge.functions.sql import to_aliased_columns
from geomerge.hits import PLACE_RADIUS
from geomerge.jobs.loads import STATUSES, get_features_with_lineage, load_records
from geomerge.jobs.queue import QueueLoad
from geomerge.jobs.record_jobs import PLACE_ATTRIBUTES
from geomerge.operators.merge import INSERTED_BY
from geomerge.operators.placement import Matching
from geomerge.operators.routing import Reading
from geomerge.operators.rules import FeedRules, Operation, Rule
from geomerge.operators.seen import KEYS_PER_BUCKET, SeenKeyStore
from geomerge.sinks.layers import LAYER, read_layer, store_with_layer
from geomerge.sinks.store import Change, TableStore, Version, Write
from geomerge.sources.folders import PayloadFolder
from geomerge.sources.layers import open_assets, open_places
from geomerge.sources.replay import replay_table
from geomerge.sources.tables import read_table
from geomerge.streaming.runner import (
    AVAILABLE_NOW,
    StreamSource,
    Trigger,
    await_final_version,
    poll,
    start,
)

APPLIED = "applied"
"""Table with the number of ``records`` that each batch applied to each ``oid``."""
PASSED = "passed"
"""Table of the payloads that passed deduplication."""
DIGESTS = "digests"
"""Table of the payload digests seen for each feed, partitioned by digest bucket."""


def start_payload_load(
    source: StreamSource | PayloadFolder,
    feeds: DataFrame,
    store: TableStore,
    rule: Rule | FeedRules = FeedRules(),
    matching: Matching = Matching(),
    reading: Reading = Reading(),
    trigger: Trigger = AVAILABLE_NOW,
    name: str = "payloads",
    keep_log: bool = False,
) -> StreamingQuery | None:
    """Load incoming payloads, from a stream of rows or a watched folder, into the store's layer.

    A ``payload_id`` that already has a status in the store is skipped. A folder is compared with the store's table of
    files on every trigger, since Spark's file source would miss files that are old or that reuse a name.
    Streams that share a store must have distinct names.
    """

    def build_load(payloads: DataFrame | PayloadFolder) -> QueueLoad:
        return QueueLoad(payloads, feeds, rule, matching, reading, keep_log)

    if isinstance(source, PayloadFolder):
        return poll(store, name, lambda: build_load(source).run(store), trigger)
    return start(
        source,
        store,
        name,
        lambda batch_df, base_version: build_load(batch_df).change_of(base_version),
        trigger,
        ignores_repeats=True,
    )


def start_record_load(
    records: StreamSource,
    store: TableStore,
    rule: Rule,
    matching: Matching = Matching(),
    trigger: Trigger = AVAILABLE_NOW,
    name: str = "records",
) -> StreamingQuery | None:
    """Load a stream of text records into the store's layer, quarantining invalid and unmatched records."""

    def process_batch(batch_df: DataFrame, base_version: Version) -> Change:
        load = load_records(read_layer(base_version), batch_df, rule, matching)
        if load.merged.edits.updates is None:
            return load.as_patch()
        return load.as_patch().adding(
            **{APPLIED: Write(load.merged.edits.updates_per_feature)}
        )

    return start(records, store, name, process_batch, trigger)


def start_resend_filter(
    payloads: StreamSource,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> StreamingQuery | None:
    """Deduplicate payloads per feed by the SHA-256 digest of their body, keeping the first occurrence.

    A Bloom filter identifies nearly all new payloads without a lookup. For each remaining payload, a batch reads one
    bucket of at most about ``keys_per_bucket`` digests. Stored bodies are never read.
    """
    seen_keys = SeenKeyStore(DIGESTS, ["feed_id", "digest"], keys_per_bucket)

    def process_batch(batch_df: DataFrame, base_version: Version) -> Change:
        non_key_columns = ", ".join(
            column for column in batch_df.columns if column not in seen_keys.columns
        )
        deduplicated_df = (
            batch_df.selectExpr("*", "unhex(sha2(body, 256)) AS digest")
            .groupBy(*seen_keys.columns)
            .agg(
                *to_aliased_columns(
                    first=f"min_by(struct({non_key_columns}), payload_id)"
                )
            )
        )
        new_df, seen_keys_change = seen_keys.admit(base_version, deduplicated_df)
        return seen_keys_change.adding(
            **{PASSED: Write(new_df.selectExpr("first.*", *seen_keys.columns))}
        )

    return start(payloads, store, PASSED, process_batch, trigger, ignores_repeats=True)


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append valid payloads to the places layer as they arrive, and return the insert totals per payload."""
    return read_inserts_per_payload(
        _backfill_places(spark, data_dir, output, Rule(Operation.ADD), Matching())
    )


def read_inserts_per_payload(version: Version) -> DataFrame:
    """Return each processed payload with its ``status`` and the ``features`` and ``hits`` it inserted into the layer."""
    inserts_df = (
        version.read(LAYER)
        .groupBy(*to_aliased_columns(payload_id=f"{INSERTED_BY}.id"))
        .agg(*to_aliased_columns(features="count(*)", hits="sum(hit)"))
    )
    statuses_df = version.read(STATUSES).selectExpr("payload_id", "feed_id", "status")
    return statuses_df.join(inserts_df, "payload_id", "left").fillna(
        0, ["features", "hits"]
    )


def stream_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert payloads into the places layer, updating counters and names. Later payloads can update inserted places."""
    version = _backfill_places(
        spark,
        data_dir,
        output,
        Rule(Operation.UPSERT, "+hit;name"),
        Matching(PLACE_RADIUS),
    )
    return get_features_with_lineage(version, *PLACE_ATTRIBUTES)


def stream_update_stock(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each incoming reading to its nearest asset, subtracting ``stock`` and overwriting ``volume``."""
    store = store_with_layer(output, open_assets(spark, data_dir))
    readings = replay_table(spark, data_dir, "survey_records")
    version = await_final_version(
        start_record_load(readings, store, Rule(Operation.EDIT, "-stock;volume")), store
    )
    update_counts_df = (
        version.read(APPLIED)
        .groupBy("oid")
        .agg(*to_aliased_columns(updates="sum(records)"))
    )
    return (
        version.read(LAYER)
        .join(update_counts_df, "oid", "left")
        .selectExpr("oid", "stock", "volume", "coalesce(updates, 0) AS updates")
    )


def stream_drop_resent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the payloads that reach the loader after duplicate deliveries are dropped."""
    store = TableStore.at(spark, output)
    version = await_final_version(
        start_resend_filter(replay_table(spark, data_dir, "payloads"), store), store
    )
    return version.read(PASSED).selectExpr(
        "payload_id", "feed_id", "file_name", "bigint(length(body)) AS body_bytes"
    )


def _backfill_places(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    rule: Rule,
    matching: Matching,
) -> Version:
    store = store_with_layer(output, open_places(spark, data_dir))
    payloads = replay_table(spark, data_dir, "payloads")
    return await_final_version(
        start_payload_load(
            payloads, read_table(spark, data_dir, "feeds"), store, rule, matching
        ),
        store,
    )
