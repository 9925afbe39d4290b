"""Load a layer from payloads, from atomic uploads of records, or from individual records."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from geomerge.functions.metrics import ROW_RADIUS_COLUMN
from geomerge.functions.sql import double, literal, to_aliased_columns, quoted
from geomerge.operators.merge import INSERTED_BY, MergeResult, merge
from geomerge.operators.placement import Matching
from geomerge.operators.radius_classes import get_radius_classes
from geomerge.operators.records import validate_and_cast_records
from geomerge.operators.routing import STATUS_EXPR, Reading, validate_payloads
from geomerge.operators.rules import FeedRules, Rule
from geomerge.plans.bloom import bloom_lookup
from geomerge.plans.checkpoints import materialize, materialize_with_stats, watch
from geomerge.plans.joins import lookup
from geomerge.plans.partitions import get_shuffle_partitions
from geomerge.sinks.layers import LAYER, StoredLayer, overwrite_layer
from geomerge.sinks.store import Change, TableStore, Version, Write
from geomerge.sources.exports import Export, read_exports
from geomerge.sources.layers import Layer
from geomerge.sources.load_log import LOAD_LOG
from geomerge.sources.payloads import deduplicate_payloads

log = logging.getLogger(__name__)

# Status tables hold SUCCESS or FAILED for every payload or upload. Rejected tables hold the failed input,
# unchanged, with an added ``reason``.
STATUSES, REJECTED = "statuses", "rejected"
UPLOAD_STATUSES = "upload_statuses"
REJECTED_RECORDS = "rejected_records"
FILES_TABLE = "files"
"""Table of the files loaded from folders, each with its ``payload_id``."""
FILE_HOURS_TABLE = "file_hours"
"""Table with a fingerprint of each folder's loaded files per hour of modification time."""

LAST_PAYLOAD_ID_KEY = "last_payload_id"
"""Version metadata key for the high-water mark: an upper bound on the ids of processed payloads."""

_LOAD_METADATA_TABLES = (
    STATUSES,
    REJECTED,
    UPLOAD_STATUSES,
    REJECTED_RECORDS,
    FILES_TABLE,
    FILE_HOURS_TABLE,
    LOAD_LOG,
)


@dataclass(frozen=True, eq=False)
class Load:
    """A load that has been computed but not yet published."""

    merged: MergeResult
    statuses: DataFrame | None
    rejected: DataFrame
    started: float

    status_table: ClassVar[str] = UPLOAD_STATUSES
    rejected_table: ClassVar[str] = REJECTED_RECORDS

    def publish(self, store: TableStore) -> Version:
        """Publish the merged layer together with the statuses and the rejected input.

        If the layer was read from this store, the load is applied incrementally. Otherwise it overwrites the stored
        layer and drops the metadata of all earlier loads, since their edits are lost. In both cases a stored SUCCESS
        means that the edits are in the stored layer.

        :raises Conflict: if the layer was read from a version of this store that is no longer the latest.
        """
        base_layer = self.merged.before
        if (
            isinstance(base_layer, StoredLayer)
            and base_layer.version.store.path == store.path
        ):
            return store.publish(base_layer.version, self.as_patch())
        return store.update(
            lambda _: self._with_outcome(
                replace(overwrite_layer(self.merged.layer), drops=_LOAD_METADATA_TABLES)
            )
        )

    def as_patch(self) -> Change:
        """Return the incremental change to this load's base version, rewriting only the affected areas."""
        return self._with_outcome(self.merged.before.patched(self.merged))

    def onto(self, version: Version) -> Self:
        """Rebase this load onto a version whose layer has the same oids and points but different attribute values."""
        base_layer, nearby_layer = (
            StoredLayer.as_of(version, layer.areas)
            for layer in (self.merged.before, self.merged.near)
        )
        return replace(
            self, merged=MergeResult(base_layer, nearby_layer, self.merged.edits)
        )

    @property
    def _elapsed_ms(self) -> int:
        return int((time.monotonic() - self.started) * 1000)

    def _with_outcome(self, change: Change) -> Change:
        if self.statuses is None:
            rejected_df, observation = watch(self.rejected, rejected="count(*)")
            writes = {self.rejected_table: Write(rejected_df)}
        else:
            statuses_df, observation = watch(
                self.statuses,
                succeeded="count_if(reason IS NULL)",
                failed="count(reason)",
                records="coalesce(sum(if(reason IS NULL, records, 0)), 0)",
            )
            writes = {
                self.rejected_table: Write(self.rejected),
                self.status_table: Write(statuses_df),
            }

        def collect_metrics() -> dict[str, int]:
            metrics = {**observation.get, "duration_ms": self._elapsed_ms}
            log.info("load written: %s", metrics)
            return metrics

        return replace(change.adding(**writes), summary=collect_metrics)


@dataclass(frozen=True, eq=False)
class PayloadLoad(Load):
    """A load of payloads.

    :param files: returns the ``payload_id``, ``file_name``, ``operation`` and ``payload_bytes`` of each payload.
    """

    files: Callable[[], DataFrame]
    last_payload_id: int

    status_table: ClassVar[str] = STATUSES
    rejected_table: ClassVar[str] = REJECTED

    def log_rows(self) -> DataFrame:
        """Return one load log row per payload, allocating the elapsed time in proportion to the records applied."""
        applied_counts_df = self.merged.edits.applied.groupBy(
            *to_aliased_columns(payload_id="unit")
        ).agg(*to_aliased_columns(applied="count(*)"))
        outcomes_df = self.statuses.join(
            applied_counts_df, "payload_id", "left"
        ).fillna(0, ["applied"])
        loads = materialize_with_stats(
            outcomes_df.join(self.files(), "payload_id"),
            total="greatest(sum(applied), 1)",
        )
        elapsed_ms = self._elapsed_ms
        total_applied = loads.figures["total"]
        # Round running totals rather than individual durations so that sub-millisecond shares are not lost.
        num_buckets = max(1, min(elapsed_ms // 2, get_shuffle_partitions(loads.df)))
        running_total_expr = f"sum(applied) OVER (PARTITION BY pmod(xxhash64(payload_id), {num_buckets}) ORDER BY payload_id) AS so_far"
        return loads.df.selectExpr("*", running_total_expr).selectExpr(
            "payload_id AS load_id",
            "feed_id",
            "file_name",
            f"timestamp_millis({time.time_ns() // 10**6 - elapsed_ms}L) AS started_at",
            "operation",
            "payload_bytes",
            "if(reason IS NULL, applied, NULL) AS records",
            f"floor(so_far / {total_applied} * {elapsed_ms}) - floor((so_far - applied) / {total_applied} * {elapsed_ms}) AS duration_ms",
            "status",
        )

    def _with_outcome(self, change: Change) -> Change:
        return (
            super()
            ._with_outcome(change)
            .noting(**{LAST_PAYLOAD_ID_KEY: self.last_payload_id})
        )


def load_payloads(
    layer: Layer,
    payloads: DataFrame,
    feeds: DataFrame,
    rule: Rule | FeedRules = FeedRules(),
    matching: Matching = Matching(),
    reading: Reading = Reading(),
) -> PayloadLoad:
    """Load a queue of payloads in ``payload_id`` order, applying each payload atomically.

    By default every payload uses its feed's operation, update list and radius; a ``Rule`` overrides them.
    """
    start_time = time.monotonic()
    rule.bind(layer.fields)
    use_feed_rules = isinstance(rule, FeedRules)
    validated = validate_payloads(
        payloads, feeds, layer.fields, layer.srid, reading, check_rules=use_feed_rules
    )
    records = validated.sound_records(*["rule"] * use_feed_rules)
    if use_feed_rules and "radius" in feeds.columns:
        records = validated.sound_records(
            "rule",
            f"coalesce(radius, {double(matching.radius)}) AS {ROW_RADIUS_COLUMN}",
        )
        max_radius, *smaller_radii = get_radius_classes(records)
        matching = replace(matching, radius=max_radius, narrower=tuple(smaller_radii))
    merge_result = merge(layer, records, rule, matching)

    failed_units = merge_result.edits.failures.units
    previous_last_id = (
        layer.version.notes.get(LAST_PAYLOAD_ID_KEY, 0)
        if isinstance(layer, StoredLayer)
        else 0
    )
    statuses = materialize_with_stats(
        validated.statuses(failed_units and failed_units.join_side),
        last=f"greatest(max(payload_id), {previous_last_id}L)",
    )
    failed_statuses = statuses.part(
        "payload_id", "reason", "first_bad_record", where="reason IS NOT NULL"
    )
    rejected_df = deduplicate_payloads(
        lookup(payloads, failed_statuses, ["payload_id"], "inner")
    )
    get_file_metadata = partial(_select_load_log_columns, payloads, feeds, rule)
    return PayloadLoad(
        merge_result,
        statuses.df,
        rejected_df,
        start_time,
        get_file_metadata,
        statuses.figures["last"],
    )


def load_uploads(
    layer: Layer,
    records: DataFrame,
    rule: Rule,
    matching: Matching = Matching(),
    *,
    reused: bool = False,
) -> Load:
    """Load text records in ``seq`` order, applying the records of each ``upload_id`` atomically.

    :param reused: materialize the typed records because many steps will read them. ``records`` is then scanned once
        for parsing, and once to copy the failed uploads unchanged.
    """
    start_time = time.monotonic()
    rule.bind(layer.fields)
    typed_df = validate_and_cast_records(
        records, layer.fields, layer.srid, keep=["seq", "upload_id AS unit"]
    )
    typed_df = materialize(typed_df) if reused else typed_df
    merge_result = merge(layer, typed_df, rule, matching)
    failed_units = merge_result.edits.failures.units
    keyed_records_df = records.selectExpr("struct(*) AS record", "upload_id AS unit")
    record_counts_df = (
        (typed_df if reused else keyed_records_df)
        .groupBy("unit")
        .agg(*to_aliased_columns(records="count(*)"))
    )
    outcomes_df = record_counts_df.join(failed_units.join_side, "unit", "left")
    if reused:
        outcomes_df = materialize(outcomes_df)
        rejected_df = bloom_lookup(
            keyed_records_df,
            outcomes_df.where("reason IS NOT NULL"),
            ["unit"],
            "records",
        )
    else:
        rejected_df = lookup(keyed_records_df, failed_units, ["unit"], "inner")
    statuses_df = outcomes_df.selectExpr(
        "unit AS upload_id",
        f"{STATUS_EXPR} AS status",
        "reason",
        "records",
        "first_bad_seq",
    )
    return Load(
        merge_result,
        statuses_df,
        rejected_df.selectExpr("record.*", "reason", "first_bad_seq"),
        start_time,
    )


def load_records(
    layer: Layer, records: DataFrame, rule: Rule, matching: Matching = Matching()
) -> Load:
    """Load text records in ``seq`` order, rejecting only the invalid and unmatched ones."""
    start_time = time.monotonic()
    source_expr = f"struct({', '.join(map(quoted, records.columns))}) AS source"
    merge_result = merge(
        layer,
        validate_and_cast_records(
            records, layer.fields, layer.srid, keep=["seq", source_expr]
        ),
        rule,
        matching,
    )
    return Load(
        merge_result,
        None,
        merge_result.edits.failures.records.selectExpr("source.*", "reason"),
        start_time,
    )


def load_exports(
    layer: Layer,
    exports: Sequence[Export],
    rule: Rule,
    matching: Matching = Matching(),
    spatial_reference: str | None = None,
) -> Load:
    """Load export files of any size record by record. Rejected records keep their ``file`` and record number.

    :param spatial_reference: ``Wgs84`` or ``WebMercator`` for the ``x`` and ``y`` fields; defaults to the layer's.
    """
    rule.bind(layer.fields)
    records = read_exports(layer.features.sparkSession, exports)
    if spatial_reference is not None:
        records = records.selectExpr(
            "*", f"{literal(spatial_reference)} AS spatial_reference"
        )
    return load_records(layer, materialize(records), rule, matching)


def get_features_with_lineage(version: Version, *columns: str) -> DataFrame:
    """Return the stored layer with lineage columns: whether each feature already existed or which record created it."""
    return version.read(LAYER).selectExpr(
        f"if({INSERTED_BY} IS NULL, 'stored', 'new') AS origin",
        f"coalesce({INSERTED_BY}.id, oid) AS origin_id",
        f"int(coalesce({INSERTED_BY}.record_no, 0)) AS record_no",
        "oid",
        "geom.x",
        "geom.y",
        *columns,
    )


def _select_load_log_columns(
    payloads: DataFrame, feeds: DataFrame, rule: Rule | FeedRules
) -> DataFrame:
    operation_expr = (
        "coalesce(operation, '')"
        if isinstance(rule, FeedRules)
        else literal(rule.operation)
    )
    payload_sizes_df = payloads.selectExpr(
        "payload_id", "feed_id", "file_name", "bigint(length(body)) AS payload_bytes"
    )
    with_feed_df = deduplicate_payloads(payload_sizes_df).join(
        feeds.selectExpr("feed_id", "operation"), "feed_id", "left"
    )
    return with_feed_df.selectExpr(
        "payload_id", "file_name", f"{operation_expr} AS operation", "payload_bytes"
    )
