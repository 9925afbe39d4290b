"""Idempotent, resumable loads into a remote layer, without a local copy of the layer.

A run first completes any delivery left pending by an earlier run. Only then does it read the target features near its
new records, so it sees all of its own edits and those of other users. The computed edits are written to the outbox
together with their pending statuses, which are published once every call is acknowledged.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomerge.jobs.loads import (
    LAST_PAYLOAD_ID_KEY,
    REJECTED,
    REJECTED_RECORDS,
    STATUSES,
    UPLOAD_STATUSES,
    Load,
    load_payloads,
    load_uploads,
)
from geomerge.jobs.queue import filter_unprocessed
from geomerge.operators.placement import Matching
from geomerge.operators.routing import STATUS_EXPR, Reading
from geomerge.operators.rules import FeedRules, Rule
from geomerge.plans.checkpoints import materialize_with_stats
from geomerge.plans.joins import lookup
from geomerge.sinks.outbox import (
    Sending,
    enqueue_delivery,
    read_rejected_edits,
    send_pending_calls,
)
from geomerge.sinks.store import Change, TableStore, Version, Write
from geomerge.sources.layers import Layer
from geomerge.sources.remote_layers import RemoteLayer, open_target

# Staging tables for a pending delivery: the statuses awaiting it, and the oids that each status depends on.
HELD_STATUSES = "held_statuses"
HELD_EDITS = "held_edits"

_LAST_OID_KEY = "last_remote_oid"


class _LoadUnitSpec(NamedTuple):
    """A unit that succeeds or fails as a whole: its key, input row key, output tables and high-water mark key."""

    key: str
    row_key: str
    statuses: str
    rejected: str
    note: str


_PAYLOAD_SPEC = _LoadUnitSpec(
    "payload_id", "payload_id", STATUSES, REJECTED, LAST_PAYLOAD_ID_KEY
)
_UPLOAD_SPEC = _LoadUnitSpec(
    "upload_id", "seq", UPLOAD_STATUSES, REJECTED_RECORDS, "last_upload_id"
)


@dataclass(frozen=True, eq=False)
class RemoteLoad:
    """A remote target and the store that tracks what was sent to it. Only one run at a time may use the pair.

    Both load methods skip input that already has a status in the store, and return the version that has a status for
    all of the input. A payload or upload with a rejected edit fails with the reason ``write``, but its other edits are
    not rolled back. It is saved to the rejected table if it is still in the input of the run that completes its
    delivery.

    Both raise ``ValueError``, before anything is sent, if the target is not an editable point layer, and
    ``Unacknowledged`` if it stops responding. Edits contain whole features as they were read, so they overwrite
    concurrent changes made to the same features between the read and the acknowledgement.
    """

    target: RemoteLayer
    store: TableStore
    sending: Sending = Sending()

    def load_payloads(
        self,
        payloads: DataFrame,
        feeds: DataFrame,
        rule: Rule | FeedRules = FeedRules(),
        matching: Matching = Matching(),
        reading: Reading = Reading(),
    ) -> Version:
        """Process a queue of payloads in id order."""
        plan_load = partial(
            load_payloads, feeds=feeds, rule=rule, matching=matching, reading=reading
        )
        return self._run(payloads, _PAYLOAD_SPEC, plan_load)

    def load_uploads(
        self, records: DataFrame, rule: Rule, matching: Matching = Matching()
    ) -> Version:
        """Load text records in ``seq`` order. All records of one ``upload_id`` must be passed in the same call."""
        # The records are reused: the feature requests and the staged edits read all of them, as does the merge.
        return self._run(
            records,
            _UPLOAD_SPEC,
            partial(load_uploads, rule=rule, matching=matching, reused=True),
        )

    def _run(
        self,
        input_df: DataFrame,
        spec: _LoadUnitSpec,
        plan_load: Callable[[Layer, DataFrame], Load],
    ) -> Version:
        layer_info = self.target.describe()
        base = self.store.latest()
        if not layer_info.editable or layer_info.geometry_type != "POINT":
            raise ValueError("the target must be an editable layer of points")
        if HELD_STATUSES in base:
            base = self._finish(base, input_df, spec)
        if (
            pending_df := filter_unprocessed(
                input_df, base, spec.statuses, spec.key, spec.note
            )
        ) is None:
            return base
        layer = open_target(self.store.spark, self.target)
        # An oid is never reused, even if its feature has been deleted.
        last_oid = max(
            layer.last_oid(), base.notes.get(_LAST_OID_KEY, layer.last_oid())
        )
        load = plan_load(
            replace(layer, oids=range(min(layer.oids.start, last_oid), last_oid + 1)),
            pending_df,
        )
        return self._finish(
            self.store.publish(base, self._planned(base, load, spec)), input_df, spec
        )

    def _planned(self, base: Version, load: Load, spec: _LoadUnitSpec) -> Change:
        layer = load.merged.before
        edits = materialize_with_stats(
            load.merged.changed, last=f"greatest(max(oid), {layer.last_oid()}L)"
        )
        statuses = materialize_with_stats(
            load.statuses,
            last=f"greatest(max({spec.key}), {base.notes.get(spec.note, 0)}L)",
        )
        writes = {
            spec.statuses: Write(statuses.df.where("reason IS NOT NULL")),
            spec.rejected: Write(load.rejected),
            HELD_STATUSES: Write(statuses.df.where("reason IS NULL")),
            HELD_EDITS: Write(
                load.merged.edits.applied.selectExpr(
                    f"unit AS {spec.key}", "oid"
                ).distinct()
            ),
        }
        notes = {
            spec.note: statuses.figures["last"],
            _LAST_OID_KEY: edits.figures["last"],
        }
        return (
            enqueue_delivery(base, edits.df, layer.schema.names, self.sending)
            .adding(**writes)
            .noting(**notes)
        )

    def _finish(
        self, base: Version, input_df: DataFrame, spec: _LoadUnitSpec
    ) -> Version:
        statuses_df = staged_df = base.read(HELD_STATUSES)
        if spec.key not in staged_df.columns:
            raise ValueError(
                f"{self.store.path} has an open delivery for the other kind of input; finish that first"
            )
        base = send_pending_calls(base, self.target, self.sending)
        writes = {}
        if (rejected_edits := materialize_with_stats(read_rejected_edits(base))).rows:
            failed_edits_df = lookup(
                base.read(HELD_EDITS), rejected_edits, ["oid"], "left_semi"
            )
            failed_units = materialize_with_stats(
                failed_edits_df.selectExpr(spec.key, "'write' AS reason").distinct()
            )
            with_reason_df = staged_df.drop("reason").join(
                failed_units.join_side, spec.key, "left"
            )
            statuses_df = with_reason_df.withColumn(
                "status", F.expr(STATUS_EXPR)
            ).select(staged_df.columns)
            rejected_df = lookup(
                input_df, failed_units, [spec.key], "inner"
            ).dropDuplicates([spec.row_key])
            writes[spec.rejected] = Write(rejected_df)
        writes[spec.statuses] = Write(statuses_df)
        return self.store.publish(
            base, Change(writes, drops=[HELD_STATUSES, HELD_EDITS])
        )
