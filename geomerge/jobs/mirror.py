"""Sync a layer to a remote target, and audit the target for external changes to delivered features."""

from dataclasses import replace

from pyspark.sql import DataFrame

from geomerge.functions.sql import quoted
from geomerge.jobs.remote_queue import HELD_STATUSES
from geomerge.operators.differences import layer_differences
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.sinks.outbox import (
    RESPONSES,
    Sending,
    read_accepted_edits,
    has_pending_calls,
    enqueue_delivery,
    send_pending_calls,
)
from geomerge.sinks.store import TableStore, Version, Write
from geomerge.sources.layers import Layer
from geomerge.sources.remote_layers import RemoteLayer, open_target

DIFFERENCES_TABLE = "differences"
"""Table with the diff from the latest mirror run: each ``oid`` with its ``change`` and ``changed_fields``."""


def mirror_layer(
    layer: Layer,
    target: RemoteLayer,
    store: TableStore,
    send_options: Sending = Sending(),
) -> Version:
    """Sync every feature of ``layer`` to the target by oid, sending only those that are missing or different.

    Pending calls from an earlier run are sent before the layers are compared, so a run can be retried after any
    failure, and nothing is sent if the layers are equal. Columns that exist only in the target keep their values.
    Features that exist only in the target are also kept, and are listed in ``DIFFERENCES_TABLE`` as ``surplus``.

    :raises ValueError: before anything is sent, if the target is not an editable point layer in the layer's
        spatial reference, or if the store has an unfinished load.
    :raises Unacknowledged: if the target stops responding.
    """
    target_info = target.describe()
    base_version = store.latest()
    if (
        not target_info.editable
        or target_info.geometry_type != "POINT"
        or target_info.srid != layer.srid
    ):
        raise ValueError(
            f"the target must be an editable layer of points in the spatial reference {layer.srid}"
        )
    if HELD_STATUSES in base_version:
        raise ValueError(f"{store.path} has an unfinished load; finish that first")
    if has_pending_calls(base_version):
        base_version = send_pending_calls(base_version, target, send_options)

    target_layer = Layer(
        materialize(open_target(store.spark, target).features), target_info.srid
    )
    diff_df = materialize(layer_differences(target_layer, layer).drop("before"))
    edits_df = diff_df.where("after IS NOT NULL").select("oid", "after.*")
    if target_only_columns := [
        quoted(name)
        for name in target_layer.schema.names
        if name not in layer.schema.names
    ]:
        edits_df = edits_df.join(
            target_layer.features.select("oid", *target_only_columns).hint("merge"),
            "oid",
            "left",
        )
    diff_report_df = diff_df.selectExpr(
        "oid", "if(after IS NULL, 'surplus', change) AS change", "changed_fields"
    )
    change = enqueue_delivery(
        base_version, edits_df, target_layer.schema.names, send_options
    ).adding(**{DIFFERENCES_TABLE: Write(diff_report_df, replace_all=True)})
    return send_pending_calls(store.publish(base_version, change), target, send_options)


def audit_deliveries(target: RemoteLayer, store: TableStore) -> DataFrame:
    """Compare each feature's last accepted edit with the target's current state. Nothing is sent or published.

    Only the range of oids that were ever sent is fetched.

    :return: each ``oid`` with its ``delivery_no``, its ``state`` (``intact``, ``updated`` or ``removed``) and, if
        updated, its ``changed_fields``. Features that are not intact also have the structs ``sent`` and ``held``.
    :raises ValueError: if nothing was delivered, or if calls are pending, since the target may or may not have
        applied them.
    """
    version = store.latest()
    if RESPONSES not in version or has_pending_calls(version):
        raise ValueError(f"{store.path} has no delivery, or an open one")
    accepted_edits = materialize_with_stats(
        read_accepted_edits(version),
        low="coalesce(min(oid), 0)",
        high="coalesce(max(oid), -1)",
    )
    target_layer = open_target(store.spark, target)
    filtered_layer = replace(
        target_layer,
        features=target_layer.where(
            "oid >= {low}L AND oid <= {high}L".format(**accepted_edits.figures)
        ),
    )
    diff_df = layer_differences(
        Layer(accepted_edits.df.drop("delivery_no"), target_layer.srid), filtered_layer
    )
    return (
        accepted_edits.df.select("oid", "delivery_no")
        .join(diff_df.hint("merge"), "oid", "left")
        .fillna("intact", ["change"])
        .withColumnsRenamed({"change": "state", "before": "sent", "after": "held"})
    )
