"""Loads for external destinations: a single editable target, or multiple layers resolved by ``bind_targets``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geomerge.catalog.schemas import LAYER_KEY_COLUMNS
from geomerge.functions.geometry import WGS84
from geomerge.functions.numbers import to_integer, to_number
from geomerge.functions.sql import (
    Sql,
    first_matching_label,
    literal,
    to_aliased_columns,
    quoted,
    struct,
)
from geomerge.hits import with_position
from geomerge.jobs.loads import (
    REJECTED,
    REJECTED_RECORDS,
    STATUSES,
    UPLOAD_STATUSES,
    load_payloads,
)
from geomerge.operators.chunks import DEFAULT_CHUNK_SIZE
from geomerge.operators.placement import Matching
from geomerge.operators.routing import STATUS_EXPR, Reading
from geomerge.operators.rules import FeedRules, Rule
from geomerge.plans.bloom import bloom_lookup
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.joins import lookup
from geomerge.plans.windows import with_row_number
from geomerge.sinks.delivery import LayerTarget, deliver
from geomerge.sinks.store import TableStore, Version
from geomerge.sources.layers import FieldType, Layer
from geomerge.sources.payloads import deduplicate_payloads

PAYLOAD_EDITS_TABLE = "payload_edits"
"""Table of the features that each payload inserted or matched, with their delivery results."""
FEATURES_TABLE = "features"
"""Table of typed features, each with its target layer's address and its call number."""

_CONVERTERS = {
    FieldType.INTEGER: to_integer,
    FieldType.DOUBLE: to_number,
    FieldType.TEXT: str,
}


def load_to_target(
    layer: Layer,
    payloads: DataFrame,
    feeds: DataFrame,
    target: LayerTarget,
    store: TableStore,
    rule: Rule | FeedRules = FeedRules(),
    matching: Matching = Matching(),
    reading: Reading = Reading(),
    call_size: int = DEFAULT_CHUNK_SIZE,
) -> Version:
    """Merge a payload queue into ``layer``, the target's current features, and send the final values to the target.

    Each inserted or matched feature is one edit. A payload fails with reason ``write`` if the target rejects
    one of its features, although the target keeps all accepted edits. It fails with ``unsound`` if it was never
    applied, in which case ``fault`` gives the cause. Statuses are published only after the edit results.

    :raises ValueError: before anything is sent, if the target is read-only or not a point layer.
    """
    if not target.editable or target.geometry_type != "POINT":
        raise ValueError("the target must be an editable layer of points")
    load = load_payloads(layer, payloads, feeds, rule, matching, reading)
    edits_df = load.merged.changed.selectExpr("oid", "geom", *map(quoted, layer.fields))
    results_df = deliver(edits_df, target, store, call_size).selectExpr(
        "oid", "accepted"
    )

    affected_features_df = load.merged.edits.applied.groupBy("unit", "oid").agg(
        *to_aliased_columns(inserted="bool_or(inserted)")
    )
    payload_edits_df = materialize(
        lookup(
            affected_features_df.withColumnRenamed("unit", "payload_id"),
            results_df,
            ["oid"],
            "inner",
        )
    )
    count_exprs = {
        "accepted": "count_if(accepted)",
        "refused": "count_if(NOT accepted)",
    }
    payload_counts_df = payload_edits_df.groupBy("payload_id").agg(
        *to_aliased_columns(**count_exprs, inserted="count_if(accepted AND inserted)")
    )
    reason_expr = first_matching_label(
        {"unsound": "fault IS NOT NULL", "write": "refused > 0"}
    )
    statuses = materialize_with_stats(
        load.statuses.selectExpr("payload_id", "feed_id", "reason AS fault")
        .join(payload_counts_df, "payload_id", "left")
        .fillna(0, [*count_exprs, "inserted"])
        .selectExpr("*", f"{reason_expr} AS reason", f"{STATUS_EXPR} AS status")
    )
    failed_statuses = statuses.part(
        "payload_id", "reason", "fault", where="reason IS NOT NULL"
    )
    rejected_df = deduplicate_payloads(
        lookup(payloads, failed_statuses, ["payload_id"], "inner")
    )
    return store.replace(
        **{
            STATUSES: statuses.df,
            REJECTED: rejected_df,
            PAYLOAD_EDITS_TABLE: payload_edits_df,
        }
    )


def append_to_layers(
    records: DataFrame,
    assignments: DataFrame,
    targets: DataFrame,
    store: TableStore,
    supplied_fields: Sequence[str],
) -> Version:
    """Cast each upload to its target's schema, and publish its features batched into calls for that target.

    A failed upload's ``reason`` is its target's status, ``no_target`` if it has no target, ``batch_size`` if the
    batch size is below 1, or ``value`` if a record lacks a position or a listed value cannot be cast to its field's
    type. Failed uploads produce no features.

    Each upload is validated from a single row of aggregates. Records stay as text and are cast only on write.

    :param records: text records with ``seq``, ``upload_id`` and the ``supplied_fields``. Other fields are null.
    :param assignments: the ``target_id`` of each ``upload_id``.
    :param targets: the result of ``bind_targets``.
    """
    target_error_expr = (
        "CASE WHEN status <> 'ok' THEN status WHEN batch_size < 1 THEN 'batch_size' END"
    )
    bound_targets_df = targets.selectExpr(
        "target_id",
        *LAYER_KEY_COLUMNS,
        "resource",
        "batch_size",
        "fields",
        f"{target_error_expr} AS reason",
    )
    positioned_df = with_position(
        records,
        "seq",
        "upload_id",
        f"struct({', '.join(map(quoted, supplied_fields))}) AS texts",
    )
    type_error_aggregates, first_bad_seq_expr = _build_type_error_aggregates(
        supplied_fields
    )
    upload_stats_df = positioned_df.groupBy("upload_id").agg(
        *to_aliased_columns(records="count(*)", **type_error_aggregates)
    )
    assigned_df = upload_stats_df.join(
        assignments.selectExpr("upload_id", "target_id"), "upload_id", "left"
    )
    outcomes_df = materialize(
        lookup(assigned_df, bound_targets_df, ["target_id"], costly=True)
        .selectExpr(
            "* EXCEPT (reason)", "if(batch_size IS NULL, 'no_target', reason) AS reason"
        )
        .selectExpr(
            "*", f"if(reason IS NULL, {first_bad_seq_expr}, NULL) AS first_bad_seq"
        )
        .selectExpr(
            "* EXCEPT (reason)",
            "coalesce(reason, nvl2(first_bad_seq, 'value', NULL)) AS reason",
        )
        .drop(*type_error_aggregates)
    )

    def join_matching_uploads(
        df: DataFrame, condition: Sql, *columns: str
    ) -> DataFrame:
        return bloom_lookup(
            df,
            outcomes_df.where(condition).select(*columns, "records"),
            ["upload_id"],
            "records",
        )

    id_columns = ["upload_id", "target_id", *LAYER_KEY_COLUMNS, "resource"]
    # Only uploads that span multiple calls need row numbers.
    single_call_filter, multi_call_filter = (
        f"reason IS NULL AND records {op} batch_size" for op in ("<=", ">")
    )
    numbered_df = with_row_number(
        materialize(
            join_matching_uploads(positioned_df, multi_call_filter, "upload_id")
        ),
        ["seq"],
        "turn",
        ["upload_id"],
    )
    multi_call_uploads_df = outcomes_df.where(multi_call_filter).select(
        *id_columns, "fields", "batch_size", "records"
    )
    valid_records_df = lookup(
        numbered_df, multi_call_uploads_df, ["upload_id"], "inner", counts="records"
    ).unionByName(
        join_matching_uploads(
            positioned_df, single_call_filter, *id_columns, "fields", "batch_size"
        ).selectExpr("*", "0L AS turn")
    )

    text_expr = f"CASE field.name {' '.join(f'WHEN {literal(name)} THEN texts.{quoted(name)}' for name in supplied_fields)} END"
    value_exprs = {
        field_type.lower(): f"if(field.type = '{field_type}', {convert(text_expr)}, NULL)"
        for field_type, convert in _CONVERTERS.items()
    }
    features_df = valid_records_df.selectExpr(
        *id_columns,
        "turn DIV batch_size AS call_no",
        "seq",
        f"{struct({'x': 'x', 'y': 'y', 'z': 'double(NULL)', 'srid': str(WGS84)})} AS geom",
        f"transform(array_distinct(fields), field -> {struct({'name': 'field.name', **value_exprs})}) AS attributes",
    )
    statuses_df = outcomes_df.selectExpr(
        "upload_id", "target_id", f"{STATUS_EXPR} AS status", "reason", "records"
    )
    rejected_df = join_matching_uploads(
        records, "reason IS NOT NULL", "upload_id", "reason", "first_bad_seq"
    )
    return store.replace(
        **{
            FEATURES_TABLE: features_df,
            UPLOAD_STATUSES: statuses_df,
            REJECTED_RECORDS: rejected_df,
        }
    )


def _build_type_error_aggregates(
    supplied_fields: Sequence[str],
) -> tuple[dict[str, Sql], Sql]:
    """Build aggregates that find an upload's first uncastable record per field and type, regardless of its target.

    :return: the aggregates, and an expression over them for the ``seq`` of the first record that lacks a position
        or does not match the schema in ``fields``.
    """
    aggregates = {"_unplaced": "min(if(x IS NULL, seq, NULL))"}
    field_branches = []
    for i, name in enumerate(supplied_fields):
        text_expr = f"texts.{quoted(name)}"
        # Failed casts are slow, and nearly every coordinate would fail an integer cast.
        integer_expr = f"if(contains({text_expr}, '.'), NULL, {to_integer(text_expr)})"
        for type_name, cast_expr in {
            "integer": integer_expr,
            "double": to_number(text_expr),
            "other": "NULL",
        }.items():
            aggregates[f"_{type_name}_{i}"] = (
                f"min(if({text_expr} IS NOT NULL AND {cast_expr} IS NULL, seq, NULL))"
            )
        first_error_by_type = {
            FieldType.INTEGER: f"_integer_{i}",
            FieldType.DOUBLE: f"_double_{i}",
            FieldType.TEXT: "NULL",
        }
        type_branches = " ".join(
            f"WHEN '{field_type}' THEN {first_error}"
            for field_type, first_error in first_error_by_type.items()
        )
        field_branches.append(
            f"WHEN {literal(name)} THEN CASE field.type {type_branches} ELSE _other_{i} END"
        )
    field_errors_expr = (
        f"transform(fields, field -> CASE field.name {' '.join(field_branches)} END)"
    )
    return aggregates, f"least(_unplaced, array_min({field_errors_expr}))"
