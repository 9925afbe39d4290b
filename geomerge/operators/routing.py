"""Validate each payload in the same task that parses it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geomerge.functions.geometry import SRID_BY_NAME, srid_from_name
from geomerge.functions.numbers import is_finite
from geomerge.functions.sql import Sql, first_matching_label, literal, literal_array
from geomerge.operators.records import (
    POSITION_FIELDS,
    is_invalid,
    validate_and_cast_records,
)
from geomerge.operators.rules import FeedRules
from geomerge.plans.checkpoints import materialize
from geomerge.sources.layers import FieldType
from geomerge.sources.load_log import FAILED, SUCCESS
from geomerge.sources.payloads import (
    FIELD_NAMES,
    PayloadFormat,
    first_matching_record_no,
    parse_payload_records,
)

STATUS_EXPR = f"if(reason IS NULL, '{SUCCESS}', '{FAILED}')"


@dataclass(frozen=True)
class Reading:
    """Options for parsing queued payloads into records.

    :param coordinates: coordinate field names allowed in a field list even if they are not in the layer's schema.
    :param spatial_reference: ``Wgs84`` or ``WebMercator`` for fields ``x`` and ``y``; defaults to the layer's.
        A feed can override it in a ``spatial_reference`` column.
    """

    form: PayloadFormat = PayloadFormat()
    coordinates: Sequence[str] = POSITION_FIELDS
    spatial_reference: str | None = None

    def __post_init__(self) -> None:
        if self.spatial_reference not in (None, *SRID_BY_NAME):
            raise ValueError(f"unknown spatial reference {self.spatial_reference!r}")


@dataclass(frozen=True, eq=False)
class ValidatedPayloads:
    """Typed records, each annotated with its payload's validation result."""

    rows: DataFrame

    def sound_records(self, *columns: Sql) -> DataFrame:
        """Return the records of valid payloads, in the schema that ``merge`` expects."""
        return self.rows.where("reason IS NULL AND record_no IS NOT NULL").selectExpr(
            "payload_id AS unit",
            "struct(payload_id AS id, record_no) AS seq",
            "x",
            "y",
            "z",
            "fields",
            *columns,
        )

    def statuses(self, load_failures: DataFrame | None) -> DataFrame:
        """Return one row per payload with its ``status``, ``reason``, ``records`` count and ``first_bad_record``.

        :param load_failures: ``unit``, ``reason`` and ``first_bad_seq`` of valid payloads rejected during the load.
        """
        status_df = self.rows.where("coalesce(record_no, 1) = 1").selectExpr(
            "payload_id",
            "feed_id",
            "reason",
            "if(readable, records, NULL) AS records",
            "if(reason = 'value', first_invalid, NULL) AS first_bad_record",
        )
        if load_failures is not None:
            failures_df = load_failures.selectExpr(
                "unit AS payload_id", "reason AS later_reason", "first_bad_seq"
            )
            status_df = status_df.join(failures_df, "payload_id", "left").selectExpr(
                "payload_id",
                "feed_id",
                "coalesce(reason, later_reason) AS reason",
                "records",
                "coalesce(first_bad_record, first_bad_seq.record_no) AS first_bad_record",
            )
        return status_df.selectExpr(
            "payload_id",
            "feed_id",
            f"{STATUS_EXPR} AS status",
            "* EXCEPT (payload_id, feed_id)",
        )


def validate_payloads(
    payloads: DataFrame,
    feeds: DataFrame,
    fields: dict[str, FieldType],
    srid: int | None,
    reading: Reading = Reading(),
    *,
    check_rules: bool = False,
    keep: Sequence[Sql] = (),
) -> ValidatedPayloads:
    """Parse, cast and validate all payloads against a layer's ``fields``, and materialize the result.

    A payload's ``reason`` is the first of these that applies: ``unreadable``; ``header``, if its field list
    contains a field missing from the layer; ``settings``, if ``check_rules`` is set and its feed's operation, update
    list, spatial reference or radius is invalid; and ``value``, if a record is invalid.

    :param keep: additional expressions over the raw text fields to store with each record.
    """
    field_names = list(dict.fromkeys([*fields, *reading.coordinates]))
    feed_checks = {
        "header": f"size(array_except({FIELD_NAMES}, {literal_array(field_names)})) > 0"
    }
    feed_overrides = {
        name: name if name in feeds.columns else "NULL"
        for name in ("spatial_reference", "radius")
    }
    reference = f"coalesce({feed_overrides['spatial_reference']}, {literal(reading.spatial_reference)})"
    if check_rules:
        settings_checks = [
            f"NOT ({FeedRules.is_usable(fields)})",
            f"{reference} IS NOT NULL AND {srid_from_name(reference)} IS NULL",
            f"{feed_overrides['radius']} < 0 OR NOT {is_finite(feed_overrides['radius'])}",
        ]
        feed_checks["settings"] = " OR ".join(settings_checks)
    rule = FeedRules.rule(fields) if check_rules else "struct(operation)"
    feeds = feeds.selectExpr(
        "*", f"{first_matching_label(feed_checks)} AS feed_fault", f"{rule} AS rule"
    )

    payload_columns = {
        name: name for name in ("feed_fault", "rule", "radius") if name in feeds.columns
    }
    payload_columns["reference"] = reference
    # Validate each payload before its records array is exploded, to avoid a shuffle.
    payload_columns["_invalid"] = first_matching_record_no(
        field_names,
        lambda raw_values: is_invalid(
            raw_values | {"spatial_reference": reference}, fields, srid
        ),
    )
    records = parse_payload_records(
        payloads, feeds, field_names, reading.form, payload_columns
    )
    records = records.selectExpr("*", "_payload.reference AS spatial_reference")
    typed_df = validate_and_cast_records(
        records,
        fields,
        srid,
        keep=[
            "_payload_id AS payload_id",
            "_feed_id AS feed_id",
            "_payload.*",
            "_record_no AS record_no",
            *keep,
        ],
    )
    reason = "coalesce(if(readable, feed_fault, 'unreadable'), if(first_invalid IS NULL, NULL, 'value'))"
    validated_df = typed_df.selectExpr(
        "* EXCEPT (_invalid)", "nullif(_invalid, 0) AS first_invalid"
    )
    return ValidatedPayloads(
        materialize(
            validated_df.selectExpr(
                "* EXCEPT (feed_fault, reference)", f"{reason} AS reason"
            )
        )
    )
