"""Tests that each payload is validated within its own row, using the same rules as record-level validation."""

import random

import pytest

from geomerge import WEB_MERCATOR, WGS84
from geomerge.operators import routing
from geomerge.operators.records import (
    COORDINATE_FIELDS,
    POINT_ERRORS,
    is_invalid,
    validate_and_cast_records,
)
from geomerge.sources.layers import FieldType
from geomerge.sources.payloads import SINGLE_FEED_ID, single_feed
from tests.support import make_df, get_physical_plan

FIELDS = {
    "name": FieldType.TEXT,
    "stock": FieldType.INTEGER,
    "latitude": FieldType.DOUBLE,
}


@pytest.mark.parametrize("srid", [WGS84, WEB_MERCATOR, None])
def test_is_invalid_agrees_with_record_validation(spark, srid):
    rng = random.Random(1)
    columns = [*COORDINATE_FIELDS, "name", "stock", "spatial_reference"]
    raw_values = [
        None,
        None,
        None,
        "1",
        "1",
        "-7",
        "45",
        "90",
        "200",
        "0.5",
        "1e9",
        "",
        "NaN",
    ]
    spatial_references = [None, None, "Wgs84", "Wgs84", "WebMercator", "Mars"]
    rows = [
        (*rng.choices(raw_values, k=len(columns) - 1), rng.choice(spatial_references))
        for _ in range(3000)
    ]
    records_df = make_df(spark, rows, ", ".join(f"{name} string" for name in columns))
    flagged_df = records_df.selectExpr(
        "*", f"{is_invalid({name: name for name in columns}, FIELDS, srid)} AS invalid"
    )
    outcomes = set(
        validate_and_cast_records(flagged_df, FIELDS, srid, ["invalid"])
        .select("error", "invalid")
        .collect()
    )
    expected_errors = {"stock", "latitude", *POINT_ERRORS} - (
        set() if srid == WEB_MERCATOR else {"pole"}
    )
    assert outcomes == {(None, False), *((error, True) for error in expected_errors)}


def test_large_input_without_duplicates_is_validated_without_shuffle(
    spark, monkeypatch
):
    body_expr = r"binary(if(id = 7, '0;0\n0;x\n0;y', '0;0')) AS body"
    payloads_df = spark.range(20).selectExpr(
        "id AS payload_id", f"{SINGLE_FEED_ID}L AS feed_id", body_expr
    )
    monkeypatch.setattr("geomerge.sources.payloads.is_small_input", lambda _: False)
    monkeypatch.setattr(routing, "materialize", lambda df: df)
    validated = routing.validate_payloads(
        payloads_df, single_feed(spark, "CSV", "latitude;longitude"), FIELDS, WGS84
    )
    assert "Exchange" not in get_physical_plan(validated.rows).replace(
        "BroadcastExchange", ""
    )
    failed_df = (
        validated.statuses(None)
        .where("reason IS NOT NULL")
        .select("payload_id", "reason", "first_bad_record")
    )
    assert failed_df.collect() == [(7, "value", 2)]
