"""Tests that additive upserts shuffle only the fields they need from each record."""

import re

from geomerge import Rule, single_feed
from geomerge.hits import HIT_FIELDS
from geomerge.jobs.loads import load_payloads
from geomerge.operators.deltas import sum_deltas
from tests.support import make_df, make_layer, get_physical_plan

SUM_HITS_RULE = Rule("ADD OR EDIT", "+hit")


def test_updates_contain_only_deltas_and_inserts_contain_all_fields(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic data covering a duplicate payload, a malformed number, an empty file and a feed without scores.
    bodies = [
        (1, "1;1;other;2\n5;5;first;3\n5;5;last;4"),
        (2, "5;5;later;10\n2;2;new;6"),
        (3, "1;1;a;bad"),
    ]
    rows = [
        (payload_id, 1, body.encode())
        for payload_id, body in [*bodies, bodies[0], (4, "")]
    ]
    payloads_df = make_df(spark, rows, "payload_id bigint, feed_id bigint, body binary")
    feed = single_feed(spark, "CSV", "longitude;latitude;name;hit")

    merged = load_payloads(
        make_layer(spark, [(1, 1, 1, "kept", 1, 7.0), (2, 2, 2)]),
        payloads_df,
        feed,
        SUM_HITS_RULE,
    ).merged

    features = merged.layer.features.select("oid", "name", "hit", "score").collect()
    assert sorted(features) == [
        (1, "kept", 3, 7.0),
        (2, None, 6, None),
        (3, "last", 17, None),
    ]
    assert merged.edits.updates.schema["fields"].dataType.names == ["hit"]


def test_sum_deltas_takes_other_fields_from_latest_record_with_single_max_by(spark):
    rows = [
        (1, 1, 0, 7, "first", 1, 0.5),
        (1, 2, 0, None, None, 2, None),
        (1, 2, 0, None, None, 2, None),
    ]
    rows += [(None, 1, 0, 8, "no unit", None, 1.5), (1, 3, None, 9, "", 4, None)]
    flat_df = make_df(
        spark,
        rows,
        "unit bigint, record_no int, x double, z double, name string, hit int, score double",
    )
    seq_expr = "struct(unit AS id, record_no) AS seq"
    fields_expr = "struct(name, hit, score) AS fields"
    records_df = flat_df.selectExpr("unit", seq_expr, "x", "0D AS y", "z", fields_expr)

    summed_df = sum_deltas(records_df, SUM_HITS_RULE.bind(HIT_FIELDS), ["unit"])

    assert set(
        summed_df.select("unit", "x", "seq.record_no", "z", "fields.*").collect()
    ) == {
        (1, 0, 1, None, None, 5, None),
        (None, 0, 1, 8, "no unit", None, 1.5),
        (1, None, 3, 9, "", 4, None),
    }
    assert len(re.findall("partial_max_by", get_physical_plan(summed_df))) == 1
