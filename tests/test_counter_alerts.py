"""Tests for the scans and joins executed by one counter alerts micro-batch."""

import re

import pytest

from geomerge import TableStore
from geomerge.sinks.layers import publish_layer, read_layer
from geomerge.sources.replay import Replay
from geomerge.streaming.hit_monitors import ALERTS, COUNTERS, start_counter_alerts
from tests.support import make_df, make_layer

PLACES = [
    (1, 10, 10, "low", 95),
    (2, 20, 20, None, None),
    (3, 30, 30, "past", 100),
    (4, 40, 40, "idle", 99),
]
# Synthetic edge cases: a decreasing counter, null and malformed values, a duplicate row and an unmatched position.
RECORDS = [
    (1, "10", "10", "5"),
    (2, "10", "10", "-50"),
    (3, "20", "20", None),
    (4, "20", "20", "many"),
    (5, None, "20", "500"),
    (6, "30", "30", "1"),
    (6, "30", "30", "1"),
    (7, "10.001", "10", "60"),
    (8, "20", "20", "1000"),
    (9, "50", "50", "5000"),
]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "64"], ids=["shuffled", "filtered"])
def test_batch_is_parsed_and_joined_to_places_once(
    spark, settings, new_output, run_plans, broadcast_bytes
):
    records = make_df(
        spark, RECORDS, "seq bigint, latitude string, longitude string, hit string"
    )
    records.write.parquet(log_path := new_output())
    places = read_layer(
        publish_layer(
            TableStore(spark, new_output()), make_layer(spark, PLACES), area_side=30
        )
    )
    store = TableStore(spark, new_output())
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    run_plans.clear()

    start_counter_alerts(
        Replay(spark.read.parquet(log_path), "seq", batches=1), places, store
    )

    scan_plans = [
        plan
        for plan in run_plans
        if re.search(r"FileScan parquet \[[^]]*longitude", plan)
    ]
    join_plans = [
        plan
        for plan in run_plans
        if re.search(r"SortMergeJoin \[_key#\w+, _lane#\w+, \S*\bx#", plan)
    ]
    alerts, counters = (
        sorted(map(tuple, store.latest().read(table).collect()))
        for table in (ALERTS, COUNTERS)
    )
    assert alerts == [(1, 100, 1, 100), (2, 100, 8, 1000), (2, 1000, 8, 1000)]
    assert counters == [(1, 110, 100), (2, 1000, 1000), (3, 102, 100), (4, 99, 99)]
    assert (len(scan_plans), len(join_plans)) == (1, 1)
