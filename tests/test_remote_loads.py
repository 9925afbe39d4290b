"""Tests that remote loads fetch only the features they need and are idempotent across failures and retries."""

import fcntl
import pickle
import re
import sys
import time
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

import geomerge as gm
from geomerge import (
    Matching,
    RemoteLoad,
    Rule,
    Sending,
    TableStore,
    Unacknowledged,
    open_target,
)
from geomerge.jobs.mirror import DIFFERENCES_TABLE, audit_deliveries, mirror_layer
from geomerge.sinks.outbox import CALLS, NOT_ATTEMPTED
from tests.support import make_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT = pa.struct(
    {"x": pa.float64(), "y": pa.float64(), "z": pa.float64(), "srid": pa.int32()}
)
SCHEMA = pa.schema({"oid": pa.int64(), "geom": POINT, "hit": pa.int64()})
RULE = Rule("ADD OR EDIT", "+hit")
SENDING = Sending(call_size=2, attempts=3, first_wait_s=0, calls_per_wave=2)


@dataclass(frozen=True)
class FileLayer:
    """File-backed fake of a remote layer that records the oids fetched and the calls received."""

    path: Path
    silent_on: str | None = None
    largest: int = 10**6
    is_down: bool = False
    editable: bool = True
    geometry_type: str = "POINT"

    @contextmanager
    def opened(self):
        with self.path.open("r+b") as file:
            fcntl.flock(file, fcntl.LOCK_EX)
            yield (state := pickle.load(file))
            file.seek(0)
            pickle.dump(state, file)

    def __getitem__(self, name: str):
        with self.opened() as state:
            return (
                {oid: row["hit"] for oid, row in state["rows"].items()}
                if name == "hits"
                else state[name]
            )

    def describe(self):
        oids = range(min(self["rows"], default=0), max(self["rows"], default=-1) + 1)
        return gm.Description(SCHEMA, oids, gm.WGS84, self.editable, self.geometry_type)

    def fetch(self, oids, boxes):
        def is_in_bounds(x, y, **_) -> bool:
            return boxes is None or any(
                x is not None and w <= x <= e and s <= y <= n for w, e, s, n in boxes
            )

        if self.is_down:
            raise ConnectionError("down")
        with self.opened() as state:
            rows = [
                row
                for oid, row in state["rows"].items()
                if oid in oids and is_in_bounds(**row["geom"])
            ]
            state["fetched"] += [row["oid"] for row in rows]
        return [pa.RecordBatch.from_pylist(rows, SCHEMA)]

    def send(self, call_id, edits):
        rows = edits.to_pylist()
        with self.opened() as state:
            state["rows"] |= {
                row["oid"]: row for row in rows if (row["hit"] or 0) <= self.largest
            }
            state["calls"].append((call_id, str(rows)))
            state["times"].append(time.monotonic())
        if self.silent_on in (call_id, "all"):
            raise TimeoutError(call_id)
        return [
            None if (row["hit"] or 0) <= self.largest else "too large" for row in rows
        ]


@pytest.fixture
def layer(tmp_path) -> FileLayer:
    """Zero-hit features on the equator at longitudes 81 to 180 (oid = longitude), plus oid 80 with a null x."""
    rows = {
        oid: {"oid": oid, "geom": {"x": oid if oid > 80 else None, "y": 0}, "hit": 0}
        for oid in range(80, 181)
    }
    (path := tmp_path / "layer").write_bytes(
        pickle.dumps({"rows": rows, "fetched": [], "calls": [], "times": []})
    )
    return FileLayer(path)


@pytest.fixture
def store(spark, new_output):
    return TableStore(spark, new_output())


def load(target: FileLayer, store: TableStore, *bodies: str):
    rows = [
        (payload_id, 1, body.encode())
        for payload_id, body in enumerate(bodies, start=1)
    ]
    payloads = make_df(
        store.spark, rows, "payload_id bigint, feed_id bigint, body binary"
    )
    feed = gm.single_feed(store.spark, "CSV", "longitude;latitude;hit")
    return RemoteLoad(target, store, SENDING).load_payloads(payloads, feed, RULE)


def read_reasons(
    store: TableStore, table: str = "statuses", key: str = "payload_id"
) -> list[tuple]:
    return sorted(store.latest().read(table).select(key, "reason").collect())


def counted(layer: FileLayer) -> dict[int, int]:
    return {oid: hit for oid, hit in layer["hits"].items() if hit}


def test_scan_partitions_by_oid_range_and_pushes_down_filters(spark, layer):
    features = (target := open_target(spark, layer, partitions=7)).features
    rows = features.selectExpr("oid", "spark_partition_id() AS task").collect()
    assert (
        sorted(row.oid for row in rows) == list(range(80, 181))
        and len({row.task for row in rows}) == 7
    )
    assert (
        target.where("oid > 179").count() == 1
        and target.where("oid > 500").count() == 0
    )
    assert [row.oid for row in gm.features_within(target, 100, 0, 1000).collect()] == [
        100
    ]
    assert sorted(layer["fetched"][101:]) == [100, 179, 180]
    assert (features.where("oid > 179").count(), features.count()) == (1, 101)


def test_load_fetches_only_nearby_features_and_preserves_external_edits(layer, store):
    first_payload = "90;0;1\n-180;0;2\n5;5;3"
    load(layer, store, first_payload)
    assert sorted(layer["fetched"]) == [90, 180] and counted(layer) == {
        90: 1,
        180: 2,
        181: 3,
    }
    with layer.opened() as state:
        state["rows"][90]["hit"] += 100
        del state["rows"][181]
    load(layer, store, first_payload, "90;0;1\n5;5;7")
    assert counted(layer) == {90: 102, 180: 2, 182: 7} and read_reasons(store) == [
        (1, None),
        (2, None),
    ]


def test_rerun_resends_only_unacknowledged_calls_with_original_values(layer, store):
    queue = ["\n".join(f"{x};0;{x}" for x in [*range(100, 108), 7]), "100;0;bad"]
    with pytest.raises(Unacknowledged):
        load(replace(layer, silent_on="delivery-1-call-3"), store, *queue)
    assert read_reasons(store) == [(2, "value")]

    version = load(layer, store, *queue, "104;0;1")
    assert counted(layer) == {x: x + (x == 104) for x in range(100, 108)} | {181: 7}
    attempts = {
        call_id.removeprefix("delivery-"): count
        for (call_id, _), count in Counter(layer["calls"]).items()
    }
    assert attempts == {
        "1-call-1": 1,
        "1-call-2": 1,
        "1-call-3": 4,
        "1-call-4": 1,
        "1-call-5": 1,
        "2-call-1": 1,
    }
    assert read_reasons(store) == [(1, None), (2, "value"), (3, None)] and read_reasons(
        store, "rejected"
    ) == [(2, "value")]
    assert load(layer, store, *queue).number == version.number and len(
        layer["calls"]
    ) == sum(attempts.values())


def test_crash_before_committing_responses_does_not_double_count(
    layer, store, monkeypatch
):
    publish = TableStore.publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            TableStore,
            "publish",
            lambda *args: 1 / 0 if "calls" in args[2].writes else publish(*args),
        )
        load(layer, store, "90;0;1\n5;5;3")
    load(layer, store, "90;0;1\n5;5;3")
    assert (
        counted(layer) == {90: 1, 181: 3}
        and len(layer["calls"]) == 2
        and read_reasons(store) == [(1, None)]
    )


def test_rejected_edit_fails_all_contributing_uploads(spark, layer, store):
    rows = [
        (1, 1, "90", "0", "6"),
        (2, 2, "90", "0", "6"),
        (3, 2, "91", "0", "1"),
        (4, 3, "92", "0", "1"),
    ]
    records = make_df(
        spark,
        rows,
        "seq bigint, upload_id bigint, longitude string, latitude string, hit string",
    )
    RemoteLoad(replace(layer, largest=10), store).load_uploads(
        records, RULE, Matching(visibility="snapshot")
    )
    assert counted(layer) == {91: 1, 92: 1}
    assert read_reasons(store, "upload_statuses", "upload_id") == [
        (1, "write"),
        (2, "write"),
        (3, None),
    ]
    assert read_reasons(store, "rejected_records", "seq") == [
        (1, "write"),
        (2, "write"),
        (3, "write"),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", ["10485760", "64"], ids=["broadcast", "shuffled"]
)
def test_uploads_are_scanned_once_to_parse_and_once_to_write_rejected_records(
    spark, layer, store, settings, new_output, run_plans, broadcast_bytes
):
    # Synthetic edge cases: a duplicate row, a null hit, a malformed hit, a missing longitude and a null upload_id.
    rows = [
        (1, 1, "90", "2"),
        (1, 1, "90", "2"),
        (2, 1, "5", None),
        (3, 2, "91", "1"),
        (4, 2, "92", "bad"),
    ]
    rows += [(5, 3, None, "1"), (6, None, "93", "7")]
    records = make_df(
        spark, rows, "seq bigint, upload_id bigint, longitude string, hit string"
    )
    records.selectExpr("*", "'0' AS latitude").write.parquet(path := new_output())
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})

    version = RemoteLoad(layer, store).load_uploads(
        spark.read.parquet(path), RULE, Matching(visibility="snapshot")
    )

    scans = [
        plan
        for plan in run_plans
        if re.search(r"FileScan parquet \[[^]]*(longitude|\bupload_id#\w+])", plan)
    ]
    statuses = (
        version.read("upload_statuses")
        .select("upload_id", "reason", "records", "first_bad_seq")
        .collect()
    )
    expected = [
        (1, None, 3, None),
        (2, "hit", 2, 4),
        (3, "missing", 1, 5),
        (None, None, 1, None),
    ]
    assert Counter(statuses) == Counter(expected)
    rejected = (
        version.read("rejected_records")
        .select("seq", "longitude", "hit", "reason")
        .collect()
    )
    assert sorted(rejected) == [
        (3, "91", "1", "hit"),
        (4, "92", "bad", "hit"),
        (5, None, "1", "missing"),
    ]
    assert counted(layer) == {90: 4, 93: 7} and layer["hits"][181] is None
    assert len(scans) == 2


@pytest.mark.parametrize(
    ("fault", "error"),
    [
        ({"editable": False}, ValueError),
        ({"geometry_type": "POLYGON"}, ValueError),
        ({"is_down": True}, PythonException),
    ],
)
def test_nothing_is_sent_to_invalid_or_unavailable_target(layer, store, fault, error):
    with pytest.raises(error):
        load(replace(layer, **fault), store, "90;0;1")
    assert not layer["calls"] and store.latest().number == 0


def make_local_layer(
    spark, hit_expr: str = "0", oids: range = range(81, 181)
) -> gm.Layer:
    geom_expr = (
        "struct(double(id) AS x, 0D AS y, double(NULL) AS z, int(NULL) AS srid) AS geom"
    )
    return gm.Layer(
        spark.range(oids.start, oids.stop).selectExpr(
            "id AS oid", geom_expr, f"bigint({hit_expr}) AS hit"
        )
    )


def test_mirror_sends_only_differences_and_converges_after_failure(spark, layer, store):
    first = make_local_layer(spark, "if(id < 86, 1, 0)")
    with pytest.raises(Unacknowledged):
        mirror_layer(
            first, replace(layer, silent_on="delivery-1-call-2"), store, SENDING
        )
    with pytest.raises(ValueError, match="open one"):
        audit_deliveries(layer, store)

    second = make_local_layer(
        spark, "CASE WHEN id < 85 THEN 1 WHEN id <> 90 THEN 0 END", range(81, 182)
    )
    differences = (
        mirror_layer(second, layer, store, SENDING).read(DIFFERENCES_TABLE).collect()
    )
    updates = [(85, "updated", "hit"), (90, "updated", "hit")]
    assert sorted(differences) == [
        (80, "surplus", None),
        *updates,
        (181, "inserted", None),
    ]
    assert layer["hits"] == {
        80: 0,
        **dict(second.features.select("oid", "hit").collect()),
    }

    calls = layer["calls"]
    assert mirror_layer(second, layer, store, SENDING).read(
        DIFFERENCES_TABLE
    ).collect() == [(80, "surplus", None)]
    assert layer["calls"] == calls


def test_mirror_preserves_target_only_columns(spark, layer, store):
    points = make_local_layer(spark, oids=range(79, 82)).features.selectExpr(
        "oid", "geom", "'ours' AS remark"
    )
    mirror_layer(gm.Layer(points), layer, store)
    assert [
        (layer["rows"][oid]["geom"]["x"], layer["hits"][oid]) for oid in (79, 80)
    ] == [(79, None), (80, 0)]
    for source, target in [
        (gm.Layer(points, None), layer),
        (gm.Layer(points), replace(layer, editable=False)),
    ]:
        with pytest.raises(ValueError, match="editable layer of points"):
            mirror_layer(source, target, store)


def test_audit_reconciles_target_with_latest_accepted_edits(spark, layer, store):
    mirror_layer(make_local_layer(spark, "if(id < 85, 1, 0)"), layer, store)
    mirror_layer(
        make_local_layer(spark, "if(id = 81, 2, 9)", range(81, 83)),
        replace(layer, largest=5),
        store,
    )
    with layer.opened() as state:
        state["rows"][83]["hit"] = state["rows"][99]["hit"] = 7
        del state["rows"][84], state["fetched"][:]
    actual = (
        audit_deliveries(layer, store)
        .selectExpr("oid", "delivery_no", "state", "sent.hit", "held.hit")
        .collect()
    )
    intact = [(81, 2, "intact", None, None), (82, 1, "intact", None, None)]
    assert sorted(actual) == [
        *intact,
        (83, 1, "updated", 1, 7),
        (84, 1, "removed", 1, None),
    ]
    assert sorted(layer["fetched"]) == [81, 82, 83]


def test_timeouts_trip_circuit_breaker_and_calls_are_rate_limited(spark, layer, store):
    source = make_local_layer(spark, "1")
    sending = Sending(
        call_size=20,
        attempts=2,
        first_wait_s=0,
        senders=1,
        calls_per_second=2,
        give_up_after=2,
    )
    with pytest.raises(Unacknowledged, match="TimeoutError"):
        mirror_layer(source, replace(layer, silent_on="all"), store, sending)
    calls = store.latest().read(CALLS).collect()
    assert Counter(
        (call.attempts, call.failure == NOT_ATTEMPTED) for call in calls
    ) == {(2, False): 2, (0, True): 3}
    assert len(layer["calls"]) == 4

    mirror_layer(source, layer, store, sending)
    assert len(layer["calls"]) == 4 + 5 and sum(layer["hits"].values()) == 100
    assert layer["times"][-1] - layer["times"][4] > 1.5
