"""Tests that edits are delivered to an external target in size-limited, idempotent calls."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from geomerge import TableStore
from geomerge.catalog.schemas import LAYER_KEY_COLUMNS
from geomerge.jobs.remote import append_to_layers
from geomerge.sinks.delivery import FolderTarget, deliver
from tests.support import make_df

COUNTERS = {1: 5, 2: 2**31, 3: -(2**31), 4: 2**31 - 1, 5: -(2**31) - 1, 6: 0, 7: 1}


@pytest.fixture
def edits(spark):
    return make_df(spark, COUNTERS.items(), "oid bigint, hit bigint")


def test_delivery_isolates_rejected_edits_and_is_idempotent(
    spark, edits, tmp_path_factory, new_output
):
    target = FolderTarget(str(tmp_path_factory.mktemp("target")))
    for _ in range(2):
        results = deliver(edits, target, TableStore(spark, new_output()), call_size=3)
    assert sorted(
        row["count"] for row in results.groupBy("call_id").count().collect()
    ) == [1, 3, 3]
    assert dict(results.where("NOT accepted").select("oid", "error").collect()) == {
        2: "overflow",
        5: "overflow",
    }
    assert dict(target.read(spark, edits.schema).collect()) == {
        oid: COUNTERS[oid] for oid in (1, 3, 4, 6, 7)
    }
    assert spark.read.parquet(target.path).count() == 5


def test_folder_target_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['geomerge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(FolderTarget("/target")),
        check=True,
    )


def test_delivery_supports_custom_target(spark, edits, new_output):
    class EvenOidTarget:
        def send(self, call_id, edits):
            return ["odd" if oid % 2 else None for oid in edits["oid"].to_pylist()]

    results = deliver(edits, EvenOidTarget(), TableStore(spark, new_output()))
    assert sorted(row.oid for row in results.where("accepted").collect()) == [2, 4, 6]


def test_unreachable_target_fails_job(spark, edits, new_output):
    store = TableStore(spark, new_output())
    with pytest.raises(PythonException):
        deliver(edits, FolderTarget(new_output()), store)
    assert store.latest().number == 0


def test_call_size_must_be_positive(spark, edits, new_output):
    with pytest.raises(ValueError):
        deliver(
            edits,
            FolderTarget(new_output()),
            TableStore(spark, new_output()),
            call_size=0,
        )


def test_uploads_use_target_layer_schema_and_batch_size(spark, new_output):
    address_ddl = ", ".join(
        f"{name} string" for name in (*LAYER_KEY_COLUMNS, "resource")
    )
    targets = make_df(
        spark,
        [
            (1, "ok", 2, [("hit", "INTEGER")]),
            (2, "ok", 5, [("hit", "TEXT")]),
            (3, "read_only", 5, []),
        ],
        f"target_id bigint, status string, batch_size int, fields array<struct<name: string, type: string>>, {address_ddl}",
    )
    hits = [(1, "1"), (1, "2"), (1, "3"), (2, "many"), (3, "many"), (4, "1"), (5, "1")]
    rows = [
        (seq, upload_id, "1", "2", hit) for seq, (upload_id, hit) in enumerate(hits)
    ]
    records = make_df(
        spark,
        rows,
        "seq bigint, upload_id bigint, latitude string, longitude string, hit string",
    )
    assignments = make_df(
        spark, [(1, 1), (2, 1), (3, 2), (4, 3)], "upload_id bigint, target_id bigint"
    )
    version = append_to_layers(
        records, assignments, targets, TableStore(spark, new_output()), ["hit"]
    )

    reasons = dict(
        version.read("upload_statuses").select("upload_id", "reason").collect()
    )
    assert reasons == {1: None, 2: "value", 3: None, 4: "read_only", 5: "no_target"}
    value_exprs = "attributes[0].integer", "attributes[0].text"
    features = version.read("features").selectExpr("upload_id", "call_no", *value_exprs)
    assert sorted(features.collect()) == [
        (1, 0, 1, None),
        (1, 0, 2, None),
        (1, 1, 3, None),
        (3, 0, None, "many"),
    ]


def test_only_multi_call_uploads_are_checkpointed(spark, new_output, monkeypatch):
    address_ddl = ", ".join(
        f"{name} string" for name in (*LAYER_KEY_COLUMNS, "resource")
    )
    targets = make_df(
        spark,
        [
            (i, "ok", 100, [("hit", field_type)])
            for i, field_type in enumerate(["INTEGER", "DOUBLE", "DATE", "TEXT"])
        ],
        f"target_id bigint, status string, batch_size int, fields array<struct<name: string, type: string>>, {address_ddl}",
    )
    hit_expr = "CASE WHEN id % 100 > 6 THEN '1.0' WHEN id % 100 > 2 THEN '1' END"
    field_exprs = "'1' AS latitude", "'2' AS longitude", f"{hit_expr} AS hit"
    records = spark.range(401).selectExpr(
        "id AS seq", "least(id DIV 100, 3) AS upload_id", *field_exprs
    )
    df_class = type(records)
    checkpointed = []
    checkpoint = type(records).checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed.append(result := checkpoint(df)) or result,
    )
    assignments = spark.range(4).selectExpr("id AS upload_id", "id AS target_id")
    version = append_to_layers(
        records, assignments, targets, TableStore(spark, new_output()), ["hit"]
    )

    calls = version.read("features").groupBy("upload_id", "call_no").count()
    assert sorted(calls.collect()) == [(1, 0, 100), (3, 0, 100), (3, 1, 1)]
    rejected = (
        version.read("rejected_records")
        .groupBy("upload_id", "reason", "first_bad_seq")
        .count()
    )
    assert sorted(rejected.collect()) == [(0, "value", 7, 100), (2, "value", 203, 100)]
    assert max(df.count() for df in checkpointed) == 101
