"""Tests that versions are committed atomically and concurrent writers do not lose updates."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from geomerge import (
    Matching,
    QueueLoad,
    Rule,
    TableStore,
    load_payloads,
    publish_layer,
    read_layer,
    store_with_layer,
)
from geomerge.plans.concurrency import run_concurrently
from geomerge.sinks.store import Change, WriteConflictError, Write
from geomerge.sources.layers import open_places
from geomerge.sources.payloads import single_feed
from tests.support import make_df, make_layer


@pytest.fixture
def store(spark, new_output):
    return TableStore(spark, new_output())


def make_payloads_df(spark, *payloads):
    return make_df(
        spark,
        [(payload_id, 1, body.encode()) for payload_id, body in payloads],
        "payload_id bigint, feed_id bigint, body binary",
    )


def make_counter_load(spark, *payloads) -> QueueLoad:
    return QueueLoad(
        make_payloads_df(spark, *payloads),
        single_feed(spark, "CSV", "latitude;longitude;hit"),
        Rule("ADD OR EDIT", "+hit"),
    )


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.replace(a=spark.range(1), b=spark.range(1))
    with pytest.raises(PySparkException):
        store.replace(
            a=spark.range(5), b=spark.range(5).selectExpr("1 / (id - 3) AS id")
        )
    assert store.latest().number == 1
    assert store.latest().read("a").count() == 1


def test_earlier_versions_stay_readable(spark, store):
    for num_rows in range(1, 6):
        store.replace(numbers=spark.range(num_rows))
    assert store.latest().number == 5
    assert [store.version(number).read("numbers").count() for number in (1, 3, 5)] == [
        1,
        3,
        5,
    ]


def test_publish_from_stale_version_raises_write_conflict(spark, store):
    base = store.latest()
    store.publish(base, Change({"numbers": Write(spark.range(1))}))
    with pytest.raises(WriteConflictError):
        store.publish(base, Change({"numbers": Write(spark.range(2))}))
    assert store.latest().read("numbers").count() == 1
    assert len(list(Path(store.path.removeprefix("file:"), "data").iterdir())) == 1


def test_concurrent_updates_are_all_applied(spark, store):
    def increment_counter():
        for _ in range(5):
            store.update(
                lambda base: Change({}, {"count": base.notes.get("count", 0) + 1})
            )

    run_concurrently(spark, [increment_counter] * 6)
    assert store.latest().notes == {"count": 30}


def test_write_overwrites_only_specified_partitions(spark, store):
    batches = [
        ([("a:1", 1), ("b/2", 1), ("c", 1)], []),
        ([("a:1", 2)], []),
        ([("b/2", 3)], ["b/2", "c"]),
    ]
    for rows, replaces in batches:
        write = Write(
            make_df(spark, rows, "key string, value int"),
            partition_by="key",
            replaces=replaces,
        )
        version = store.update(lambda _: Change({"table": write}))
    assert sorted(version.read("table").collect()) == [
        ("a:1", 1),
        ("a:1", 2),
        ("b/2", 3),
    ]
    assert version.partitions("table") == {"a:1", "b/2"}
    assert len(version.read("table", ["b/2"]).inputFiles()) == 1
    assert version.read("table", ["c"]).collect() == []


def test_success_statuses_stay_consistent_with_layer_edits(spark, store):
    layer = make_layer(spark, [(1, 0, 0, "known", 0)])
    first = (1, "0;0;1")
    second = (2, "0;0;10")

    def prepare_load(target_layer, payload):
        queue_load = make_counter_load(spark, payload)
        return load_payloads(
            target_layer, queue_load.payloads, queue_load.feeds, Rule("EDIT", "+hit")
        )

    def read_hit_and_payload_ids():
        version = store.latest()
        return read_layer(version).features.first().hit, sorted(
            row[0] for row in version.read("statuses").collect()
        )

    for prepared in [prepare_load(layer, first)] * 2:
        prepared.publish(store)
        assert read_hit_and_payload_ids() == (1, [1])
    prepare_load(layer, second).publish(store)
    assert read_hit_and_payload_ids() == (10, [2])

    incremental_load = prepare_load(read_layer(store.latest()), first)
    incremental_load.publish(store)
    with pytest.raises(WriteConflictError):
        incremental_load.publish(store)
    make_counter_load(spark, first, second).run(store)
    assert read_hit_and_payload_ids() == (11, [1, 2])


def test_load_matches_across_area_boundaries_and_rewrites_only_affected_areas(
    spark, store
):
    points = [(179.9999, 0.0), (29.99999, 29.99999), (100.0, 89.99999), (-100.0, -50.0)]
    before = publish_layer(
        store,
        make_layer(spark, [(oid, *point, "", 0) for oid, point in enumerate(points)]),
        30,
    )
    load = make_counter_load(
        spark, (1, "-0.00001;-180;1\n30;30;2\n89.99999;-80;3\n60;60;4")
    )
    load.matching = Matching(20)
    after = load.run(store)
    assert dict(read_layer(after).features.select("oid", "hit").collect()) == {
        0: 1,
        1: 2,
        2: 3,
        3: 0,
        4: 4,
    }
    assert (
        read_layer(after, "-4:-2").features.inputFiles()
        == read_layer(before, "-4:-2").features.inputFiles()
    )
    assert (after.notes["features"], after.notes["last_oid"]) == (5, 4)


def test_search_in_one_area_excludes_other_areas(spark, store):
    area = read_layer(
        publish_layer(store, make_layer(spark, [(1, 1, 1), (2, 31, 1)]), 30), "0:0"
    )
    nearby = area.around(
        make_df(spark, [(1, 1), (31, 1)], "x double, y double"), 10, area.metric
    )
    assert nearby.features.select("oid").collect() == [(1,)]


def test_oversized_layer_is_repartitioned_by_area(spark, store, monkeypatch):
    monkeypatch.setattr("geomerge.sinks.layers.FEATURES_PER_AREA", 20)
    publish_layer(store, make_layer(spark, [(oid, oid, 0, "", 0) for oid in range(40)]))
    for payload_id in (1, 2):
        version = make_counter_load(spark, (payload_id, "0;3;1")).run(store)
    assert len(version.partitions("layer")) > 1 and not read_layer(version).is_outgrown
    assert version.read("layer").selectExpr("count(*)", "sum(hit)").first() == (40, 2)


def test_layer_round_trips_and_is_readable_by_area(spark, store, awkward_dir):
    places = open_places(spark, awkward_dir)
    version = publish_layer(store, places, area_side=30)
    stored = read_layer(version).features
    assert stored.schema == places.schema
    assert (
        stored.exceptAll(places.features).isEmpty()
        and places.features.exceptAll(stored).isEmpty()
    )

    area = read_layer(version, "0:1").features
    assert (
        area.count()
        == places.features.where(
            "geom.x >= 0 AND geom.x < 30 AND geom.y >= 30 AND geom.y < 60"
        ).count()
        > 0
    )
    assert len({file.rsplit("/", 1)[0] for file in area.inputFiles()}) == 1


def test_concurrent_upserts_insert_new_feature_only_once(spark, new_output):
    store = store_with_layer(new_output(), make_layer(spark, [(1, 0, 0, "known", 0)]))
    loads = [
        make_counter_load(spark, (payload_id, "0;0;1\n5;5;10"))
        for payload_id in (1, 2, 2)
    ]
    run_concurrently(spark, [partial(load.run, store) for load in loads])
    versions = [store.version(number) for number in range(1, store.latest().number + 1)]
    counters = [
        dict(read_layer(version).features.select("oid", "hit").collect())
        for version in versions
    ]
    assert counters == [{1: 0}, {1: 1, 2: 10}, {1: 2, 2: 20}]


def test_load_can_be_retried_after_crash_before_commit(spark, store, monkeypatch):
    publish_layer(store, make_layer(spark, [(1, 0, 0, "known", 0)]), area_side=30)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("geomerge.files.Folder.rename", lambda *_: 1 / 0)
        make_counter_load(spark, (1, "0;0;1\n45;45;1")).run(store)
    version = make_counter_load(spark, (1, "0;0;1\n45;45;1")).run(store)
    assert [
        read_layer(version, area).features.select("oid", "hit").collect()
        for area in ("0:0", "1:1")
    ] == [
        [(1, 1)],
        [(2, 1)],
    ]
