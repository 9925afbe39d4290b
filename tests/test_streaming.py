"""Tests that streaming output is unaffected by batch boundaries, restarts and replayed batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geomerge import PayloadFolder, Rule, TableStore, read_layer, store_with_layer
from geomerge.operators.nearest import FeatureIndex
from geomerge.sinks.store import Change, Write
from geomerge.sources.layers import open_assets, open_places
from geomerge.sources.payloads import single_feed
from geomerge.sources.replay import Replay
from geomerge.sources.tables import SCHEMAS
from geomerge.streaming import (
    final_tables_sql,
    hit_monitors,
    inventory,
    load_monitor,
    loads,
)
from geomerge.streaming.runner import await_final_version, start
from tests.support import assert_same_rows, make_df, make_layer, run_sql


def delete_last_checkpoint_commit(store: TableStore) -> None:
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""
    [commits_dir] = Path(store.path.removeprefix("file:")).glob("streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.fixture
def with_crashes(spark, awkward_dir, tmp_path):
    """Return a function that streams a table to a job in two parts, with a restart and batch replay in between."""

    def run(table: str, store: TableStore, start_query, in_order: bool):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        rows = rows.sort_by(rows.column_names[0]) if in_order else rows
        input_dir = tmp_path / "inbox"
        split_index = random.Random(table).randrange(len(rows) // 3, len(rows) // 2)
        input_dir.mkdir()
        for index, part in enumerate([rows[:split_index], rows[split_index:]]):
            pq.write_table(part, input_dir / f"{index}.parquet")
            version = await_final_version(
                start_query(
                    spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
                ),
                store,
            )
            delete_last_checkpoint_commit(store)
        return version

    return run


@pytest.fixture
def store(spark, new_output):
    return TableStore(spark, new_output())


@pytest.mark.parametrize(
    ("job", "table", "statement", "in_order"),
    [
        (
            hit_monitors.start_hourly_hits,
            hit_monitors.HOURLY_HITS,
            final_tables_sql.HITS_PER_PLACE_AND_HOUR,
            False,
        ),
        (
            hit_monitors.start_counter_alerts,
            hit_monitors.ALERTS,
            final_tables_sql.FIRST_THRESHOLD_CROSSINGS,
            True,
        ),
    ],
    ids=["hourly", "alerts"],
)
def test_hit_monitors_count_each_record_once(
    spark, awkward_dir, store, with_crashes, job, table, statement, in_order
):
    version = with_crashes(
        "hit_records",
        store,
        lambda hits_df: job(hits_df, open_places(spark, awkward_dir), store),
        in_order,
    )
    assert_same_rows(version.read(table), run_sql(awkward_dir, statement))


def test_unknown_locations_keep_latest_name_regardless_of_arrival_order(
    spark, awkward_dir, store, with_crashes
):
    places = open_places(spark, awkward_dir)
    version = with_crashes(
        "hit_records",
        store,
        lambda hits_df: hit_monitors.start_unknown_locations(hits_df, places, store),
        False,
    )
    assert_same_rows(
        hit_monitors.read_unknown_locations(version),
        run_sql(awkward_dir, final_tables_sql.UNKNOWN_POSITIONS),
    )


def test_monitor_reads_only_areas_near_its_records(
    spark, store, new_output, monkeypatch
):
    indexed_layers, build_index = [], FeatureIndex.of
    monkeypatch.setattr("geomerge.sinks.layers.FEATURES_PER_AREA", 20)
    monkeypatch.setattr(
        FeatureIndex,
        "of",
        lambda layer, radius: indexed_layers.append(layer)
        or build_index(layer, radius),
    )
    hits = [
        {"seq": seq, "latitude": "0", "longitude": x}
        for seq, x in enumerate(["-0.001", "3", "3.5"])
    ]
    make_df(spark, hits, SCHEMAS["hit_records"]).write.parquet(
        input_dir := new_output()
    )

    hits_df = spark.readStream.schema(SCHEMAS["hit_records"]).parquet(input_dir)
    places = make_layer(spark, [(oid, oid, 0) for oid in range(160)])
    version = await_final_version(
        hit_monitors.start_unknown_locations(hits_df, places, store), store
    )
    assert [
        row.longitude for row in hit_monitors.read_unknown_locations(version).collect()
    ] == [3.5]
    assert 0 < sum(layer.features.count() for layer in indexed_layers) < 40


def test_loads_are_deduplicated_across_batches(awkward_dir, store, with_crashes):
    version = with_crashes(
        "load_log",
        store,
        lambda log_df: load_monitor.start_feed_throughput(log_df, store),
        False,
    )
    assert_same_rows(
        version.read(load_monitor.DAILY_LOADS),
        run_sql(awkward_dir, final_tables_sql.LOADS_PER_FEED_AND_DAY),
    )


def test_stale_catalog_pages_do_not_restore_removed_layers(
    awkward_dir, store, with_crashes
):
    version = with_crashes(
        "catalog_docs",
        store,
        lambda docs_df: inventory.start_layer_inventory(docs_df, store),
        False,
    )
    assert_same_rows(
        inventory.read_inventory(version),
        run_sql(awkward_dir, final_tables_sql.CURRENT_REMOTE_LAYERS),
    )


def test_resent_payloads_are_deduplicated_across_restarts(
    awkward_dir, store, with_crashes
):
    version = with_crashes(
        "payloads",
        store,
        lambda payloads_df: loads.start_resend_filter(payloads_df, store),
        True,
    )
    first_deliveries_sql = f"SELECT DISTINCT * FROM payloads SEMI JOIN ({final_tables_sql.FIRST_DELIVERIES}) USING (payload_id)"
    expected = run_sql(awkward_dir, first_deliveries_sql)
    assert_same_rows(version.read(loads.PASSED).select(*expected[0]), expected)


def test_stock_is_subtracted_once_and_no_reading_is_lost(
    spark, awkward_dir, new_output, with_crashes
):
    store = store_with_layer(new_output(), open_assets(spark, awkward_dir))
    rule = Rule("EDIT", "-stock;volume")
    version = with_crashes(
        "survey_records",
        store,
        lambda readings_df: loads.start_record_load(readings_df, store, rule),
        True,
    )
    expected = run_sql(awkward_dir, final_tables_sql.STOCK_PER_ASSET)
    applied_count = sum(row.pop("updates") for row in expected)
    assert_same_rows(read_layer(version).features.select(*expected[0]), expected)
    assert (
        version.read("rejected_records").count()
        == len(run_sql(awkward_dir, "FROM survey_records")) - applied_count
    )


def test_watched_folder_loads_each_file_once(spark, tmp_path, new_output):
    input_dir = tmp_path / "inbox"
    store = store_with_layer(new_output(), make_layer(spark, []))
    input_dir.mkdir()
    folder = PayloadFolder(input_dir, feed_id=1, id_pattern=r"(\d+)")
    feed = single_feed(spark, "CSV", "latitude;longitude;hit")
    for new_files in [{1: "5;5;1", 2: "5;5;x"}, {3: ""}, {4: "5;5;10"}, {}]:
        for payload_id, text in new_files.items():
            (input_dir / f"{payload_id}.csv").write_text(text)
        version = await_final_version(
            loads.start_payload_load(folder, feed, store, Rule("ADD OR EDIT", "+hit")),
            store,
        )
    assert read_layer(version).features.select("oid", "hit").collect() == [(1, 11)]
    statuses = sorted(version.read("statuses").select("payload_id", "status").collect())
    assert statuses == [(1, "SUCCESS"), (2, "FAILED"), (3, "SUCCESS"), (4, "SUCCESS")]


def test_backfill_is_idempotent(spark, awkward_dir, new_output):
    output = new_output()
    counts = [
        loads.stream_drop_resent(spark, awkward_dir, output).count() for _ in range(2)
    ]
    assert counts[0] == counts[1]
    assert TableStore(spark, output).latest().number == 3


def test_backfill_keeps_no_copy_of_its_input(spark, awkward_dir, new_output):
    loads.stream_drop_resent(spark, awkward_dir, output := new_output())
    assert {path.name for path in Path(output).iterdir()} == {"data", "versions"}


def test_replay_delivers_all_rows_in_order(spark, store):
    batches = []
    replay = Replay(
        spark.range(1000).selectExpr("id * 617 % 1000 AS id"), "id", batches=4
    )
    start(
        replay,
        store,
        "ids",
        lambda batch_df, _: batches.append(
            sorted(row.id for row in batch_df.collect())
        ),
    )
    assert len(batches) == 4
    assert sum(batches, []) == list(range(1000))


def test_resumed_backfill_writes_each_row_exactly_once(spark, store):
    source_df = spark.range(200).selectExpr("nullif(id % 50, 7) AS id")

    def append_batch(batch_df, _):
        return Change({"ids": Write(batch_df)})

    with pytest.raises(ZeroDivisionError):
        start(
            Replay(source_df, "id", 4),
            store,
            "ids",
            lambda batch_df, base: (
                1 / 0 if base.number else append_batch(batch_df, base)
            ),
        )
    stored_df = await_final_version(
        start(Replay(source_df, "id", 2), store, "ids", append_batch), store
    ).read("ids")
    assert stored_df.orderBy("id").collect() == source_df.orderBy("id").collect()
