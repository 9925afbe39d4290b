"""Tests that rerunning a backfill processes exactly the rows added since the previous run."""

from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from geomerge import Matching, Rule, TableStore
from geomerge.cli import JOBS
from geomerge.hits import PLACE_RADIUS
from geomerge.plans.concurrency import run_concurrently
from geomerge.sinks.store import Change, Write
from geomerge.sources.layers import open_places
from geomerge.sources.replay import Replay
from geomerge.sources.tables import SCHEMAS, read_table
from geomerge.streaming import (
    final_tables_sql,
    hit_monitors,
    inventory,
    load_monitor,
    loads,
)
from geomerge.streaming.runner import await_final_version, start
from tests.support import assert_same_rows, collect_dicts, run_sql

STREAMED_TABLES = (
    "payloads",
    "hit_records",
    "survey_records",
    "load_log",
    "catalog_docs",
)


def write_data_subset(source_dir: str, target_dir: Path, id_filter) -> str:
    """Copy a data directory, filtering the streamed tables to the rows whose ids pass ``id_filter``."""
    target_dir.mkdir()
    for file in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            (
                table.filter(id_filter(table[0]))
                if file.stem in STREAMED_TABLES
                else table
            ),
            target_dir / file.name,
        )
    return str(target_dir)


def in_first_half(ids):
    return pc.less(ids, ids.sort()[len(ids) // 2])


def assert_incremental_matches_full_run(
    spark, job_names, subset_dir: str, full_dir: str, new_output
) -> None:
    def check(name):
        JOBS[name](spark, subset_dir, output := new_output())
        assert_same_rows(
            JOBS[name](spark, full_dir, output),
            collect_dicts(JOBS[name](spark, full_dir)),
        )

    run_concurrently(spark, [partial(check, name) for name in job_names])


def append(batch, _):
    return Change({"ids": Write(batch)})


def test_incremental_backfill_matches_full_run(
    spark, awkward_dir, tmp_path, new_output
):
    early_dir = write_data_subset(awkward_dir, tmp_path / "early", in_first_half)
    stream_jobs = [name for name in JOBS if name.startswith("stream_")]
    assert len(stream_jobs) == 9
    assert_incremental_matches_full_run(
        spark, stream_jobs, early_dir, awkward_dir, new_output
    )


def test_idempotent_jobs_load_late_rows(spark, awkward_dir, tmp_path, new_output):
    sparse_dir = write_data_subset(
        awkward_dir, tmp_path / "gappy", lambda ids: ids.to_numpy() % 3 > 0
    )
    stream_jobs = ["stream_ingest", "stream_feed_throughput", "stream_layer_inventory"]
    assert_incremental_matches_full_run(
        spark, stream_jobs, sparse_dir, awkward_dir, new_output
    )


def test_non_idempotent_job_rejects_late_rows(spark, new_output):
    store = TableStore(spark, new_output())
    start(Replay(spark.range(10).where("id <> 4"), "id"), store, "ids", append)
    with pytest.raises(
        ValueError, match="has taken 9 rows up to id 9, but the table now has 10"
    ):
        start(Replay(spark.range(20), "id"), store, "ids", append)
    assert store.latest().read("ids").count() == 9


def test_backfill_handles_empty_table_and_ids_beyond_double_precision(
    spark, new_output
):
    store = TableStore(spark, new_output())
    first_id = 2**62 + 1
    for row_count in (0, 5, 5, 12):
        start(
            Replay(spark.range(first_id, first_id + row_count), "id"),
            store,
            "ids",
            append,
        )
        assert sorted(
            row.id - first_id for row in store.latest().read("ids").collect()
        ) == list(range(row_count))


@pytest.mark.parametrize("is_ordered", [True, False])
def test_batches_scan_table_about_once_in_total(spark, new_output, is_ordered):
    ids = spark.range(0, 2400, 1, 8).selectExpr("nullif(id, 0) AS id")
    (ids if is_ordered else ids.repartition(8, "id")).write.parquet(
        path := new_output()
    )
    table = spark.read.parquet(path)
    spans = list(Replay(table, "id", batches=6).spans())
    batches = [[row.id or 0 for row in span.rows.collect()] for span in spans]
    assert [(len(batch), max(batch)) for batch in batches] == [
        (span.size, span.end) for span in spans
    ]
    assert [value for batch in batches for value in sorted(batch)] == list(range(2400))

    files = spans[0].rows.inputFiles()
    assert (set(files) == set(table.inputFiles())) == is_ordered
    file_ids = [
        pq.read_table(file.removeprefix("file:"))["id"].fill_null(0).to_pylist()
        for file in files
    ]
    scanned = (
        vals
        for vals in file_ids
        for batch in batches
        if min(vals) <= max(batch) and min(batch) <= max(vals)
    )
    assert sum(map(len, scanned)) < 2 * 2400


def test_live_stream_resumes_from_backfill(spark, awkward_dir, tmp_path, new_output):
    early_dir = write_data_subset(awkward_dir, tmp_path / "early", in_first_half)
    late_dir = write_data_subset(
        awkward_dir, tmp_path / "late", lambda ids: pc.invert(in_first_half(ids))
    )
    payloads, hits, readings, log, pages = (
        spark.readStream.schema(SCHEMAS[table]).parquet(
            late_dir, pathGlobFilter=f"{table}.parquet"
        )
        for table in STREAMED_TABLES
    )
    start_load = partial(
        loads.start_payload_load, payloads, read_table(spark, awkward_dir, "feeds")
    )

    def bind_monitor(job):
        return partial(job, hits, open_places(spark, awkward_dir))

    def check(name, expected_sql, start_stream):
        JOBS[name](spark, early_dir, output := new_output())
        await_final_version(start_stream(store := TableStore(spark, output)), store)
        expected = (
            run_sql(awkward_dir, expected_sql)
            if expected_sql
            else collect_dicts(JOBS[name](spark, awkward_dir))
        )
        # With no new rows to process, the backfill just returns the stored result.
        assert_same_rows(JOBS[name](spark, early_dir, output), expected)

    sql = final_tables_sql
    cases = [
        ("stream_ingest", None, partial(start_load, rule=Rule("ADD"))),
        (
            "stream_merge",
            None,
            partial(
                start_load,
                rule=Rule("ADD OR EDIT", "+hit;name"),
                matching=Matching(PLACE_RADIUS),
            ),
        ),
        (
            "stream_update_stock",
            sql.STOCK_PER_ASSET,
            partial(
                loads.start_record_load, readings, rule=Rule("EDIT", "-stock;volume")
            ),
        ),
        (
            "stream_drop_resent",
            sql.FIRST_DELIVERIES,
            partial(loads.start_resend_filter, payloads),
        ),
        (
            "stream_hourly_place_hits",
            sql.HITS_PER_PLACE_AND_HOUR,
            bind_monitor(hit_monitors.start_hourly_hits),
        ),
        (
            "stream_unknown_locations",
            sql.UNKNOWN_POSITIONS,
            bind_monitor(hit_monitors.start_unknown_locations),
        ),
        (
            "stream_counter_alerts",
            sql.FIRST_THRESHOLD_CROSSINGS,
            bind_monitor(hit_monitors.start_counter_alerts),
        ),
        (
            "stream_feed_throughput",
            sql.LOADS_PER_FEED_AND_DAY,
            partial(load_monitor.start_feed_throughput, log),
        ),
        (
            "stream_layer_inventory",
            sql.CURRENT_REMOTE_LAYERS,
            partial(inventory.start_layer_inventory, pages),
        ),
    ]
    run_concurrently(spark, [partial(check, *case) for case in cases])


def test_stale_pages_in_live_stream_do_not_overwrite_backfill(
    spark, awkward_dir, new_output
):
    store = TableStore(spark, new_output())
    pages = read_table(spark, awkward_dir, "catalog_docs")
    is_newer = (
        pages.fetched_at
        >= pages.selectExpr("approx_percentile(fetched_at, 0.5)").first()[0]
    )
    inventory.start_layer_inventory(Replay(pages.where(is_newer), "doc_id"), store)
    pages.where(~is_newer).write.parquet(inbox := new_output())
    query = inventory.start_layer_inventory(
        spark.readStream.schema(SCHEMAS["catalog_docs"]).parquet(inbox), store
    )
    expected = run_sql(awkward_dir, final_tables_sql.CURRENT_REMOTE_LAYERS)
    assert_same_rows(
        inventory.read_inventory(await_final_version(query, store)), expected
    )
