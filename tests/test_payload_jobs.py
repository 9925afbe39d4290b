"""Compare the jobs that read and load the payload queue with the pure-Python reference implementation."""

import time
from collections import Counter

import pytest

from geomerge import TableStore
from geomerge.jobs import payload_jobs
from geomerge.reports import payloads as reports
from geomerge.reports.load_log import load_throughput
from geomerge.sinks.delivery import FolderTarget
from geomerge.sources.tables import read_table
from geomerge.streaming.loads import stream_ingest, stream_merge
from tests.by_hand import (
    FIELDS,
    ReferenceLayer,
    SurveyPayload,
    csv_values,
    feed_rule,
    integer,
    json_objects,
    number,
    reference_places,
    read_payload_queue,
    scalar,
    summed,
    units,
)
from tests.support import assert_same_rows, collect_dicts, read_rows

PLACE_COLUMNS = (
    "origin",
    "origin_id",
    "record_no",
    "oid",
    "x",
    "y",
    "name",
    "hit",
    "score",
)


def read_payloads_of_type(folder, file_type):
    return [
        payload
        for payload in read_payload_queue(folder)
        if payload.feed.get("file_type") == file_type
    ]


def select_fields(raw_record):
    return {name: (raw_record or {}).get(name) for name in FIELDS}


def test_csv_lines_are_parsed_into_raw_records(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        expected = [
            {
                "payload_id": payload.id,
                "record_no": record_no,
                "is_short": raw_record is None,
                **select_fields(raw_record),
            }
            for payload in read_payloads_of_type(folder, "CSV")
            for record_no, raw_record in enumerate(payload.texts or [], start=1)
        ]
        assert_same_rows(reports.scan_csv(spark, folder), expected)


def test_csv_values_are_listed_by_line_and_column(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        expected = [
            dict(
                payload_id=payload.id,
                line_no=i,
                column_no=j,
                value=value,
                needs_quotes=bool(set(value) & set(';"')),
            )
            for payload in read_payloads_of_type(folder, "CSV")
            for i, line in enumerate(
                filter(
                    lambda line: line.strip(" \r"), (payload.text or "").split("\n")
                ),
                start=1,
            )
            for j, value in enumerate(csv_values(line), start=1)
        ]
        assert_same_rows(reports.scan_csv_quoted(spark, folder), expected)


def test_json_objects_are_parsed_into_raw_records(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        expected = [
            {
                "payload_id": payload.id,
                "record_no": record_no,
                "readable": payload.readable,
                **select_fields(raw_record),
            }
            for payload in read_payloads_of_type(folder, "JSON")
            for record_no, raw_record in (
                enumerate(payload.texts, start=1) if payload.readable else [(0, None)]
            )
        ]
        assert_same_rows(reports.scan_json(spark, folder), expected)


def test_payload_decoding_matches_python(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        expected = [
            {
                "payload_id": payload.id,
                "charset": payload.feed.get("charset"),
                "decoded": payload.text,
                "chars": None if payload.text is None else len(payload.text),
                "replaced": None if payload.text is None else payload.text.count("�"),
            }
            for payload in read_payload_queue(folder)
        ]
        assert_same_rows(reports.scan_encoded(spark, folder), expected)


def test_json_keys_are_profiled_per_feed(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        profile = {}
        for payload in read_payloads_of_type(folder, "JSON"):
            for item in json_objects(payload.text or "") or []:
                for key, value in item.items():
                    profile.setdefault(
                        (payload.feed["feed_id"], key, key in payload.names), Counter()
                    ).update(
                        objects=1,
                        nulls=int(value is None),
                        integers=int(integer(scalar(value)) is not None),
                        numbers=int(number(scalar(value)) is not None),
                    )
        expected = [
            {**dict(zip(("feed_id", "field_name", "listed"), key)), **counts}
            for key, counts in profile.items()
        ]
        assert_same_rows(reports.json_field_profile(spark, folder), expected)


def test_routing_assigns_status_and_preserves_payload_bytes(
    spark, on_all_tables, new_output
):
    @on_all_tables
    def check(folder):
        places = ReferenceLayer(read_rows(folder, "places"), 10)
        expected = []
        output = new_output()
        for payload in read_payload_queue(folder):
            reason, bad_records = payload.reason, []
            if reason == "value":
                bad_records = [record for record in payload.records if record["error"]]
            elif reason is None and payload.feed["operation"] == "EDIT":
                bad_records = [
                    record for record in payload.records if not places.nearest(record)
                ]
                reason = "unmatched" if bad_records else None
            expected.append(
                {
                    "payload_id": payload.id,
                    "feed_id": payload.row["feed_id"],
                    "status": "FAILED" if reason else "SUCCESS",
                    "reason": reason,
                    "records": len(payload.records) if payload.readable else None,
                    "first_bad_record": (
                        bad_records[0]["record_no"] if bad_records else None
                    ),
                }
            )
        assert_same_rows(payload_jobs.route_payloads(spark, folder, output), expected)
        queued_rows = [payload.row for payload in read_payload_queue(folder)]
        assert_same_rows(
            TableStore(spark, output).latest().read("payloads").select(*queued_rows[0]),
            queued_rows,
        )


def test_salvage_preserves_all_records_of_payloads_with_invalid_values(
    spark, on_all_tables, new_output
):
    @on_all_tables
    def check(folder):
        output = new_output()
        expected = [
            {
                "payload_id": payload.id,
                "record_no": record["record_no"],
                **select_fields(raw_record),
                "error": record["error"],
            }
            for payload in read_payload_queue(folder)
            if payload.reason == "value"
            for raw_record, record in zip(payload.texts, payload.records)
        ]
        assert_same_rows(
            payload_jobs.salvage_failed_payloads(spark, folder, output), expected
        )
        version = TableStore(spark, output).latest()
        assert_same_rows(
            version.read("quarantine"), [row for row in expected if row["error"]]
        )
        assert version.read("salvaged").count() == sum(
            row["error"] is None for row in expected
        )


def test_each_payload_is_loaded_with_its_feed_config(spark, on_all_tables, new_output):
    @on_all_tables
    def check(folder):
        places = ReferenceLayer(read_rows(folder, "places"), 10)
        failed = []
        loaded = []
        output = new_output()
        for payload in read_payload_queue(folder):
            rule = payload.reason is None and feed_rule(payload)
            (loaded if rule and places.load(payload.records, *rule) else failed).append(
                payload
            )
        assert_same_rows(
            payload_jobs.run_configured_feeds(spark, folder, output),
            places.rows(*PLACE_COLUMNS),
        )

        version = TableStore(spark, output).latest()
        passthrough_columns = ("oid", "created_at", "latitude")
        assert_same_rows(
            version.read("layer").select(*passthrough_columns),
            places.rows(*passthrough_columns),
        )
        assert {
            row["payload_id"]: row["status"]
            for row in collect_dicts(version.read("statuses"))
        } == {
            **{payload.id: "SUCCESS" for payload in loaded},
            **{payload.id: "FAILED" for payload in failed},
        }
        rejected_df = (
            version.read("rejected")
            .where("reason IS NOT NULL")
            .drop("reason", "first_bad_record")
        )
        assert_same_rows(rejected_df, [payload.row for payload in failed])
        assert version.summary["records"] == sum(
            len(payload.records) for payload in loaded
        )


def test_survey_feeds_use_per_feed_spatial_reference_radius_and_charset(
    spark, on_all_tables
):
    @on_all_tables
    def check(folder):
        assets = ReferenceLayer(read_rows(folder, "assets"), 0, units)
        attributes = {"name", "stock", "volume"}
        for payload in read_payload_queue(folder, "survey_", SurveyPayload):
            if payload.reason is None and (rule := feed_rule(payload)):
                assets.radius = (
                    10 if payload.feed["radius"] is None else payload.feed["radius"]
                )
                updates = [
                    entry for entry in rule[1] if entry.lstrip("+-") in attributes
                ]
                is_supported_crs = payload.feed["spatial_reference"] in (
                    None,
                    "Wgs84",
                    "WebMercator",
                )
                if (
                    is_supported_crs
                    and assets.radius >= 0
                    and (updates == rule[1] or not payload.feed["update_list"])
                ):
                    assets.load(payload.records, rule[0], updates)
        columns = (
            "origin",
            "origin_id",
            "record_no",
            "oid",
            "x",
            "y",
            "z",
            "name",
            "stock",
            "volume",
        )
        assert_same_rows(
            payload_jobs.run_survey_feeds(spark, folder), assets.rows(*columns)
        )


def test_load_log_is_compatible_with_reports(spark, on_all_tables, new_output):
    @on_all_tables
    def check(folder):
        places = ReferenceLayer(read_rows(folder, "places"), 10)
        totals_by_feed = Counter()
        expected = []
        output = new_output()
        for payload in read_payload_queue(folder):
            rule, applied_count = payload.reason is None and feed_rule(payload), None
            if rule and places.load(payload.records, *rule):
                is_summed = rule[0] != "ADD" and all(
                    entry[0] in "+-" for entry in rule[1]
                )
                applied_count = len(
                    summed(payload.records, []) if is_summed else payload.records
                )
            totals_by_feed[payload.row["feed_id"]] += applied_count or 0
            expected.append(
                {
                    "load_id": payload.id,
                    **{name: payload.row[name] for name in ("feed_id", "file_name")},
                    "operation": payload.feed.get("operation", ""),
                    "payload_bytes": len(payload.row["body"]),
                    "status": "FAILED" if applied_count is None else "SUCCESS",
                    "records": applied_count,
                    "total_records": totals_by_feed[payload.row["feed_id"]],
                }
            )
        start_time = time.monotonic()
        log_df = payload_jobs.log_feed_loads(spark, folder, output)
        elapsed_ms = 1000 * (time.monotonic() - start_time)
        durations = [row["duration_ms"] for row in collect_dicts(log_df)]
        assert min(durations) >= 0 and 0 < sum(durations) <= elapsed_ms
        assert_same_rows(
            payload_jobs.log_feed_loads(spark, folder, output).drop("duration_ms"),
            expected,
        )
        stored_log_df = TableStore(spark, output).latest().read("load_log")
        assert stored_log_df.dtypes == read_table(spark, folder, "load_log").dtypes
        assert load_throughput(spark, output).count() == sum(
            row["records"] is not None for row in expected
        )


def test_edit_rejected_by_target_fails_its_source_payloads(
    spark, on_all_tables, awkward_dir, new_output
):
    @on_all_tables
    def check(folder):
        queue = read_payload_queue(folder)
        expected = []
        output = new_output()
        features = reference_places(folder, queue, ("ADD OR EDIT", ["+hit"])).features
        for payload in queue:
            inserted = [
                place
                for place in features
                if (place["origin"], place["origin_id"]) == ("new", payload.id)
            ]
            affected = [
                place
                for place in features
                if place in inserted or payload.id in place.get("matched_by", ())
            ]
            accepted = [
                place for place in affected if -(2**31) <= (place["hit"] or 0) < 2**31
            ]
            reason = (
                "unsound"
                if payload.reason
                else "write" if accepted != affected else None
            )
            expected.append(
                {
                    "payload_id": payload.id,
                    "status": "FAILED" if reason else "SUCCESS",
                    "reason": reason,
                    "accepted": len(accepted),
                    "refused": len(affected) - len(accepted),
                    "inserted": sum(place in inserted for place in accepted),
                    "target_hit": sum(place["hit"] or 0 for place in accepted),
                }
            )
        assert folder != awkward_dir or any(
            row["reason"] == "write" for row in expected
        )
        assert_same_rows(
            payload_jobs.deliver_payload_load(spark, folder, output, call_size=40),
            expected,
        )
        failed_rows = [
            payload.row for payload, row in zip(queue, expected) if row["reason"]
        ]
        assert_same_rows(
            TableStore(spark, output).latest().read("rejected").drop("reason", "fault"),
            failed_rows,
        )


@pytest.mark.parametrize("fault", [{"editable": False}, {"geometry_type": "POLYGON"}])
def test_invalid_target_raises_before_writing(spark, awkward_dir, tmp_path, fault):
    with pytest.raises(ValueError, match="editable layer of points"):
        payload_jobs.deliver_payload_load(
            spark, awkward_dir, target=FolderTarget(str(tmp_path), **fault)
        )
    assert not list(tmp_path.iterdir())


def test_preview_lists_only_inserted_and_changed_places(spark, on_all_tables):
    def has_changed(old, new) -> bool:
        return old != new and str(old) != str(new)

    @on_all_tables
    def check(folder):
        existing_by_oid = {place["oid"]: place for place in read_rows(folder, "places")}
        expected = []
        for place in reference_places(
            folder, read_payload_queue(folder), None
        ).features:
            old = existing_by_oid.get(place["oid"])
            changed_fields = old and ";".join(
                name for name in FIELDS if has_changed(old[name], place[name])
            )
            if changed_fields != "":
                expected.append(
                    {
                        "oid": place["oid"],
                        "change": "updated" if old else "inserted",
                        "changed_fields": changed_fields,
                        "name": place["name"],
                        "hit_before": old and old["hit"],
                        "hit_after": place["hit"],
                    }
                )
        assert_same_rows(payload_jobs.preview_configured_feeds(spark, folder), expected)


def test_upsert_without_update_list_overwrites_all_supplied_fields(
    spark, on_all_tables
):
    @on_all_tables
    def check(folder):
        places = reference_places(
            folder, read_payload_queue(folder), ("ADD OR EDIT", FIELDS)
        )
        assert_same_rows(
            payload_jobs.payload_upsert_overwrite(spark, folder),
            places.rows(*PLACE_COLUMNS, "latitude", "longitude"),
        )


def test_update_rejects_entire_payload_with_unmatched_location(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        places = reference_places(
            folder, read_payload_queue(folder), ("EDIT", ["+hit", "name"])
        )
        assert_same_rows(
            payload_jobs.payload_update_load(spark, folder),
            places.rows("oid", "name", "hit", "score", "updates"),
        )


def test_incremental_runs_process_each_payload_once(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        places = ReferenceLayer(read_rows(folder, "places"), 10)
        processed_ids = set()
        expected = []
        queue = read_payload_queue(folder)
        first_run_payloads = [
            p
            for p in queue
            if p.row["sent_at"] and p.row["sent_at"] < payload_jobs.FIRST_RUN_CUTOFF
        ]
        for run_no, input_payloads in enumerate(
            [first_run_payloads, queue, queue], start=1
        ):
            pending = [
                payload for payload in input_payloads if payload.id not in processed_ids
            ]
            processed_ids.update(payload.id for payload in pending)
            success_count = sum(
                p.reason is None and places.load(p.records, "EDIT", ["+hit"])
                for p in pending
            )
            expected.append(
                {
                    "run_no": run_no,
                    "offered": len(input_payloads),
                    "skipped": len(input_payloads) - len(pending),
                    "succeeded": success_count,
                    "failed": len(pending) - success_count,
                    "total_hit": sum(
                        feature["hit"] or 0 for feature in places.features
                    ),
                }
            )
        assert_same_rows(payload_jobs.incremental_load_resume(spark, folder), expected)


def test_concurrent_loads_match_single_full_load(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        places = reference_places(
            folder, read_payload_queue(folder), ("EDIT", ["+hit"])
        )
        assert_same_rows(
            payload_jobs.concurrent_feed_loads(spark, folder).drop("hit_before"),
            places.rows("oid", "name", "hit"),
        )


def test_streamed_payloads_are_appended_once(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        expected = [
            {
                "payload_id": payload.id,
                "feed_id": payload.row["feed_id"],
                "status": "FAILED" if payload.reason else "SUCCESS",
                "features": 0 if payload.reason else len(payload.records),
                "hits": (
                    0
                    if payload.reason
                    else sum(record["hit"] or 0 for record in payload.records)
                ),
            }
            for payload in read_payload_queue(folder)
        ]
        assert_same_rows(stream_ingest(spark, folder), expected)


def test_streamed_upserts_match_inserts_from_earlier_batches(spark, on_all_tables):
    @on_all_tables
    def check(folder):
        places = reference_places(
            folder,
            read_payload_queue(folder),
            ("ADD OR EDIT", ["+hit", "name"]),
            radius=1000,
        )
        assert_same_rows(stream_merge(spark, folder), places.rows(*PLACE_COLUMNS))
