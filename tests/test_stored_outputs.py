"""Tests for the contents of the tables that jobs publish alongside their results."""

import pytest

from geomerge import TableStore
from geomerge.catalog.targets import bind_layer_targets
from geomerge.jobs.layer_jobs import consolidate_layer
from geomerge.reports.matching import split_matched
from geomerge.reports.records import require_coordinates
from tests.by_hand import parse_hit_record
from tests.support import assert_same_rows, collect_dicts, read_rows


@pytest.fixture
def published(spark, awkward_dir, new_output):
    """Return a function that runs a job and returns its result rows and the latest published version."""

    def run(job, num_runs: int = 1):
        output = new_output()
        results = [
            collect_dicts(job(spark, awkward_dir, output)) for _ in range(num_runs)
        ]
        return results[-1], TableStore(spark, output).latest()

    return run


def test_each_target_is_either_bound_or_rejected(awkward_dir, published):
    rows, version = published(bind_layer_targets)
    statuses = {row["target_id"]: row["status"] for row in rows}
    rejected = dict(version.read("refused").select("target_id", "status").collect())
    usable = {row["target_id"]: row for row in collect_dicts(version.read("usable"))}
    assert (
        usable
        and {**rejected, **dict.fromkeys(usable, "ok")} == statuses
        and not rejected.keys() & usable.keys()
    )
    for target in read_rows(awkward_dir, "layer_targets"):
        if bound_target := usable.get(target["target_id"]):
            assert [field["name"] for field in bound_target["fields"]] == target[
                "field_list"
            ].split(";")
            assert all(field["type"] for field in bound_target["fields"])
            assert bound_target["batch_size"] == (
                5000 if target["batch_size"] is None else target["batch_size"]
            )


def test_split_records_are_stored_unchanged(awkward_dir, published):
    _, version = published(split_matched)
    records = read_rows(awkward_dir, "hit_records")
    assert_same_rows(version.read("records").select(*records[0]), records)


def test_records_with_valid_position_are_stored_with_numeric_coordinates(
    awkward_dir, published
):
    _, version = published(require_coordinates)
    expected = [
        {**record, "latitude": parsed["y"], "longitude": parsed["x"]}
        for record in read_rows(awkward_dir, "hit_records")
        if (parsed := parse_hit_record(record))["error"] != "position"
    ]
    assert_same_rows(version.read("passed").select(*expected[0]), expected)


def test_survivor_mapping_resolves_every_oid_to_a_stored_feature(published):
    rows, version = published(consolidate_layer)
    assert_same_rows(
        version.read("survivors"),
        [{name: row[name] for name in ("oid", "survivor_oid")} for row in rows],
    )
    assert {row["oid"] for row in collect_dicts(version.read("layer"))} == {
        row["survivor_oid"] for row in rows
    }
