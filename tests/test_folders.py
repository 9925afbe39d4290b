"""Tests that the files in a folder are loaded exactly once, in arrival order."""

import os
import time
from pathlib import Path

import pytest

from geomerge import (
    PayloadFolder,
    QueueLoad,
    Rule,
    load_uploads,
    read_large_csv,
    single_feed,
    store_with_layer,
)
from geomerge.jobs.backlog import FileBacklog
from geomerge.sources.file_tree import list_files
from geomerge.streaming.loads import start_payload_load
from geomerge.streaming.runner import await_final_version
from tests.support import make_layer, count_parquet_rows

FIELDS = "name;latitude;longitude;hit"
RULE = Rule("EDIT", "name;+hit")
DAY = 86_400


def deliver(file: Path, name: str, hit: int, days_ago: float) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(f"{name};5;5;{hit}")
    os.utime(file, (time.time() - days_ago * DAY,) * 2)


@pytest.fixture
def layer(spark):
    return make_layer(spark, [(1, 5, 5, "stored", 0)])


@pytest.fixture(params=["batch", "watch"])
def load(request, spark, layer, new_output):
    """Provide a function that loads a folder into a shared store and returns (place name, hit counter, status count)."""
    store = store_with_layer(new_output(), layer)
    feed = single_feed(spark, "CSV", FIELDS)

    def run(folder: PayloadFolder) -> tuple[str, int, int]:
        if request.param == "watch":
            version = await_final_version(
                start_payload_load(folder, feed, store, RULE), store
            )
        else:
            version = QueueLoad(folder, feed, RULE).run(store)
        place = version.read("layer").first()
        return (
            place.name,
            place.hit,
            version.read("statuses").join(version.read("files"), "payload_id").count(),
        )

    return run


def test_late_arriving_and_overwritten_files_are_loaded(tmp_path, load):
    inbox = tmp_path / "inbox"
    folder = PayloadFolder(inbox, feed_id=1)
    deliver(inbox / "log.csv", "first", 1, days_ago=1)
    assert load(folder) == ("first", 1, 1)

    deliver(inbox / "late.csv", "ancient", 10, days_ago=400)
    deliver(inbox / "log.csv", "again", 2, days_ago=0)
    (inbox / "empty.csv").touch()
    assert load(folder) == load(folder) == ("again", 13, 4)


def test_files_with_same_sequence_number_are_both_loaded(tmp_path, load):
    deliver(tmp_path / "inbox/mon/002.csv", "highest", 100, days_ago=3)
    deliver(tmp_path / "inbox/mon/001.csv", "monday", 1, days_ago=2)
    deliver(tmp_path / "inbox/tue/001.csv", "tuesday", 10, days_ago=1)
    assert load(PayloadFolder(tmp_path / "inbox", feed_id=1, id_pattern=r"(\d+)")) == (
        "highest",
        111,
        3,
    )


def test_latest_file_wins_regardless_of_batching(spark, tmp_path, layer, load):
    for day, name in enumerate("gcaifbhed", start=1):
        deliver(
            tmp_path / "inbox" / f"{name}.csv", f"day {day}", day, days_ago=10 - day
        )
    assert load(PayloadFolder(tmp_path / "inbox", feed_id=1, files_per_batch=5)) == (
        "day 9",
        45,
        9,
    )

    records = read_large_csv(spark, tmp_path / "inbox", FIELDS.split(";"))
    assert load_uploads(layer, records, RULE).merged.layer.features.select(
        "name", "hit"
    ).first() == ("day 9", 45)


def test_files_are_listed_recursively_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    names = [
        "a.csv",
        "x/b.json",
        "x/y/z/deep/c.csv",
        *(f"many/{i % 7}/{i}.csv" for i in range(50)),
    ]
    for name in [*names, "_drafts/d.csv", "x/.hidden"]:
        deliver(tmp_path / name, "", 1, days_ago=1)
    (tmp_path / "nothing/here").mkdir(parents=True)

    def list_relative_paths(path: Path) -> list[str]:
        with monkeypatch.context() as patch:
            for action in ("collect", "toArrow", "toLocalIterator", "inputFiles"):
                patch.setattr(type(spark.range(0)), action, None)
            files = list_files(spark, path)
        return sorted(os.path.relpath(row.path, tmp_path) for row in files.collect())

    assert list_relative_paths(tmp_path) == sorted(names)
    assert list_relative_paths(tmp_path / "*" / "[by]*") == [
        "x/b.json",
        "x/y/z/deep/c.csv",
    ]
    assert list_relative_paths(tmp_path / "a.csv") == ["a.csv"]
    with pytest.raises(ValueError, match="does not exist"):
        list_files(spark, tmp_path / "missing")


def test_resent_empty_file_gets_new_status_row(spark, tmp_path, layer, new_output):
    store = store_with_layer(new_output(), layer)
    feed = single_feed(spark, "CSV", FIELDS)
    (inbox := tmp_path / "inbox").mkdir()
    for _ in range(2):
        (inbox / "empty.csv").write_text("")
        version = QueueLoad(PayloadFolder(inbox, feed_id=1), feed, Rule("ADD")).run(
            store
        )
    assert sorted(
        version.read("statuses").select("payload_id", "status").collect()
    ) == [(1, "SUCCESS"), (2, "SUCCESS")]


def test_backlog_is_listed_once(spark, tmp_path, layer, new_output, monkeypatch):
    calls = []
    original_listing = PayloadFolder.listing
    monkeypatch.setattr(
        PayloadFolder,
        "listing",
        lambda *args: calls.append(args) or original_listing(*args),
    )
    for number in range(5):
        deliver(tmp_path / "inbox" / f"{number}.csv", "", number, days_ago=9 - number)
    load = QueueLoad(
        PayloadFolder(tmp_path / "inbox", 1, r"(\d)", 2),
        single_feed(spark, "CSV", FIELDS),
        Rule("ADD"),
    )
    version = load.run(store_with_layer(new_output(), layer))
    assert (len(calls), version.number) == (1, 4)
    assert dict(version.read("files").select("number", "payload_id").collect()) == {
        n: n + 1 for n in range(5)
    }


def take(backlog: FileBacklog, store) -> list[str]:
    if (batch := backlog.next_batch(base := store.latest())) is None:
        return []
    store.publish(base, batch.taken)
    return sorted(row.file_name for row in batch.payloads.collect())


def test_processed_file_rows_scanned_per_trigger_do_not_grow_with_history(
    spark, layer, new_output, opened_files
):
    def count_scanned_rows(days: int) -> list[int]:
        inbox = Path(new_output())
        store = store_with_layer(new_output(), layer)
        counts = []
        for number in range(10 * days):
            deliver(file := inbox / f"{number // 10}/{number}.csv", "", 1, days_ago=0)
            os.utime(file, (DAY * (1 + number // 10),) * 2)
        take(FileBacklog(spark, PayloadFolder(inbox)), store)
        for name, mtime in [("new.csv", time.time()), ("late.csv", DAY + 1)]:
            deliver(inbox / name, "", 1, days_ago=0)
            os.utime(inbox / name, (mtime,) * 2)
            opened_files.clear()
            assert take(FileBacklog(spark, PayloadFolder(inbox)), store) == [name]
            counts.append(
                count_parquet_rows(file for file in opened_files if "/files/" in file)
            )
        return counts

    assert count_scanned_rows(2) == count_scanned_rows(20) == [0, 10]


def test_files_modified_or_moved_after_listing_are_deferred_to_next_listing(
    spark, tmp_path, layer, new_output
):
    inbox = tmp_path / "inbox"
    store = store_with_layer(new_output(), layer)
    for name in ("stays", "grows", "moves"):
        deliver(inbox / name, name, 1, days_ago=1 + (name != "stays"))
    backlog = FileBacklog(spark, PayloadFolder(inbox))
    deliver(inbox / "grows", "grown by now", 1, days_ago=3)
    (inbox / "moves").rename(tmp_path / "away")
    assert take(backlog, store) == ["stays"]
    (tmp_path / "away").rename(inbox / "moves")
    assert take(FileBacklog(spark, PayloadFolder(inbox)), store) == ["grows", "moves"]
    assert take(FileBacklog(spark, PayloadFolder(inbox)), store) == []
