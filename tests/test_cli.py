"""End-to-end CLI tests, from creating a store to loading a layer."""

import json

import pytest

from geomerge import TableStore, read_layer, store_with_layer
from geomerge.cli import JOBS, main
from tests.support import make_layer


def test_load_command_is_idempotent(spark, tmp_path, capsys):
    table, store, inbox = (str(tmp_path / name) for name in ("towns", "store", "inbox"))
    make_layer(spark, [(1, 1.1, 49.4, "known", 3)]).features.write.parquet(table)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "good.csv").write_text(
        "name;latitude;longitude;hit\nknown;49.4;1.1;1\nnew;43.3;5.4;2\n"
    )
    (tmp_path / "inbox" / "short.csv").write_text(
        "name;latitude;longitude;hit\nknown;49.4\n"
    )

    main(["create", table, store])
    options = [
        "--file-type=CSV",
        "--header",
        "--fields=name;latitude;longitude;hit",
        "--operation=ADD OR EDIT",
    ]
    for _ in range(2):
        main(["load", inbox, store, *options, "--updates=+hit"])

    created, loaded, reloaded = map(json.loads, capsys.readouterr().out.splitlines())
    assert created["fields"] == {"name": "TEXT", "hit": "INTEGER", "score": "DOUBLE"}
    assert (loaded["succeeded"], loaded["failed"], loaded["records"]) == (1, 1, 2)
    assert reloaded == {"version": 2}
    features = read_layer(TableStore(spark, store).latest()).features
    assert dict(features.select("name", "hit").collect()) == {"known": 4, "new": 2}

    (tmp_path / "inbox" / "short.csv").write_text(
        "name;latitude;longitude;hit\nknown;49.4;1.1;10\n"
    )
    main(["load", inbox, store, *options, "--updates=+hit"])
    features = read_layer(TableStore(spark, store).latest()).features
    assert dict(features.select("name", "hit").collect()) == {"known": 14, "new": 2}


def test_bulk_command_loads_export_into_size_limited_partitions(
    spark, tmp_path, capsys
):
    table, store, export = (
        str(tmp_path / name) for name in ("towns", "store", "export.csv")
    )
    make_layer(spark, []).features.write.parquet(table)
    (tmp_path / "export.csv").write_text(
        "".join(f"{111_319.5 * x};0\n" for x in range(20)) + "cut", "UTF-16"
    )
    main(["create", table, store, "--area-limit=5"])
    options = [
        "--file-type=CSV",
        "--charset=UTF-16",
        "--fields=x;y",
        "--spatial-reference=WebMercator",
    ]
    main(["bulk", export, store, *options, "--operation=ADD"])

    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rejected"] == 1
    version = TableStore(spark, store).latest()
    assert sorted(round(row.geom.x) for row in version.read("layer").collect()) == list(
        range(20)
    )
    assert len(version.partitions("layer")) >= 4


@pytest.mark.parametrize(
    ("has_layer", "option", "message"),
    [
        (False, "--radius=5", "has no table 'layer'"),
        (True, "--radius=-5", "radius"),
        (True, "--updates=-name", "text field"),
        (True, "--charset=X-NONE", "unknown charset"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, new_output, capsys, has_layer, option, message
):
    store = (
        store_with_layer(new_output(), make_layer(spark, [])).path
        if has_layer
        else new_output()
    )
    (tmp_path / "inbox").mkdir()
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "load",
                str(tmp_path / "inbox"),
                store,
                "--file-type=CSV",
                "--fields=name",
                "--operation=EDIT",
                option,
            ]
        )
    assert message in capsys.readouterr().err


def test_run_command_publishes_result_alongside_job_tables(
    spark, awkward_dir, new_output
):
    output = new_output()
    main(["run", "require_coordinates", awkward_dir, output])
    assert set(TableStore(spark, output).latest().tables) == {
        "passed",
        "rejected",
        "result",
    }


def test_jobs_command_lists_every_job(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
