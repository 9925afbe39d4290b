"""Shared fixtures: a local SparkSession and the datasets that every job is tested against."""

import os
import uuid
from functools import partial
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from geomerge import build_session
from geomerge.plans.concurrency import run_concurrently
from tests.awkward_tables import TABLES, write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), seed=int(os.environ.get("TEST_SEED", "1"))
    )


@pytest.fixture(scope="session")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{awkward_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def given_dirs() -> list[str]:
    """Return the sample dataset directories in the comma-separated ``TEST_SCALES`` (default: the smallest)."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return [
        str(root / name) for name in os.environ.get("TEST_SCALES", "sf0.001").split(",")
    ]


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of a sample dataset that is large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def on_all_tables(spark, given_dirs, awkward_dir):
    """Return a function that runs a check concurrently on the sample, edge-case and any extra datasets."""

    def run(check, *extra_dirs: str) -> None:
        run_concurrently(
            spark,
            [
                partial(check, data_dir)
                for data_dir in [*given_dirs, awkward_dir, *extra_dirs]
            ],
        )

    return run


@pytest.fixture
def new_output(tmp_path):
    """Return a factory for unique, unused output paths."""
    return lambda: str(tmp_path / uuid.uuid4().hex)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def run_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed, collected, counted or written in a test."""
    plans, df_cls = [], type(spark.range(0))

    def spy_on(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().sparkPlan().toString()
        ) or action(df)

    for action in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(df_cls, action, spy_on(getattr(df_cls, action)))
    monkeypatch.setattr(df_cls, "write", property(spy_on(df_cls.write.fget)))
    return plans


@pytest.fixture
def opened_files(spark, monkeypatch) -> set[str]:
    """Capture the input files of every DataFrame checkpointed, collected, counted or written in a test."""
    input_files, df_cls = set(), type(spark.range(0))

    def spy_on(action):
        return lambda df: input_files.update(map(unquote, df.inputFiles())) or action(
            df
        )

    for action in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(df_cls, action, spy_on(getattr(df_cls, action)))
    monkeypatch.setattr(df_cls, "write", property(spy_on(df_cls.write.fget)))
    return input_files
