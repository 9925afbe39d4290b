"""Test helpers for reading tables without Spark, building small DataFrames and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geomerge import WGS84, Layer
from geomerge.sources.layers import POINT_TYPE


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file.removeprefix("file:")).num_rows for file in files)


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a small DataFrame from tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def make_layer(spark, features, srid=WGS84) -> Layer:
    """Create a layer from tuples of oid, x, y and optionally name, hit and score."""
    rows = [
        (oid, {"x": x, "y": y, "srid": srid}, *attributes)
        for oid, x, y, *attributes in features
    ]
    return Layer(
        make_df(
            spark,
            rows,
            f"oid bigint, geom {POINT_TYPE}, name string, hit int, score double",
        ),
        srid,
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that columns match in order and rows match in any order, comparing doubles to 12 digits.

    Value types must match as well: 1 equals neither 1.0 nor True.
    """
    if expected:
        assert actual.columns == list(expected[0])
    actual_rows = _sort_rows(collect_dicts(actual))
    expected_rows = _sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, a, b))
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: list[dict]) -> list[tuple]:
    normalized = [
        tuple(
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: sorted(
            enumerate(map(_sort_key, row)), key=lambda pair: pair[1][0]
        ),
    )


def _sort_key(value) -> tuple[bool, str]:
    return (
        (True, f"{value + 0.0:.9g}")
        if isinstance(value, float)
        else (False, repr(value))
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and (isinstance(a, bool), isinstance(a, float)) == (
        isinstance(b, bool),
        isinstance(b, float),
    )
