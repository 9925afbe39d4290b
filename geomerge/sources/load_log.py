"""The log of file load attempts. Rows with the same ``load_id`` are duplicates."""

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.sql import Sql
from geomerge.sinks.store import TableStore
from geomerge.sources.tables import read_table

LOAD_LOG = "load_log"

# Load statuses. A load that crashed has neither.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

SUCCEEDED = f"status <=> '{SUCCESS}'"
IS_TIMED = f"({SUCCEEDED} AND records IS NOT NULL AND duration_ms IS NOT NULL)"
"""Predicate for the loads included in throughput metrics."""

START_TIME_ORDER = ("unix_micros(started_at)", "load_id")
"""Sort keys that order loads by start time."""


def read_loads(
    spark: SparkSession, data_dir: str, *columns: Sql, where: Sql = "true"
) -> DataFrame:
    """Read ``load_id`` and ``columns`` from the load log of a data directory or table store, removing duplicates."""
    version = TableStore(spark, data_dir).latest()
    load_log = (
        version.read(LOAD_LOG)
        if LOAD_LOG in version
        else read_table(spark, data_dir, LOAD_LOG)
    )
    return load_log.where(where).selectExpr("load_id", *columns).distinct()


def records_per_second(records: Sql, duration_ms: Sql) -> Sql:
    """Return an expression for load throughput, which is null if the duration is zero."""
    return f"try_divide({records} * 1000D, {duration_ms})"
