"""Throughput, outage and retry reports based on the load log."""

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.sql import to_aliased_columns
from geomerge.plans.checkpoints import materialize
from geomerge.plans.joins import lookup
from geomerge.plans.windows import with_preceding_aggregates
from geomerge.sources.load_log import (
    START_TIME_ORDER,
    IS_TIMED,
    SUCCEEDED,
    read_loads,
    records_per_second,
)

MIN_STREAK = 3


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's running record count, running duration and cumulative average throughput."""
    loads = materialize(
        read_loads(spark, data_dir, "feed_id", "records", "duration_ms", where=IS_TIMED)
    )
    totals = {"earlier_records": "records", "earlier_ms": "duration_ms"}
    return with_preceding_aggregates(
        loads, ["feed_id"], ["load_id"], totals=totals
    ).selectExpr(
        "load_id",
        "feed_id",
        "coalesce(earlier_records, 0) + records AS total_records",
        "coalesce(earlier_ms, 0) + duration_ms AS total_ms",
        f"{records_per_second('total_records', 'total_ms')} AS records_per_s",
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, min_loads: int = MIN_STREAK
) -> DataFrame:
    """Find outages (consecutive unsuccessful loads of a feed) with their start and recovery times."""
    loads = materialize(
        read_loads(
            spark, data_dir, "feed_id", "started_at", f"{SUCCEEDED} AS succeeded"
        )
    )
    # Gaps and islands: a failure streak and the success that ends it share the same count of preceding successes.
    return (
        with_preceding_aggregates(
            loads,
            ["feed_id"],
            START_TIME_ORDER,
            totals={"successes": "if(succeeded, 1, NULL)"},
        )
        .groupBy("feed_id", "successes")
        .agg(
            *to_aliased_columns(
                first="min(struct(started_at, load_id))",
                loads="count_if(NOT succeeded)",
                recovered_at="max(if(succeeded, started_at, NULL))",
            )
        )
        .where(f"loads >= {max(min_loads, 1)}")
        .selectExpr(
            "first.load_id AS first_load_id",
            "feed_id",
            "loads",
            "first.started_at AS began_at",
            "recovered_at",
        )
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovery status, attempt count and delay for each file whose first attempt was unsuccessful."""
    file_keys = ["feed_id", "file_name"]
    attempts = read_loads(
        spark,
        data_dir,
        *file_keys,
        f"struct({START_TIME_ORDER[0]} AS at, load_id) AS turn",
        f"{SUCCEEDED} AS succeeded",
    )
    initially_failed_files = (
        attempts.groupBy(*file_keys)
        .agg(
            *to_aliased_columns(
                first="min(turn)", success="min(if(succeeded, turn, NULL))"
            )
        )
        .where("success IS DISTINCT FROM first")
    )
    return (
        lookup(attempts, initially_failed_files, file_keys, "inner")
        .where("success IS NULL OR turn <= success")
        .groupBy(*file_keys)
        .agg(
            *to_aliased_columns(
                recovered="any(succeeded)",
                attempts="count(*)",
                delay_s="max(success.at - first.at) DIV 1000000",
            )
        )
    )
