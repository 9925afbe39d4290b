"""Daily metrics per feed, aggregated from the streaming load log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geomerge.functions.sql import to_aliased_columns
from geomerge.functions.times import utc_day
from geomerge.plans.joins import filter_unseen_rows
from geomerge.sinks.partitions import upsert_aggregates
from geomerge.sinks.store import Change, TableStore, Version, Write
from geomerge.sources.load_log import FAILED, IS_TIMED, records_per_second
from geomerge.sources.replay import replay_table
from geomerge.streaming.runner import (
    AVAILABLE_NOW,
    StreamSource,
    Trigger,
    await_final_version,
    start,
)

DAILY_LOADS = "daily_loads"
COUNTED_LOADS = "counted_loads"

_DAILY_KEY = ["feed_id", "load_date"]
_PER_LOAD_METRICS = {
    "loads": "1",
    "failed": f"int(status <=> '{FAILED}')",
    "records": f"if({IS_TIMED}, records, 0)",
    "duration_ms": f"if({IS_TIMED}, duration_ms, 0)",
}


def start_feed_throughput(
    log: StreamSource, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery | None:
    """Maintain load counts, failure counts and throughput per feed and UTC day.

    Loads are deduplicated by ``load_id``, no matter how late a duplicate arrives.
    """
    aggregations = {metric: f"sum({metric})" for metric in _PER_LOAD_METRICS}
    aggregations["records_per_s"] = records_per_second(
        aggregations["records"], aggregations["duration_ms"]
    )

    def process_batch(batch_df: DataFrame, base_version: Version) -> Change:
        metric_exprs = (
            f"{expr} AS {metric}" for metric, expr in _PER_LOAD_METRICS.items()
        )
        loads_df = batch_df.selectExpr(
            "load_id", "feed_id", f"{utc_day('started_at')} AS load_date", *metric_exprs
        )
        read_counted_loads = (
            partial(base_version.read, COUNTED_LOADS)
            if COUNTED_LOADS in base_version
            else partial(loads_df.where, "false")
        )
        new_loads = filter_unseen_rows(
            loads_df,
            read_counted_loads,
            "load_id",
            base_version.notes.get("last_load_id", -(2**63)),
        )
        daily_df = new_loads.df.groupBy(*_DAILY_KEY).agg(
            *to_aliased_columns(**aggregations)
        )
        change = upsert_aggregates(
            base_version,
            DAILY_LOADS,
            daily_df,
            _DAILY_KEY,
            "trunc(load_date, 'month')",
            **aggregations,
        )
        load_ids_write = Write(new_loads.df.selectExpr("load_id"))
        return change.adding(**{COUNTED_LOADS: load_ids_write}).noting(
            last_load_id=new_loads.figures["high"]
        )

    return start(log, store, DAILY_LOADS, process_batch, trigger, ignores_repeats=True)


def stream_feed_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay a data folder's load log into the store at ``output``, and return the daily metrics."""
    store = TableStore.at(spark, output)
    log = replay_table(spark, data_dir, "load_log")
    return await_final_version(start_feed_throughput(log, store), store).read(
        DAILY_LOADS
    )
