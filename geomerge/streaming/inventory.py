"""Streaming inventory of remote layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geomerge.catalog.documents import (
    ADDRESS_COLUMNS,
    get_latest_documents,
    get_layers_by_name,
    filter_valid_documents,
)
from geomerge.plans.partitions import get_shuffle_partitions
from geomerge.sinks.partitions import upsert_aggregates
from geomerge.sinks.store import Change, TableStore, Version
from geomerge.sources.replay import replay_table
from geomerge.streaming.runner import (
    AVAILABLE_NOW,
    StreamSource,
    Trigger,
    await_final_version,
    start,
)

INVENTORY = "inventory"


def start_layer_inventory(
    docs: StreamSource, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery | None:
    """Maintain the layers from each service's latest valid document, regardless of arrival order.

    Each batch is merged with the stored documents for its servers. An address whose document lists no layers keeps
    its row as a tombstone, so an older document that arrives late cannot restore removed layers.
    """

    def process_batch(batch_df: DataFrame, base_version: Version) -> Change:
        latest_df = get_latest_documents(
            filter_valid_documents(batch_df.where("service <> ''")).drop(
                "folders", "services"
            )
        )
        aggregations = {
            column: f"max_by({column}, struct(fetched_at, doc_id))"
            for column in latest_df.columns
            if column not in ADDRESS_COLUMNS
        }
        num_buckets = base_version.notes.get(
            "server_buckets", get_shuffle_partitions(latest_df)
        )
        bucket_expr = f"pmod(xxhash64(server_url), {num_buckets})"
        return upsert_aggregates(
            base_version,
            INVENTORY,
            latest_df,
            list(ADDRESS_COLUMNS),
            bucket_expr,
            **aggregations,
        ).noting(server_buckets=num_buckets)

    return start(docs, store, INVENTORY, process_batch, trigger, ignores_repeats=True)


def read_inventory(version: Version) -> DataFrame:
    """Return one row per address and layer name, with its lowest ``layer_id`` and source ``doc_id``."""
    return get_layers_by_name(version.read(INVENTORY))


def stream_layer_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay a data folder's catalog documents into the store at ``output``, and return the inventory."""
    store = TableStore.at(spark, output)
    docs = replay_table(spark, data_dir, "catalog_docs")
    return read_inventory(
        await_final_version(start_layer_inventory(docs, store), store)
    )
