"""Reports on harvested catalog pages: their contents, drift between versions, and crawl gaps."""

from pyspark.sql import DataFrame, SparkSession

from geomerge.catalog.documents import (
    ADDRESS_COLUMNS,
    get_latest_documents,
    read_catalog_pages,
    filter_valid_documents,
)
from geomerge.functions.sql import Sql, first_matching_label, to_aliased_columns, struct
from geomerge.plans.checkpoints import materialize
from geomerge.plans.windows import with_preceding_aggregates


def catalog_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folders in each valid listing."""
    return _select_distinct_entries(
        spark, data_dir, "service = ''", "server_url", "explode(folders) AS folder_name"
    )


def catalog_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature services in each valid listing."""
    return _select_distinct_entries(
        spark,
        data_dir,
        "service = ''",
        "server_url",
        "folder",
        "explode(services) AS service_name",
    )


def catalog_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every layer entry with an id and a name in each valid service page, including duplicate entries."""
    layers = _select_distinct_entries(
        spark, data_dir, "service <> ''", *ADDRESS_COLUMNS, "inline(layers)"
    )
    return layers.selectExpr(
        "doc_id", "entry_no", *ADDRESS_COLUMNS, "layer_id", "layer_name"
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers added, removed or renumbered between consecutive valid pages of a service."""
    pages = filter_valid_documents(
        read_catalog_pages(spark, data_dir).where("service <> ''")
    )
    unique_pages = materialize(
        pages.drop("folders", "services").dropDuplicates(["doc_id"])
    )
    order_by = ["unix_micros(fetched_at)", "doc_id"]
    old_entry, new_entry = (
        struct({"layer_name": "layer.layer_name", "old_id": old_id, "new_id": new_id})
        for old_id, new_id in (("layer.layer_id", "NULL"), ("NULL", "layer.layer_id"))
    )
    combined_entries = f"transform(previous.layers, layer -> {old_entry}) || transform(layers, layer -> {new_entry})"
    change_type = first_matching_label(
        {"added": "old_id IS NULL", "removed": "new_id IS NULL"}, "renumbered"
    )
    return (
        with_preceding_aggregates(
            unique_pages,
            ADDRESS_COLUMNS,
            order_by,
            latest={"previous": "struct(doc_id, layers)"},
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "doc_id",
            "previous.doc_id AS previous_doc_id",
            f"inline({combined_entries})",
        )
        .groupBy("doc_id", "layer_name", "previous_doc_id")
        .agg(*to_aliased_columns(old_id="min(old_id)", new_id="min(new_id)"))
        .where("old_id IS DISTINCT FROM new_id")
        .selectExpr(
            "doc_id",
            "layer_name",
            "previous_doc_id",
            f"{change_type} AS change",
            "old_id",
            "new_id",
        )
    )


def catalog_crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server roots and pages referenced by the latest listings that have no valid copy yet."""
    docs = read_catalog_pages(spark, data_dir)
    latest_docs = materialize(
        get_latest_documents(filter_valid_documents(docs).drop("layers"))
    )
    expected = (
        docs.selectExpr("server_url", "'' AS folder", "'' AS service")
        .union(
            latest_docs.where("folder = ''").selectExpr(
                "server_url", "explode(folders)", "''"
            )
        )
        .union(latest_docs.selectExpr("server_url", "folder", "explode(services)"))
        .distinct()
    )
    fetch_attempts = docs.groupBy(*ADDRESS_COLUMNS).agg(
        *to_aliased_columns(
            attempts="count(DISTINCT doc_id)", last_attempt_at="max(fetched_at)"
        )
    )
    return (
        expected.join(latest_docs, list(ADDRESS_COLUMNS), "left_anti")
        .join(fetch_attempts, list(ADDRESS_COLUMNS), "left")
        .fillna(0, ["attempts"])
    )


def _select_distinct_entries(
    spark: SparkSession, data_dir: str, kind: Sql, *columns: Sql
) -> DataFrame:
    return (
        filter_valid_documents(read_catalog_pages(spark, data_dir).where(kind))
        .selectExpr("doc_id", *columns)
        .distinct()
    )
