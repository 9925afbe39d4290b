"""Parsing of harvested catalog pages.

A page's *address* is its ``server_url``, ``folder`` and ``service``. A page with an empty service is a
*listing* of folders and services; any other page lists the layers of its service.
"""

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions import json
from geomerge.functions.numbers import to_integer
from geomerge.functions.sql import (
    Sql,
    literal,
    to_aliased_columns,
    evaluate_once,
    struct,
)
from geomerge.plans.partitions import is_small_input, spread
from geomerge.sources.tables import read_table

ADDRESS_COLUMNS = ("server_url", "folder", "service")

# The service type that holds editable layers, and the path under which a server publishes services.
FEATURE_SERVICE = "FeatureServer"
SERVICES_PATH = "rest/services"


def read_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the harvested catalog pages, repartitioning small inputs to parallelize parsing."""
    docs = read_table(spark, data_dir, "catalog_docs")
    return spread(docs) if is_small_input(docs) else docs


def filter_valid_documents(docs: DataFrame) -> DataFrame:
    """Parse pages, keeping JSON objects that have no ``error`` key and whose arrays match the expected schema.

    Rows are processed independently, so ``docs`` may be a streaming DataFrame and duplicates are preserved.

    :return: ``doc_id``, the address columns, ``fetched_at``; the distinct names of ``folders`` and of feature
        ``services``; and ``layers``, an array of structs of ``entry_no``, ``layer_id`` and ``layer_name``.
    """
    root = f"if({json.has_object_root('body')}, get({json.parse_objects('body')}, 0), NULL)"
    pages = docs.selectExpr("*", evaluate_once(root=root)).where(
        f"NOT array_contains({json.keys('root')}, 'error')"
    )
    with_arrays = pages.selectExpr(
        "* EXCEPT (body, root)",
        *(
            f"if(service = '', {_array_or_empty(name)}, '[]') AS {name}"
            for name in ("folders", "services")
        ),
        f"if(service = '', '[]', {_array_or_empty('layers')}) AS layers",
    )
    with_entries = with_arrays.selectExpr(
        "*",
        evaluate_once(
            folder_entries=json.parse_nested_values("folders"),
            service_entries=_parse_entries("services", "name", "type"),
            layer_entries=_parse_entries("layers", "id", "name"),
        ),
    )
    layer_id = f"if({json.is_string('entry.id')}, NULL, {to_integer(json.scalar_text('entry.id'))})"
    is_valid_id_or_null = f"(entry.id IS NULL OR {layer_id} IS NOT NULL)"
    schema_checks = [
        f"forall(folder_entries, entry -> {_is_string_or_null('entry')})",
        f"forall(service_entries, entry -> {_is_string_or_null('entry.name')} AND {_is_string_or_null('entry.type')})",
        f"forall(layer_entries, entry -> {_is_string_or_null('entry.name')} AND {is_valid_id_or_null})",
    ]
    name = json.scalar_text("entry.name")
    service_name = f"if({json.scalar_text('entry.type')} = {literal(FEATURE_SERVICE)}, {name}, NULL)"
    layer = struct({"entry_no": "i + 1", "layer_id": layer_id, "layer_name": name})
    layers = f"transform(layer_entries, (entry, i) -> {layer})"
    return with_entries.where(" AND ".join(schema_checks)).selectExpr(
        "doc_id",
        *ADDRESS_COLUMNS,
        "fetched_at",
        f"array_distinct(array_compact(transform(folder_entries, entry -> {json.scalar_text('entry')}))) AS folders",
        f"array_distinct(array_compact(transform(service_entries, entry -> {service_name}))) AS services",
        f"filter({layers}, layer -> layer.layer_id IS NOT NULL AND layer.layer_name IS NOT NULL) AS layers",
    )


def get_latest_documents(valid_docs: DataFrame) -> DataFrame:
    """Return the latest valid page for each address, ordered by ``fetched_at`` and then ``doc_id``."""
    value_columns = ", ".join(
        name for name in valid_docs.columns if name not in ADDRESS_COLUMNS
    )
    latest = f"max_by(struct({value_columns}), struct(fetched_at, doc_id))"
    return (
        valid_docs.groupBy(*ADDRESS_COLUMNS)
        .agg(*to_aliased_columns(latest=latest))
        .selectExpr(*ADDRESS_COLUMNS, "latest.*")
    )


def get_layers_by_name(documents: DataFrame) -> DataFrame:
    """Return one row per page and distinct ``layer_name``, with the lowest ``layer_id`` for that name."""
    return (
        documents.selectExpr("doc_id", *ADDRESS_COLUMNS, "inline(layers)")
        .groupBy(*ADDRESS_COLUMNS, "layer_name", "doc_id")
        .agg(*to_aliased_columns(layer_id="min(layer_id)"))
        .selectExpr(*ADDRESS_COLUMNS, "layer_name", "layer_id", "doc_id")
    )


def _array_or_empty(key: str) -> Sql:
    return f"coalesce({json.get_member('root', literal(key))}, '[]')"


def _parse_entries(json_array: Sql, *keys: str) -> Sql:
    members = ", ".join(
        f"{json.get_member('item', literal(key))} AS {key}" for key in keys
    )
    return (
        f"transform({json.parse_nested_objects(json_array)}, item -> struct({members}))"
    )


def _is_string_or_null(value: Sql) -> Sql:
    return f"{json.is_string(value)} IS NOT FALSE"
