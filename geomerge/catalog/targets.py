"""Validation of load settings against the catalog and layer schemas before any data is sent."""

from pyspark.sql import DataFrame, SparkSession

from geomerge.catalog.documents import (
    FEATURE_SERVICE,
    SERVICES_PATH,
    get_latest_documents,
    get_layers_by_name,
    read_catalog_pages,
    filter_valid_documents,
)
from geomerge.catalog.schemas import LAYER_KEY_COLUMNS, get_latest_schemas
from geomerge.functions import lists
from geomerge.functions.geometry import SRID_BY_NAME
from geomerge.functions.sql import (
    Sql,
    first_matching_label,
    literal,
    literal_array,
    to_aliased_columns,
)
from geomerge.operators.chunks import DEFAULT_CHUNK_SIZE
from geomerge.operators.placement import DEFAULT_RADIUS
from geomerge.operators.rules import Operation
from geomerge.plans.checkpoints import materialize
from geomerge.plans.joins import lookup
from geomerge.sinks.store import TableStore
from geomerge.sources.layers import FieldType
from geomerge.sources.tables import read_table

ADDRESS_LEVELS = ("server", "folder", "service", "layer")

_FIELDS = lists.entries("field_list")
_UPDATES = lists.entries("update_list")
_FIRST_UNKNOWN_FIELD = f"get(array_except({_FIELDS}, map_keys(field_types)), 0)"


def resolve_targets(targets: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``layer_id`` and the ``resource`` path to each target, or its first ``missing`` address level."""

    # Catalog entries and the levels of a target's address share one join key: a path of one to four names.
    def build_entry(*names: Sql, layer_id: Sql = "NULL") -> Sql:
        return f"struct(array(server_url{''.join(f', {name}' for name in names)}) AS path, {layer_id} AS layer_id)"

    entry_arrays = [
        f"if(folder = '' AND service = '', array({build_entry()}), array())",
        f"if(folder = '', transform(folders, name -> {build_entry('name')}), array())",
        f"transform(services, name -> {build_entry('folder', 'name')})",
        f"transform(layers, layer -> {build_entry('folder', 'service', 'layer.layer_name', layer_id='layer.layer_id')})",
    ]
    catalog_paths = (
        get_latest_documents(filter_valid_documents(docs))
        .selectExpr(f"inline(concat({', '.join(entry_arrays)}))")
        .groupBy("path")
        .agg(*to_aliased_columns(layer_id="min(layer_id)", is_listed="true"))
    )
    levels = targets.selectExpr("*", "explode(array(1, 2, 3, 4)) AS depth").where(
        "depth <> 2 OR folder <> ''"
    )
    resolved = (
        lookup(
            levels.selectExpr(
                "*", f"slice(array({', '.join(LAYER_KEY_COLUMNS)}), 1, depth) AS path"
            ),
            catalog_paths,
            ["path"],
        )
        .groupBy(*targets.columns)
        .agg(
            *to_aliased_columns(
                layer_id="min(layer_id)",
                missing=f"element_at({literal_array(ADDRESS_LEVELS)}, min(if(is_listed, NULL, depth)))",
            )
        )
    )
    resource_path = f"concat_ws('/', server_url, '{SERVICES_PATH}', nullif(folder, ''), service, '{FEATURE_SERVICE}', layer_id)"
    return resolved.selectExpr(
        *targets.columns,
        "missing",
        "if(missing IS NULL, layer_id, NULL) AS layer_id",
        f"if(missing IS NULL, {resource_path}, NULL) AS resource",
    )


def resolve_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layer id and resource path of each target, or the level of its address that does not exist."""
    resolved = resolve_targets(
        _read_targets(spark, data_dir), read_catalog_pages(spark, data_dir)
    )
    return resolved.selectExpr("target_id", "missing", "layer_id", "resource")


def suggest_target_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog layer for each unmatched target by comparing addresses, ignoring case and punctuation.

    If several layers match, returns the first in code point order and the number of matches as ``candidates``.
    """
    key_columns = ", ".join(LAYER_KEY_COLUMNS)
    normalized_address = rf"transform(array({key_columns}), name -> regexp_replace(lower(name), '[^\\p{{L}}0-9]', '')) AS loose"
    layers = materialize(
        get_layers_by_name(
            get_latest_documents(
                filter_valid_documents(read_catalog_pages(spark, data_dir))
            )
        )
    )
    suggestions = (
        layers.selectExpr("*", normalized_address)
        .groupBy("loose")
        .agg(
            *to_aliased_columns(
                meant=f"min(struct({key_columns}, layer_id))", candidates="count(*)"
            )
        )
    )
    unmatched = (
        _read_targets(spark, data_dir)
        .join(layers, list(LAYER_KEY_COLUMNS), "left_anti")
        .selectExpr("target_id", normalized_address)
    )
    return lookup(unmatched, suggestions, ["loose"], "inner").selectExpr(
        "target_id", "meant.*", "candidates"
    )


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each target's field list against its layer's schema and report the first unknown field."""
    verdict_conditions = {
        "no_schema": "field_types IS NULL",
        "empty": f"size({_FIELDS}) = 0",
        "unknown_field": f"{_FIRST_UNKNOWN_FIELD} IS NOT NULL",
    }
    return _join_current_schema(_read_targets(spark, data_dir), data_dir).selectExpr(
        "target_id",
        f"{first_matching_label(verdict_conditions, 'valid')} AS verdict",
        f"{_FIRST_UNKNOWN_FIELD} AS first_unknown",
    )


def validate_load_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per target and error in its operation, batch size, radius, SRID, field types or update list."""
    update_field = lists.get_field_name("entry")
    is_text = f"field_types[{update_field}] = '{FieldType.TEXT}'"
    problem_conditions = {
        "operation": f"array_contains({literal_array(Operation)}, operation) IS NOT TRUE",
        "batch_size": "batch_size < 1",
        "radius": "radius < 0",
        "spatial_reference": f"NOT array_contains({literal_array(SRID_BY_NAME)}, spatial_reference)",
        "update_unlisted": f"exists({_UPDATES}, entry -> NOT array_contains({_FIELDS}, {update_field}))",
        "field_type": f"exists({_FIELDS}, name -> NOT array_contains({literal_array(FieldType)}, field_types[name]))",
        "signed_text": f"exists({_UPDATES}, entry -> {lists.is_signed('entry')} AND {is_text})",
    }
    problem_exprs = ", ".join(
        f"if({condition}, {literal(problem)}, NULL)"
        for problem, condition in problem_conditions.items()
    )
    return _join_current_schema(_read_targets(spark, data_dir), data_dir).selectExpr(
        "target_id", f"explode(array_compact(array({problem_exprs}))) AS problem"
    )


def bind_targets(targets: DataFrame, docs: DataFrame, schemas: DataFrame) -> DataFrame:
    """Validate each target's URL, address, layer schema and field list, in that order.

    :return: the targets with defaults applied, ``layer_id``, ``resource``, the listed ``fields`` with
        their types, and a ``status`` that is ``ok`` or names the first failed check.
    """
    status_conditions = {
        "bad_url": "(server_url RLIKE '^https?://') IS NOT TRUE",
        **{f"no_{level}": f"missing = '{level}'" for level in ADDRESS_LEVELS},
        "no_schema": "field_types IS NULL",
        "read_only": "editable IS NOT TRUE",
        "not_point": "geometry_type IS DISTINCT FROM 'POINT'",
        "bad_header": f"size({_FIELDS}) = 0 OR {_FIRST_UNKNOWN_FIELD} IS NOT NULL",
    }
    resolved = resolve_targets(targets.fillna("", ["folder"]), docs)
    typed_fields = f"transform({_FIELDS}, field -> struct(field AS name, field_types[field] AS type)) AS fields"
    return (
        lookup(resolved, get_latest_schemas(schemas).drop("rank"), LAYER_KEY_COLUMNS)
        .selectExpr(
            *targets.columns,
            "layer_id",
            "resource",
            typed_fields,
            f"{first_matching_label(status_conditions, 'ok')} AS status",
        )
        .fillna({"batch_size": DEFAULT_CHUNK_SIZE, "radius": DEFAULT_RADIUS})
    )


def bind_layer_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each target, publishing valid ones to the ``usable`` table and invalid ones to ``refused``."""
    targets, schemas = (
        read_table(spark, data_dir, name) for name in ("layer_targets", "layer_schemas")
    )
    bound_targets = materialize(
        bind_targets(targets, read_catalog_pages(spark, data_dir), schemas)
    )
    TableStore.at(spark, output).replace(
        usable=bound_targets.where("status = 'ok'").drop("status"),
        refused=bound_targets.where("status <> 'ok'").selectExpr(
            *targets.columns, "status"
        ),
    )
    return bound_targets.selectExpr(
        "target_id", "status", "if(status = 'bad_url', NULL, layer_id) AS layer_id"
    )


def schema_drift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's fields that were dropped or changed type in the latest version of its layer's schema."""
    changes = (
        get_latest_schemas(read_table(spark, data_dir, "layer_schemas"), versions=2)
        .selectExpr(
            *LAYER_KEY_COLUMNS, "rank", "explode(field_types) AS (field_name, type)"
        )
        .groupBy(*LAYER_KEY_COLUMNS, "field_name")
        .agg(
            *to_aliased_columns(
                old_type="max(if(rank = 2, type, NULL))",
                new_type="max(if(rank = 1, type, NULL))",
            )
        )
        .where("old_type IS NOT NULL AND old_type IS DISTINCT FROM new_type")
    )
    target_fields = _read_targets(spark, data_dir).selectExpr(
        "target_id",
        *LAYER_KEY_COLUMNS,
        "explode(array_distinct(split(field_list, ';'))) AS field_name",
    )
    return lookup(
        target_fields, changes, [*LAYER_KEY_COLUMNS, "field_name"], "inner"
    ).selectExpr(
        "target_id",
        "field_name",
        "if(new_type IS NULL, 'dropped', 'retyped') AS change",
        "old_type",
        "new_type",
    )


def _read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layer_targets").fillna("", ["folder"])


def _join_current_schema(targets: DataFrame, data_dir: str) -> DataFrame:
    schemas = get_latest_schemas(
        read_table(targets.sparkSession, data_dir, "layer_schemas")
    )
    return lookup(targets, schemas.drop("rank"), LAYER_KEY_COLUMNS)
