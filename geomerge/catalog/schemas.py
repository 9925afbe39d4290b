"""Schemas of remote layers. The highest ``schema_id`` identifies a layer's current schema."""

from pyspark.sql import DataFrame

from geomerge.functions.sql import let
from geomerge.plans.windows import top_n_per_key

LAYER_KEY_COLUMNS = ("server_url", "folder", "service", "layer_name")


def get_latest_schemas(schemas: DataFrame, versions: int = 1) -> DataFrame:
    """Return the latest ``versions`` schemas per layer, with a ``rank`` (1 is current) and a ``field_types`` map.

    Fields with a null name or type are skipped. For duplicate field names, the last occurrence is used.
    """
    valid_fields = "filter(coalesce(layer_fields, array()), field -> field.name IS NOT NULL AND field.type IS NOT NULL)"
    last_type = "element_at(backwards, int(array_position(backwards.name, name))).type"
    entries = let(
        "backwards",
        f"reverse({valid_fields})",
        f"transform(array_distinct(backwards.name), name -> struct(name, {last_type}))",
    )
    return top_n_per_key(
        schemas, LAYER_KEY_COLUMNS, ["schema_id DESC"], versions
    ).selectExpr(
        *LAYER_KEY_COLUMNS,
        "rank",
        "editable",
        "geometry_type",
        f"map_from_entries({entries}) AS field_types",
    )
