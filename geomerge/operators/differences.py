"""Diff two snapshots of a layer, such as two versions of a store."""

from pyspark.sql import DataFrame

from geomerge.functions.sql import first_matching_label, literal, quoted
from geomerge.sources.layers import Layer


def layer_differences(before: Layer, after: Layer) -> DataFrame:
    """Return one row per changed feature, comparing only the columns common to both layers.

    :return: ``oid``; ``change``, one of ``inserted``, ``removed`` and ``updated``; for an update the
        ``changed_fields``, joined by ``;``; and the feature as the structs ``before`` and ``after``.
    """
    common_columns = [
        name
        for name in before.schema.names
        if name != "oid" and name in after.schema.names
    ]
    feature_struct = f"struct({', '.join(map(quoted, common_columns))})"
    changed_field_exprs = ", ".join(
        f"if(before.{quoted(name)} <=> after.{quoted(name)}, NULL, {literal(name)})"
        for name in common_columns
    )
    change_type = first_matching_label(
        {"inserted": "before IS NULL", "removed": "after IS NULL"}, "updated"
    )
    return (
        before.features.selectExpr("oid", f"{feature_struct} AS before")
        .join(
            after.features.selectExpr("oid", f"{feature_struct} AS after"),
            "oid",
            "full",
        )
        .selectExpr(
            "oid",
            f"{change_type} AS change",
            f"if(change = 'updated', concat_ws(';', {changed_field_exprs}), NULL) AS changed_fields",
            "before",
            "after",
        )
        .where("changed_fields IS DISTINCT FROM ''")
    )
