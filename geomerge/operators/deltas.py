"""Pre-aggregate or deduplicate records to one per position before matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from geomerge.functions.sql import Sql, to_aliased_columns, quoted, struct
from geomerge.operators.rules import UpdateAction, BoundRule
from geomerge.plans.checkpoints import materialize


def sum_deltas(
    records: DataFrame,
    rule: BoundRule,
    scope_columns: Sequence[str] = (),
    *,
    store: bool = False,
) -> DataFrame:
    """Sum records by position if their rule only adds and subtracts; otherwise pass them through.

    An aggregated record has the lowest ``seq`` of its group and the raw sums of the updated fields, with
    no sign applied yet. All other values come from the group's last record, including nulls.

    :param records: ``seq``, ``x``, ``y``, the ``fields`` struct and any other columns. An optional
        ``records`` column holds the number of input records per row and is also summed.
    :param scope_columns: additional grouping columns, such as a payload id.
    :param store: whether to materialize the aggregated records. Pass-through records are not materialized.
    """
    if rule.sums_first == "false":
        return records

    group_keys = [*scope_columns, "x", "y"]
    value_columns = ", ".join(
        name for name in records.columns if name not in (*group_keys, "seq", "records")
    )

    def last_value(column: Sql) -> Sql:
        # Each distinct ``max_by`` shuffles its own copy of ``seq``, so share one across columns if ``seq`` is a struct.
        if isinstance(records.schema["seq"].dataType, StructType):
            return f"max_by(struct({value_columns}), seq).{column}"
        return f"max_by({column}, seq)"

    def aggregate_field(name: str) -> str:
        field_ref = f"fields.{quoted(name)}"
        if rule.actions.get(name, {UpdateAction.ASSIGN}) == {UpdateAction.ASSIGN}:
            return last_value(field_ref)
        return f"if(max({rule.action[name]}) IS NULL, {last_value(field_ref)}, sum({field_ref}))"

    agg_overrides = {
        "seq": "min(seq)",
        "records": "sum(records)",
        "fields": struct(
            {
                name: aggregate_field(name)
                for name in records.schema["fields"].dataType.names
            }
        ),
    }
    agg_exprs = {
        name: agg_overrides.get(name, last_value(name))
        for name in records.columns
        if name not in group_keys
    }
    summed_df = (
        records.where(rule.sums_first)
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(**agg_exprs))
    )
    summed_df = materialize(summed_df) if store else summed_df
    return (
        summed_df
        if rule.sums_first == "true"
        else summed_df.unionByName(records.where(f"NOT {rule.sums_first}"))
    )


def first_per_position(records: DataFrame) -> DataFrame:
    """Deduplicate by ``x`` and ``y``, keeping the record with the lowest ``seq``."""
    return _deduplicate_by_position(records, "min_by")


def last_per_position(records: DataFrame) -> DataFrame:
    """Deduplicate by ``x`` and ``y``, keeping the record with the highest ``seq``."""
    return _deduplicate_by_position(records, "max_by")


def _deduplicate_by_position(records: DataFrame, agg_fn: str) -> DataFrame:
    value_columns = ", ".join(
        name for name in records.columns if name not in ("x", "y")
    )
    return (
        records.groupBy("x", "y")
        .agg(*to_aliased_columns(_rest=f"{agg_fn}(struct({value_columns}), seq)"))
        .selectExpr("x", "y", "_rest.*")
    )
