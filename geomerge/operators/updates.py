"""The SET clause of a merge, for the common case of many records per feature.

Applying records sequentially is equivalent to taking the last assigned value plus the signed deltas after it. These
are ordinary aggregates, so even a hot key with a third of all records is partially aggregated before the shuffle.

A null incoming value is ignored. A null stored value is replaced by the first incoming value unchanged,
even when the update subtracts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from geomerge.functions.sql import Sql, to_aliased_columns, quoted, struct
from geomerge.operators.rules import UpdateAction, BoundRule
from geomerge.plans.joins import lookup


def aggregate_updates(records: DataFrame, rule: BoundRule) -> DataFrame:
    """Aggregate records with ``oid``, ``seq`` and ``fields`` into one row of ``oid`` and ``_change`` per feature."""
    supplied_fields = records.schema["fields"].dataType.names
    updated_fields = [name for name in rule.actions if name in supplied_fields]
    mixed_action_fields = [
        name
        for name in updated_fields
        if UpdateAction.ASSIGN in rule.actions[name] and len(rule.actions[name]) > 1
    ]
    if mixed_action_fields:
        last_assignment_seqs = struct(
            {
                name: f"max(if({_is_assignment(name, rule)}, seq, NULL))"
                for name in mixed_action_fields
            }
        )
        assignments_df = records.where(
            " OR ".join(_is_assignment(name, rule) for name in mixed_action_fields)
        )
        records = lookup(
            records,
            assignments_df.groupBy("oid").agg(
                *to_aliased_columns(_reset=last_assignment_seqs)
            ),
            ["oid"],
        )
    change_agg = struct(
        {
            name: _field_update_agg(name, rule, name in mixed_action_fields)
            for name in updated_fields
        }
    )
    return records.groupBy("oid").agg(*to_aliased_columns(_change=change_agg))


def aggregate_updates_by_position(records: DataFrame, rule: BoundRule) -> DataFrame:
    """Pre-aggregate records before matching, into one row of ``x``, ``y``, ``records`` and ``_part`` per position.

    The rule must have exactly one action per field.

    Spark falls back to sort aggregation when the aggregation buffer contains strings. String fields are therefore
    used as grouping keys first, which allows hash aggregation, so only each position's distinct strings are sorted.
    """
    fields_schema = records.schema["fields"].dataType
    field_aggs = {}
    text_keys = {}
    for name in (name for name in rule.actions if name in fields_schema.names):
        seq_expr = f"if(fields.{quoted(name)} IS NULL, NULL, seq)"
        if isinstance(fields_schema[name].dataType, StringType):
            text_keys[key := f"_text_{len(text_keys)}"] = f"fields.{quoted(name)}"
            field_aggs[name] = {"fold": struct({"assigned": key})}
        else:
            field_aggs[name] = {"fold": _field_update_agg(name, rule, has_reset=False)}
        if rule.actions[name] != {UpdateAction.ADD}:
            field_aggs[name]["turn"] = (
                f"max({seq_expr})"
                if UpdateAction.ASSIGN in rule.actions[name]
                else f"min({seq_expr})"
            )
    partial_agg = struct(
        {name: struct(members) for name, members in field_aggs.items()}
    )
    partials_df = (
        records.select("*", *to_aliased_columns(**text_keys))
        .groupBy("x", "y", *text_keys)
        .agg(*to_aliased_columns(records="count(*)", _part=partial_agg))
    )
    if not text_keys:
        return partials_df
    return partials_df.groupBy("x", "y").agg(
        *to_aliased_columns(
            records="sum(records)", _part=_merge_partials_agg(partials_df, rule)
        )
    )


def merge_position_aggregates(positions: DataFrame) -> DataFrame:
    """Merge ``aggregate_updates_by_position`` rows by ``oid``, giving the same result as ``aggregate_updates``."""
    change_agg = struct(
        {
            field.name: _finalize_field_agg(field)
            for field in positions.schema["_part"].dataType
        }
    )
    return positions.groupBy("oid").agg(*to_aliased_columns(_change=change_agg))


def apply_updates(features: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the result of ``aggregate_updates`` to the features.

    An integer field that is added to or subtracted from is widened to 64 bits to avoid overflow.
    """
    agg_names_by_field = {
        field.name: field.dataType.names for field in changes.schema["_change"].dataType
    }
    columns = [
        (
            f"{_updated_value(name, agg_names_by_field[name])} AS {quoted(name)}"
            if name in agg_names_by_field
            else quoted(name)
        )
        for name in features.columns
    ]
    return features.join(changes, "oid", "left").selectExpr(*columns)


def _merge_partials_agg(partials_df: DataFrame, rule: BoundRule) -> Sql:
    """Build the aggregate expression that merges several ``_part`` structs into one."""
    field_aggs = {}
    for field in partials_df.schema["_part"].dataType:
        field_aggs[field.name] = {"fold": _finalize_field_agg(field)}
        if "turn" in field.dataType.names:
            agg_func = (
                "max" if UpdateAction.ASSIGN in rule.actions[field.name] else "min"
            )
            field_aggs[field.name][
                "turn"
            ] = f"{agg_func}(_part.{quoted(field.name)}.turn)"
    return struct({name: struct(members) for name, members in field_aggs.items()})


def _finalize_field_agg(field: StructField) -> Sql:
    partial, seq = (
        f"_part.{quoted(field.name)}.{member}" for member in ("fold", "turn")
    )
    aggs = {
        "assigned": f"max_by({partial}.assigned, {seq})",
        "delta": f"sum({partial}.delta)",
        "first_subtracted": f"min_by({partial}.first_subtracted, {seq})",
    }
    return struct({name: aggs[name] for name in field.dataType["fold"].dataType.names})


def _is_assignment(name: str, rule: BoundRule) -> Sql:
    return f"({rule.action[name]} = '=' AND fields.{quoted(name)} IS NOT NULL)"


def _field_update_agg(name: str, rule: BoundRule, has_reset: bool) -> Sql:
    value = f"fields.{quoted(name)}"
    action = rule.action[name]
    actions = rule.actions[name]
    delta_applies = f"{action} IN ('+', '-') AND {value} IS NOT NULL"
    if has_reset:
        delta_applies += f" AND coalesce(seq > _reset.{quoted(name)}, true)"
    widened_value = f"({value} * 1L)"
    aggs = {}
    if UpdateAction.ASSIGN in actions:
        aggs["assigned"] = (
            f"max_by({value}, if({_is_assignment(name, rule)}, seq, NULL))"
        )
    if actions != {UpdateAction.ASSIGN}:
        aggs["delta"] = (
            f"sum(if({delta_applies}, if({action} = '-', -{widened_value}, {widened_value}), NULL))"
        )
    if UpdateAction.SUBTRACT in actions:
        aggs["first_subtracted"] = (
            f"min_by(if({action} = '-', {value}, 0), if({delta_applies}, seq, NULL))"
        )
    return struct(aggs)


def _updated_value(name: str, agg_names: list[str]) -> Sql:
    stored = quoted(name)
    change = f"_change.{quoted(name)}"
    base = (
        f"coalesce({change}.assigned, {stored})" if "assigned" in agg_names else stored
    )
    if "delta" not in agg_names:
        return base
    value_if_null = f"{change}.delta"
    if "first_subtracted" in agg_names:
        value_if_null += f" + {change}.first_subtracted + {change}.first_subtracted"
    return f"coalesce({base} + {change}.delta, {base}, {value_if_null})"
