"""Merge rules: the operation and update list that a load applies to each record."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from geomerge.functions import lists
from geomerge.functions.sql import (
    Sql,
    first_matching_label,
    literal,
    literal_array,
    quoted,
    struct,
)
from geomerge.sources.layers import FieldType


class Operation(StrEnum):
    """How records are merged into a layer."""

    ADD = "ADD"
    """Insert every record, without matching."""
    EDIT = "EDIT"
    """Update the nearest feature in range. An unmatched record is an error."""
    UPSERT = "ADD OR EDIT"
    """Update the nearest feature in range, or insert the record if there is no match."""


class UpdateAction(StrEnum):
    """How an update modifies a field."""

    ASSIGN = "="
    ADD = "+"
    SUBTRACT = "-"


@dataclass(frozen=True)
class BoundRule:
    """A rule validated against a layer's schema, represented as SQL expressions over a record.

    The sets list the possible values of the expressions, so a merge can plan only the steps it needs.
    """

    operation: Sql
    operations: frozenset[Operation]
    action: Mapping[str, Sql]
    actions: Mapping[str, frozenset[UpdateAction]]
    sums_first: Sql
    """Whether records at the same position are summed before matching."""

    @property
    def summing_shows(self) -> bool:
        """Whether pre-aggregation can change the result, through an insert or a subtraction from null."""
        has_subtraction = any(
            UpdateAction.SUBTRACT in actions for actions in self.actions.values()
        )
        return self.sums_first != "false" and (
            has_subtraction or Operation.UPSERT in self.operations
        )


@dataclass(frozen=True)
class Rule:
    """A single operation and update list applied to an entire load.

    :param updates: entries such as ``name``, ``+hit`` and ``-stock``, as a sequence or a ``;``-delimited string.
        None or an empty string assigns every supplied field; an empty sequence updates nothing.
    """

    operation: Operation | str
    updates: Sequence[str] | str | None = None

    def bind(self, fields: Mapping[str, FieldType]) -> BoundRule:
        """Validate the rule against a layer's fields and return the bound rule.

        :raises ValueError: for an unknown operation, an unknown or duplicate field, or ``+``/``-`` on a text field.
        """
        operation = Operation(self.operation)
        actions = self._actions(fields)
        if operation is Operation.ADD:
            actions = {}
        return BoundRule(
            operation=literal(operation),
            operations=frozenset([operation]),
            action={name: literal(action) for name, action in actions.items()},
            actions={name: frozenset([action]) for name, action in actions.items()},
            sums_first=(
                "true"
                if actions and UpdateAction.ASSIGN not in actions.values()
                else "false"
            ),
        )

    def _actions(self, fields: Mapping[str, FieldType]) -> dict[str, UpdateAction]:
        if self.updates is None or self.updates == "":
            return dict.fromkeys(fields, UpdateAction.ASSIGN)
        actions = {}
        for entry in (
            self.updates.split(";") if isinstance(self.updates, str) else self.updates
        ):
            is_signed = entry.startswith((UpdateAction.ADD, UpdateAction.SUBTRACT))
            action, name = (
                (UpdateAction(entry[0]), entry[1:])
                if is_signed
                else (UpdateAction.ASSIGN, entry)
            )
            if name not in fields:
                raise ValueError(
                    f"the update list names {name!r}, which is not one of the fields {list(fields)}"
                )
            if name in actions:
                raise ValueError(f"the update list names {name!r} twice")
            if is_signed and fields[name] is FieldType.TEXT:
                raise ValueError(
                    f"the text field {name!r} cannot be added to or subtracted from"
                )
            actions[name] = action
        return actions


@dataclass(frozen=True)
class FeedRules:
    """Per-feed rules, read from each record's ``rule`` struct column.

    If the feeds have a ``radius`` column, its non-null values are used as the match radius.
    """

    def bind(self, fields: Mapping[str, FieldType]) -> BoundRule:
        """Return a bound rule whose expressions read each record's ``rule`` column."""
        return BoundRule(
            operation="rule.operation",
            operations=frozenset(Operation),
            action={name: f"rule.action.{quoted(name)}" for name in fields},
            actions={
                name: frozenset(
                    [UpdateAction.ASSIGN]
                    if field_type is FieldType.TEXT
                    else UpdateAction
                )
                for name, field_type in fields.items()
            },
            sums_first="rule.sums_first",
        )

    @staticmethod
    def rule(fields: Mapping[str, FieldType]) -> Sql:
        """Build the ``rule`` struct from a feed's ``operation`` and ``update_list``."""
        updates = lists.entries("update_list")

        def build_action_expr(name: str) -> Sql:
            sign_conditions = {
                sign: f"array_contains({updates}, {literal(sign + name)})"
                for sign in "+-"
            }
            return first_matching_label(
                {
                    **sign_conditions,
                    "=": f"size({updates}) = 0 OR array_contains({updates}, {literal(name)})",
                }
            )

        all_signed = f"size({updates}) > 0 AND forall({updates}, entry -> {lists.is_signed('entry')})"
        return struct(
            {
                "operation": "operation",
                "action": struct({name: build_action_expr(name) for name in fields}),
                "sums_first": f"operation <> {literal(Operation.ADD)} AND {all_signed}",
            }
        )

    @staticmethod
    def is_usable(fields: Mapping[str, FieldType]) -> Sql:
        """Build a predicate that is true if a feed's rule is valid.

        The operation must be known. Each updated field must be in both the feed's field list and the layer,
        and appear only once. Text fields cannot use ``+`` or ``-``.
        """
        updates = lists.entries("update_list")
        updated_fields = (
            f"transform({updates}, entry -> {lists.get_field_name('entry')})"
        )
        signed_text_entries = [
            sign + name
            for name, field_type in fields.items()
            if field_type is FieldType.TEXT
            for sign in "+-"
        ]
        allowed_fields = (
            f"array_intersect({lists.entries('field_list')}, {literal_array(fields)})"
        )
        return (
            f"coalesce(array_contains({literal_array(Operation)}, operation), false)"
            f" AND size(array_intersect({updated_fields}, {allowed_fields})) = size({updates})"
            f" AND NOT arrays_overlap({updates}, {literal_array(signed_text_entries)})"
        )
