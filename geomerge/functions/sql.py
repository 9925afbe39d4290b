"""Helpers for quoting and building Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Sql = str
"""A Spark SQL expression."""


def quoted(name: str) -> Sql:
    """Quote a column or field name as an identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | None) -> Sql:
    """Build an escaped string literal, or a typed null for ``None``."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + "".join(f"\\u{ord(c):04X}" if c in "'\\$" or c < " " else c for c in value)
        + "'"
    )


def literal_array(values: Iterable[str]) -> Sql:
    """Build a string array literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def number_array(values: Iterable[float], kind: str = "BIGINT") -> Sql:
    """Build a constant numeric array, encoded as one string so that it parses quickly even with thousands of elements."""
    joined_values = ",".join(map(str, values))
    elements = f"split('{joined_values}', ',')" if joined_values else "array()"
    return f"CAST({elements} AS ARRAY<{kind}>)"


def double(value: float) -> Sql:
    """Build a double literal that preserves the full precision of ``value``."""
    return f"double('{float(value)!r}')"


def struct(fields: Mapping[str, Sql]) -> Sql:
    """Build a struct with the given field names and values."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def first_matching_label(
    conditions: Mapping[str, Sql], default: str | None = None
) -> Sql:
    """Build an expression that returns the first label whose condition is true, or ``default`` if none is."""
    if not conditions:
        return literal(default)
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``name`` to ``value`` within ``body`` so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(**columns: Sql) -> Sql:
    """Build a select expression that evaluates each of ``columns`` exactly once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    re-parse the same text for every reference. A generator acts as a barrier to this predicate pushdown.
    """
    return f"inline(array({struct(columns)}))"


def to_aliased_columns(**expressions: Sql) -> list[Column]:
    """Convert expressions to aliased columns for methods that do not accept SQL, such as ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def build_join_condition(conditions: Iterable[Sql]) -> Column:
    """Combine predicates with ``AND`` into a join condition."""
    return F.expr(" AND ".join(conditions))
