"""Parsing of field lists and update lists stored as ``;``-delimited strings. Entries are never trimmed."""

from geomerge.functions.sql import Sql


def entries(text: Sql) -> Sql:
    """Split a list into its entries. A null or empty string yields an empty array."""
    return f"if({text} <> '', split({text}, ';'), array())"


def is_signed(entry: Sql) -> Sql:
    """Check whether an update entry has a ``+`` (increment) or ``-`` (decrement) prefix."""
    return f"left({entry}, 1) IN ('+', '-')"


def get_field_name(entry: Sql) -> Sql:
    """Return the field name of an update entry, without its sign prefix."""
    return f"if({is_signed(entry)}, substring({entry}, 2), {entry})"
