"""Strict parsing of numeric strings.

Spark's casts are too lenient for ingestion: they accept ``NaN``, ``1d``, hexadecimal floats and any
whitespace padding. Each case can be detected from the first or last character or the presence of an ``x``,
which is cheaper than matching a regular expression.
"""

from geomerge.functions.sql import Sql


def to_integer(text: Sql) -> Sql:
    """Parse ASCII digits with an optional sign as a 32-bit integer. Invalid input yields null."""
    return f"try_cast(if({_has_numeric_ends(text)}, {text}, NULL) AS INT)"


def to_number(text: Sql) -> Sql:
    """Parse a decimal with optional sign, point, exponent and surrounding spaces as a finite double, or null if invalid."""
    is_decimal = f"{_has_numeric_ends(f'trim({text})')} AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    # Taking the value modulo infinity preserves finite values and turns overflowed ones into NaN.
    return f"nanvl(try_cast(if({is_decimal}, {text}, NULL) AS DOUBLE) % double('inf'), NULL)"


def is_finite(value: Sql) -> Sql:
    """Check that a double is neither infinite nor NaN. Null input yields null."""
    return f"abs({value}) < double('inf')"


def _has_numeric_ends(text: Sql) -> Sql:
    """Check that the first and last characters are plausible for a number.

    The range check relies on code point order: the signs and the decimal point come just before the digits,
    and the colon just after.
    """
    return f"{text} >= '+' AND {text} < ':' AND contains('.0123456789', substring({text}, -1))"
