"""Strict JSON parsing that preserves the source text and type of each value.

On its own, ``from_json`` normalizes ``1.50`` to ``1.5``, cannot distinguish a nested object from a string that
looks like one, and ignores trailing content after the first value. Every scalar is therefore *tagged* before parsing:

    "text"  ->  "=text"          1.50  ->  "1.50="          true  ->  "true="

An object is then parsed as a map of tagged keys to tagged values. JSON null stays null. A nested object
or array is returned as JSON text, which starts and ends with a bracket and so cannot be mistaken for a tagged scalar.
"""

from geomerge.functions.sql import Sql, let, literal

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_UNQUOTED_SCALAR_PATTERN = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)(?![ \t\r\n]*+:)"
_SCALAR_PATTERN = literal(f"{_STRING_PATTERN}|{_UNQUOTED_SCALAR_PATTERN}")
_OBJECT_START_PATTERN = literal(r"\A[ \t\r\n]*+\{")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_OBJECT_ARRAY_SCHEMA = "array<map<string,string>>"


def has_object_root(text: Sql) -> Sql:
    """Check whether the root of a JSON document is an object."""
    return f"{text} RLIKE {_OBJECT_START_PATTERN}"


def parse_objects(text: Sql) -> Sql:
    """Parse a single JSON object or an array of objects into an array of maps. Any other input yields null."""
    tagged = f"""regexp_replace({text}, {_SCALAR_PATTERN}, {literal('"$2=$1"')})"""
    as_array = f"if({has_object_root(text)}, '[' || {tagged} || ']', {tagged})"
    # The appended sentinel has an untagged key, which no input can produce. It is the second element
    # only if the input contains exactly one value with no trailing content.
    parsed = f"""from_json('[' || {as_array} || ',[{{"end":""}}]]', 'array<{_OBJECT_ARRAY_SCHEMA}>', {_STRICT_JSON_OPTIONS})"""
    is_well_formed = (
        "size(parsed) = 2 AND get(get(parsed, 1), 0)['end'] = ''"
        " AND forall(get(parsed, 0), item -> item IS NOT NULL)"
        f" AND (size(get(parsed, 0)) = 1 OR NOT {has_object_root(text)})"
    )
    return let("parsed", parsed, f"if({is_well_formed}, parsed[0], NULL)")


def parse_nested_values(value: Sql) -> Sql:
    """Parse a nested array into its tagged elements. A value that is not an array yields null."""
    return f"from_json(if(startswith({value}, '['), {value}, NULL), 'array<string>')"


def parse_nested_objects(value: Sql) -> Sql:
    """Parse a nested array of objects and nulls. Any other value yields null."""
    return f"from_json(if(startswith({value}, '['), {value}, NULL), '{_OBJECT_ARRAY_SCHEMA}')"


def keys(obj: Sql) -> Sql:
    """Return the distinct keys of an object, with their tags removed."""
    return f"transform(array_distinct(map_keys({obj})), tagged_key -> substring(tagged_key, 2))"


def get_member(obj: Sql, key: Sql) -> Sql:
    """Return the tagged value for a key, or null if it is missing or null. Duplicate keys resolve to the last value."""
    position = f"int(array_position(reverse(map_keys({obj})), '=' || {key}))"
    return f"get(reverse(map_values({obj})), {position} - 1)"


def is_string(value: Sql) -> Sql:
    """Check whether a tagged value is a JSON string."""
    return f"startswith({value}, '=')"


def scalar_text(value: Sql) -> Sql:
    """Return the untagged text of a scalar, or null for other values. Numbers and booleans keep their source text."""
    return (
        f"CASE WHEN {is_string(value)} THEN substring({value}, 2)"
        f" WHEN endswith({value}, '=') THEN substring_index({value}, '=', 1) END"
    )
