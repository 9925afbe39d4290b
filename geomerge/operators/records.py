"""Parse text records into points and typed values. None of these transformations shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from geomerge.functions.geometry import (
    WEB_MERCATOR,
    WGS84,
    Point,
    in_degree_range,
    is_pole,
    srid_from_name,
    to_degrees,
    to_mercator,
)
from geomerge.functions.numbers import to_integer, to_number
from geomerge.functions.sql import (
    Sql,
    first_matching_label,
    let,
    literal,
    evaluate_once,
    quoted,
    struct,
)
from geomerge.sources.layers import FieldType, Layer

POSITION_FIELDS = ("latitude", "longitude")
COORDINATE_FIELDS = ("x", "y", "z", *POSITION_FIELDS)
POINT_ERRORS = ("reference", "missing", "not_a_number", "out_of_range", "pole")

_CONVERTERS = {FieldType.INTEGER: to_integer, FieldType.DOUBLE: to_number}
_PART_COLUMNS = {
    part: f"_{part}" for part in ("source", "x", "y", "z", "srid", "error")
}


def select_layer_fields(
    records: DataFrame, layer: Layer, keep: Sequence[Sql] = ()
) -> DataFrame:
    """Select the layer's fields without casting them, and add its missing attributes as typed nulls."""
    supplied_fields = _get_supplied_fields(records, layer.fields)
    return records.selectExpr(
        *keep,
        *_attribute_exprs(layer, {name: quoted(name) for name in supplied_fields}),
    )


def convert_fields(
    records: DataFrame, layer: Layer, keep: Sequence[Sql] = ()
) -> DataFrame:
    """Cast text records to the layer's attribute schema.

    Values that fail to cast become null, and their field names are listed in ``bad_fields``, separated by ``;``.
    """
    fields = _get_supplied_fields(records, layer.fields)
    values = {
        name: _value_column(name, field_type) for name, field_type in fields.items()
    }
    failures = _conversion_failures(_texts(records), fields)
    bad_field_args = "".join(
        f", if({condition}, {literal(name)}, NULL)"
        for name, condition in failures.items()
    )
    return _with_parsed_numbers(records, fields, coordinates=()).selectExpr(
        *keep,
        *_attribute_exprs(layer, values),
        f"nullif(concat_ws(';'{bad_field_args}), '') AS bad_fields",
    )


def with_point(records: DataFrame) -> DataFrame:
    """Add ``point``, a struct of ``source``, ``x``, ``y``, ``z``, ``srid`` and ``error``.

    A record that supplies ``x`` and ``y`` gets the source ``xy``, its optional ``z`` and the spatial
    reference named in its ``spatial_reference`` column. Otherwise ``latitude`` and ``longitude`` give
    a ``latlon`` point in degrees. Missing columns are treated as null. The coordinates are only valid
    when ``error`` is null.
    """
    point = struct(_PART_COLUMNS)
    return _with_point_parts(_with_parsed_numbers(records, {})).selectExpr(
        *map(quoted, records.columns), evaluate_once(point=point)
    )


def validate_and_cast_records(
    records: DataFrame,
    fields: Mapping[str, FieldType],
    srid: int | None,
    keep: Sequence[Sql] = (),
) -> DataFrame:
    """Validate text records and cast them to a layer's field types.

    :param fields: the layer's fields. Those missing from ``records`` are omitted.
    :param srid: the spatial reference to reproject the points to. Untagged x and y are assumed to be in it.
    :return: ``keep``; ``x`` and ``y``, null unless the record is valid; ``z``; a ``fields`` struct; and
        ``error``: null, one of ``POINT_ERRORS``, or the name of the first field that fails to cast.
    """
    fields = _get_supplied_fields(records, fields)
    point, reprojection_errors = _reproject_point(_PART_COLUMNS, srid)
    error = f"coalesce(_error, {first_matching_label({**reprojection_errors, **_conversion_failures(_texts(records), fields)})})"
    # Adding zero normalizes -0.0 to 0.0.
    x, y = (f"if(_any_error IS NULL, {coordinate} + 0D, NULL)" for coordinate in point)
    values = struct(
        {name: _value_column(name, field_type) for name, field_type in fields.items()}
    )
    validated = _with_point_parts(
        _with_parsed_numbers(records, fields), f"{error} AS _any_error"
    )
    return validated.selectExpr(
        *keep,
        evaluate_once(error="_any_error", x=x, y=y),
        "_z AS z",
        f"{values} AS fields",
    )


def is_invalid(
    text_exprs: Mapping[str, Sql], fields: Mapping[str, FieldType], srid: int | None
) -> Sql:
    """Build a predicate that is true if ``validate_and_cast_records`` would find an error in a record.

    It is a single expression, so it can be applied to the elements of an array.

    :param text_exprs: an expression for each column of the record, keyed by column name.
    """
    fields = {
        name: field_type for name, field_type in fields.items() if name in text_exprs
    }
    parts = _point_parts(text_exprs, "_numbers.")
    errors = (
        _point_errors(text_exprs, parts),
        _reproject_point(parts, srid)[1],
        _conversion_failures(text_exprs, fields, "_numbers."),
    )
    any_error = " OR ".join(
        condition for conditions in errors for condition in conditions.values()
    )
    return let(
        "_numbers",
        f"struct({', '.join(_parse_number_exprs(text_exprs, fields, COORDINATE_FIELDS))})",
        f"({any_error}) IS TRUE",
    )


def _reproject_point(
    parts: Mapping[str, Sql], srid: int | None
) -> tuple[Point, dict[str, Sql]]:
    """Return the record's point reprojected to ``srid``, and the condition for each reprojection error."""
    point = Point(parts["x"], parts["y"])
    if srid is None:
        return point, {}
    needs_reprojection = f"{parts['srid']} <> {srid}"
    if srid == WEB_MERCATOR:
        reprojected = to_mercator(point)
        errors = {"pole": f"{needs_reprojection} AND {is_pole(point)}"}
    else:
        reprojected = to_degrees(point)
        errors = {
            "out_of_range": f"{needs_reprojection} AND NOT {in_degree_range(reprojected)}"
        }
    return (
        Point(
            *(
                f"if({needs_reprojection}, {new}, {old})"
                for new, old in zip(reprojected, point)
            )
        ),
        errors,
    )


def _texts(records: DataFrame) -> dict[str, Sql]:
    return {name: quoted(name) for name in records.columns}


def _get_supplied_fields(
    records: DataFrame, fields: Mapping[str, FieldType]
) -> dict[str, FieldType]:
    """Return the fields present in ``records``. Matching is case-sensitive, unlike Spark's column resolution."""
    return {
        name: field_type
        for name, field_type in fields.items()
        if name in records.columns
    }


def _with_parsed_numbers(
    records: DataFrame,
    fields: Mapping[str, FieldType],
    coordinates: Sequence[str] = COORDINATE_FIELDS,
) -> DataFrame:
    """Parse each numeric field and coordinate once, into the column named by ``_value_column``."""
    return records.selectExpr(
        "*", *_parse_number_exprs(_texts(records), fields, coordinates)
    )


def _parse_number_exprs(
    text_exprs: Mapping[str, Sql],
    fields: Mapping[str, FieldType],
    coordinates: Sequence[str],
) -> list[Sql]:
    distinct_fields = dict.fromkeys(
        [
            *fields.items(),
            *((name, FieldType.DOUBLE) for name in coordinates if name in text_exprs),
        ]
    )
    return [
        f"{_CONVERTERS[field_type](text_exprs[name])} AS {_value_column(name, field_type)}"
        for name, field_type in distinct_fields
        if field_type in _CONVERTERS
    ]


def _value_column(name: str, field_type: FieldType) -> Sql:
    return quoted(name if field_type is FieldType.TEXT else f"{name} as {field_type}")


def _conversion_failures(
    text_exprs: Mapping[str, Sql], fields: Mapping[str, FieldType], prefix: str = ""
) -> dict[str, Sql]:
    """Return the cast-failure condition for each numeric field. ``prefix`` qualifies the parsed columns."""
    return {
        name: f"{text_exprs[name]} IS NOT NULL AND {prefix}{_value_column(name, field_type)} IS NULL"
        for name, field_type in fields.items()
        if field_type in _CONVERTERS
    }


def _attribute_exprs(layer: Layer, values: Mapping[str, Sql]) -> list[Sql]:
    return [
        f"{values.get(name, f'CAST(NULL AS {dtype})')} AS {quoted(name)}"
        for name, dtype in layer.features.dtypes
        if name not in ("oid", "geom")
    ]


def _with_point_parts(parsed: DataFrame, *derived_exprs: Sql) -> DataFrame:
    """Add ``_source``, ``_x``, ``_y``, ``_z``, ``_srid`` and ``_error``, followed by any columns derived from them."""
    text_exprs = _texts(parsed)
    parts = (
        f"{value} AS {_PART_COLUMNS[part]}"
        for part, value in _point_parts(text_exprs).items()
    )
    return parsed.selectExpr(
        "*",
        *parts,
        f"{first_matching_label(_point_errors(text_exprs, _PART_COLUMNS))} AS _error",
        *derived_exprs,
    )


def _point_parts(text_exprs: Mapping[str, Sql], prefix: str = "") -> dict[str, Sql]:
    """Build a point's ``source``, ``x``, ``y``, ``z`` and ``srid``. ``prefix`` qualifies the parsed columns."""
    x, y, z, latitude, longitude = (
        (
            prefix + _value_column(name, FieldType.DOUBLE)
            if name in text_exprs
            else "double(NULL)"
        )
        for name in COORDINATE_FIELDS
    )
    has_xy = _all_not_null(text_exprs, "x", "y")
    return {
        "source": first_matching_label(
            {"xy": has_xy, "latlon": _all_not_null(text_exprs, *POSITION_FIELDS)}
        ),
        "x": f"if({has_xy}, {x}, {longitude})",
        "y": f"if({has_xy}, {y}, {latitude})",
        "z": f"if({has_xy}, {z}, NULL)",
        "srid": f"if({has_xy}, {srid_from_name(_spatial_reference_expr(text_exprs))}, {WGS84})",
    }


def _point_errors(
    text_exprs: Mapping[str, Sql], parts: Mapping[str, Sql]
) -> dict[str, Sql]:
    spatial_reference = _spatial_reference_expr(text_exprs)
    x = parts["x"]
    y = parts["y"]
    z = parts["z"]
    return {
        "reference": f"{spatial_reference} IS NOT NULL AND {srid_from_name(spatial_reference)} IS NULL",
        "missing": f"NOT {_all_not_null(text_exprs, 'x', 'y')} AND NOT {_all_not_null(text_exprs, *POSITION_FIELDS)}",
        "not_a_number": f"{x} IS NULL OR {y} IS NULL OR {_all_not_null(text_exprs, 'x', 'y', 'z')} AND {z} IS NULL",
        "out_of_range": f"{parts['srid']} = {WGS84} AND NOT {in_degree_range(Point(x, y))}",
    }


def _all_not_null(text_exprs: Mapping[str, Sql], *names: str) -> Sql:
    return (
        "("
        + " AND ".join(
            f"{text_exprs[name]} IS NOT NULL" if name in text_exprs else "false"
            for name in names
        )
        + ")"
    )


def _spatial_reference_expr(text_exprs: Mapping[str, Sql]) -> Sql:
    return text_exprs.get("spatial_reference", literal(None))
