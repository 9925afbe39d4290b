"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

Those queries define each job's expected output in plain SQL, without grids or slices. Spark never runs them;
the tests compare each job with its reference query.
"""


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def integer(expr: str) -> str:
    """Build SQL that parses a string as an integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INTEGER) END"


def great_circle_metres(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build SQL for the great-circle distance in metres between two points given in degrees."""
    haversine = (
        f"sin(radians({y2} - {y1}) / 2) ** 2"
        f" + cos(radians({y1})) * cos(radians({y2})) * sin(radians({x2} - {x1}) / 2) ** 2"
    )
    return f"2 * 6371000 * asin(sqrt(least(1, greatest(0, {haversine}))))"


def utc_date(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"DATE '1970-01-01' + floor(epoch_us({timestamp}) / 86400000000)::INTEGER"


def build_hit_log_ctes(radius: int = 1000) -> str:
    """Build the CTEs over the hit log.

    ``hits`` contains every record with its typed values, ``pairs`` every position-place pair within the radius,
    ``placed`` every record with its nearest place if any, and ``applied`` the valid records that matched a place.
    """
    return f"""
    WITH parsed AS (
        SELECT *, {number("longitude")} AS lon, {number("latitude")} AS lat,
               {integer("hit")} AS hit_value, {number("score")} AS score_value
        FROM hit_records),
    hits AS (
        SELECT *, coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false) AS positioned,
               positioned AND (hit IS NULL OR hit_value IS NOT NULL)
                          AND (score IS NULL OR score_value IS NOT NULL) AS valid,
               CASE WHEN positioned THEN lon END AS x, CASE WHEN positioned THEN lat END AS y
        FROM parsed),
    positions AS (SELECT x, y, min(seq) AS first_seq, count(*) AS records FROM hits WHERE positioned GROUP BY x, y),
    located AS (SELECT oid, geom.x AS x, geom.y AS y FROM places WHERE abs(geom.x) <= 180 AND abs(geom.y) <= 90),
    pairs AS (
        SELECT *, row_number() OVER (PARTITION BY first_seq ORDER BY round(distance * 1000), oid) AS nearness
        FROM (SELECT p.*, l.oid, {great_circle_metres("p.x", "p.y", "l.x", "l.y")} AS distance
              FROM positions p JOIN located l ON l.y BETWEEN p.y - {radius} / 111000 AND p.y + {radius} / 111000)
        WHERE distance <= {radius}),
    placed AS (
        SELECT h.*, n.oid, n.distance FROM hits h LEFT JOIN (FROM pairs WHERE nearness = 1) n USING (x, y)),
    applied AS (FROM placed WHERE valid AND oid IS NOT NULL)
    """


HITS_CTES = build_hit_log_ctes()

READINGS_CTES = f"""
    WITH sourced AS (
        SELECT *, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN 'xy'
                       WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'latlon' END AS source
        FROM survey_records),
    parsed AS (
        SELECT *, CASE source WHEN 'xy' THEN {number("x")} WHEN 'latlon' THEN {number("longitude")} END AS px,
               CASE source WHEN 'xy' THEN {number("y")} WHEN 'latlon' THEN {number("latitude")} END AS py,
               CASE source WHEN 'xy' THEN {number("z")} END AS pz,
               CASE WHEN source = 'latlon' OR spatial_reference = 'Wgs84' THEN 4326
                    WHEN spatial_reference = 'WebMercator' THEN 3857 END AS srid,
               {integer("stock")} AS stock_value, {number("volume")} AS volume_value
        FROM sourced),
    readings AS (
        SELECT *, CASE WHEN spatial_reference NOT IN ('Wgs84', 'WebMercator') THEN 'reference'
                       WHEN source IS NULL THEN 'missing'
                       WHEN px IS NULL OR py IS NULL THEN 'not_a_number'
                       WHEN source = 'xy' AND z IS NOT NULL AND pz IS NULL THEN 'not_a_number'
                       WHEN srid = 4326 AND (abs(px) > 180 OR abs(py) > 90) THEN 'out_of_range' END AS error
        FROM parsed),
    projected AS MATERIALIZED (
        SELECT *, CASE WHEN srid = 4326 THEN 6378137 * radians(px) ELSE px END AS mx,
               CASE WHEN srid = 4326 THEN 6378137 * ln(tan(pi() / 4 + radians(py) / 2)) ELSE py END AS my
        FROM readings WHERE error IS NULL AND (srid IS DISTINCT FROM 4326 OR abs(py) < 90)),
    pairs AS (
        SELECT p.*, a.oid, sqrt((a.geom.x - mx) ** 2 + (a.geom.y - my) ** 2) AS distance
        FROM projected p JOIN assets a ON a.geom.y BETWEEN my - 11 AND my + 11 AND a.geom.x BETWEEN mx - 11 AND mx + 11
        WHERE distance <= 10),
    applied AS (
        FROM pairs WHERE (stock IS NULL OR stock_value IS NOT NULL) AND (volume IS NULL OR volume_value IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY seq ORDER BY round(distance * 1000), oid) = 1)
    """
"""CTEs over the survey records: ``readings``, ``projected`` readings, reading-asset ``pairs`` and ``applied`` matches."""


def add_aggregate(stored: str, incoming: str) -> str:
    """Build SQL that adds a group's incoming values to the stored value. The result is null only if all are null."""
    return f"coalesce({stored} + sum({incoming}), {stored}, sum({incoming}))"


def subtract_aggregate(stored: str, incoming: str) -> str:
    """Build SQL that subtracts a group's incoming values from the stored value.

    If the stored value is null, the earliest non-null incoming value replaces it and the rest are subtracted.
    """
    first_value = f"arg_min({incoming}, seq) FILTER ({incoming} IS NOT NULL)"
    return f"coalesce({stored} - sum({incoming}), {stored}, {first_value} - (sum({incoming}) - {first_value}))"


def assign_aggregate(stored: str, incoming: str) -> str:
    """Build SQL for a group's last non-null incoming value, falling back to the stored value."""
    return (
        f"coalesce(arg_max({incoming}, seq) FILTER ({incoming} IS NOT NULL), {stored})"
    )
