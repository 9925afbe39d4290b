"""DuckDB reference queries for the ``matching`` reports."""

from geomerge.plain_sql import (
    HITS_CTES,
    READINGS_CTES,
    build_hit_log_ctes,
    great_circle_metres,
)

PLACES_IN_CIRCLES = f"""{HITS_CTES},
    circles AS MATERIALIZED (FROM area_searches WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)
    SELECT search_id, oid, name, round(distance, 3) AS distance_m
    FROM (SELECT *, {great_circle_metres("longitude", "latitude", "x", "y")} AS distance
          FROM circles JOIN located
            ON y BETWEEN latitude - coalesce(radius, 10) / 111000 AND latitude + coalesce(radius, 10) / 111000)
    JOIN places USING (oid) WHERE distance <= coalesce(radius, 10)
"""

RECORD_PLACE_PAIRS = f"""{HITS_CTES}
    SELECT seq, oid, round(distance, 3) AS distance_m FROM hits JOIN pairs USING (x, y)
"""

READING_ASSET_PAIRS = (
    f"{READINGS_CTES} SELECT seq, oid, round(distance, 3) AS distance FROM pairs"
)

RECORDS_WITH_NEAREST_PLACE = f"""{HITS_CTES}
    SELECT seq, oid, p.name AS place_name, p.hit AS place_hit, p.score AS place_score,
           round(distance, 3) AS distance_m
    FROM placed LEFT JOIN places p USING (oid)
"""

RECORD_MATCH_STATUS = f"""{build_hit_log_ctes(10)}
    SELECT seq, upload_id,
           CASE WHEN NOT positioned THEN 'no_position' WHEN oid IS NULL THEN 'unmatched' ELSE 'matched' END AS side
    FROM placed
"""

AMBIGUOUS_POSITION_MATCHES = f"""{HITS_CTES}
    SELECT first_seq, a.records, a.oid, b.oid AS runner_up_oid, candidates
    FROM pairs a JOIN pairs b USING (first_seq)
    JOIN (SELECT first_seq, count(*) AS candidates FROM pairs GROUP BY first_seq) USING (first_seq)
    WHERE a.nearness = 1 AND b.nearness = 2 AND round(b.distance * 1000) - round(a.distance * 1000) <= 10000
"""

MATCH_COUNTS_PER_RADIUS = f"""{build_hit_log_ctes(2500)},
    radii AS (SELECT unnest([10, 50, 250, 1000, 2500]) AS radius_m),
    found AS (
        SELECT radius_m, first_seq, records, count(*) AS places, arg_min(oid, nearness) AS oid
        FROM radii JOIN pairs ON distance <= radius_m GROUP BY radius_m, first_seq, records)
    SELECT radius_m,
           ((SELECT count(*) FROM hits WHERE positioned) - coalesce(sum(records), 0))::BIGINT AS unmatched,
           coalesce(sum(records) FILTER (places = 1), 0)::BIGINT AS single,
           coalesce(sum(records) FILTER (places > 1), 0)::BIGINT AS several, count(DISTINCT oid) AS places_reached
    FROM radii LEFT JOIN found USING (radius_m) GROUP BY radius_m
"""

NEAREST_PLACE_OF_UNKNOWN_POSITIONS = f"""{HITS_CTES}
    SELECT first_seq, records, best.oid AS oid, best.distance AS distance_m
    FROM (SELECT first_seq, records,
                 min({{'distance': round({great_circle_metres("p.x", "p.y", "l.x", "l.y")}, 3), 'oid': oid}})
                     FILTER (oid IS NOT NULL) AS best
          FROM (FROM positions ANTI JOIN pairs USING (first_seq)) p LEFT JOIN located l ON true
          GROUP BY first_seq, records)
"""

ASSET_TOTALS_PER_PLACE = f"""{HITS_CTES},
    in_degrees AS MATERIALIZED (
        SELECT oid AS asset, stock, volume, degrees(geom.x / 6378137) AS x,
               degrees(2 * atan(exp(geom.y / 6378137)) - pi() / 2) AS y
        FROM assets WHERE isfinite(geom.x) AND isfinite(geom.y)),
    given AS (
        SELECT *, {great_circle_metres("a.x", "a.y", "l.x", "l.y")} AS distance
        FROM in_degrees a JOIN located l ON l.y BETWEEN a.y - 0.01 AND a.y + 0.01 WHERE distance <= 1000
        QUALIFY row_number() OVER (PARTITION BY asset ORDER BY round(distance * 1000), oid) = 1)
    SELECT oid, count(asset) AS assets, coalesce(sum(stock), 0)::BIGINT AS stock, coalesce(sum(volume), 0) AS volume
    FROM places LEFT JOIN given USING (oid) GROUP BY oid
"""
