"""DuckDB SQL reference queries for the results of the jobs in ``record_jobs``."""

from geomerge.plain_sql import (
    HITS_CTES,
    READINGS_CTES,
    add_aggregate,
    assign_aggregate,
    subtract_aggregate,
)

_VALID_UPLOADS_CTE = "clean AS (FROM placed WHERE upload_id NOT IN (SELECT upload_id FROM hits WHERE NOT valid))"
_MAX_OID_SUBQUERY = "(SELECT coalesce(max(oid), 0) FROM places)"

APPEND_RECORDS_SQL = f"""{HITS_CTES}, {_VALID_UPLOADS_CTE}
    SELECT 'stored' AS origin, oid AS origin_id, oid, geom.x AS x, geom.y AS y, name, hit::BIGINT AS hit, score
    FROM places
    UNION ALL
    SELECT 'new', seq, {_MAX_OID_SUBQUERY} + 1 + seq - min(seq) OVER (), x, y, name, hit_value, score_value FROM clean
"""

SNAPSHOT_UPSERT_SQL = f"""{HITS_CTES}, {_VALID_UPLOADS_CTE}
    SELECT 'stored' AS origin, oid AS origin_id, oid, p.geom.x AS x, p.geom.y AS y, p.name,
           {add_aggregate("p.hit", "hit_value")}::BIGINT AS hit, p.score
    FROM places p LEFT JOIN clean USING (oid) GROUP BY oid, p.geom, p.name, p.hit, p.score
    UNION ALL
    SELECT 'new', min(seq), {_MAX_OID_SUBQUERY} + row_number() OVER (ORDER BY min(seq)), x, y, last(name ORDER BY seq),
           sum(hit_value)::BIGINT, last(score_value ORDER BY seq)
    FROM clean WHERE oid IS NULL GROUP BY x, y
"""

ATOMIC_UPLOADS_SQL = f"""{HITS_CTES},
    whole AS (FROM placed WHERE upload_id NOT IN (SELECT upload_id FROM placed WHERE NOT valid OR oid IS NULL))
    SELECT oid, {assign_aggregate("p.name", "w.name")} AS name, {add_aggregate("p.hit", "hit_value")}::BIGINT AS hit,
           {add_aggregate("p.score", "score_value")} AS score, count(DISTINCT upload_id) AS uploads
    FROM places p LEFT JOIN whole w USING (oid) GROUP BY oid, p.name, p.hit, p.score
"""

LAST_WRITE_WINS_SQL = f"""{HITS_CTES}
    SELECT oid, {assign_aggregate("p.name", "a.name")} AS name, {assign_aggregate("p.hit", "hit_value")} AS hit,
           {assign_aggregate("p.score", "score_value")} AS score, {assign_aggregate("p.latitude", "lat")} AS latitude,
           {assign_aggregate("p.longitude", "lon")} AS longitude, p.geom.x AS x, p.geom.y AS y
    FROM places p LEFT JOIN applied a USING (oid) GROUP BY oid, p.name, p.hit, p.score, p.latitude, p.longitude, p.geom
"""

ADD_VALUES_SQL = f"""{HITS_CTES}
    SELECT oid, {add_aggregate("p.hit", "hit_value")}::BIGINT AS hit, {add_aggregate("p.score", "score_value")} AS score
    FROM places p LEFT JOIN applied USING (oid) GROUP BY oid, p.hit, p.score
"""

FILL_NULLS_SQL = f"""{HITS_CTES}
    SELECT oid, {assign_aggregate("p.name", "a.name")} AS name, {add_aggregate("p.hit", "hit_value")}::BIGINT AS hit,
           {subtract_aggregate("p.score", "score_value")} AS score,
           nullif(concat_ws(';', CASE WHEN p.name IS NULL AND count(a.name) > 0 THEN 'name' END,
                                 CASE WHEN p.hit IS NULL AND count(hit_value) > 0 THEN 'hit' END,
                                 CASE WHEN p.score IS NULL AND count(score_value) > 0 THEN 'score' END), '') AS filled
    FROM places p LEFT JOIN applied a USING (oid) GROUP BY oid, p.name, p.hit, p.score
"""

SUBTRACT_VALUES_SQL = f"""{READINGS_CTES}
    SELECT oid, {subtract_aggregate("a.stock", "stock_value")}::BIGINT AS stock,
           {subtract_aggregate("a.volume", "volume_value")} AS volume
    FROM assets a LEFT JOIN applied USING (oid) GROUP BY oid, a.stock, a.volume
"""
