"""DuckDB reference queries for the results of the jobs in ``layer_jobs``."""

from geomerge.plain_sql import HITS_CTES

PLACES_PER_AREA_SQL = """
    SELECT CASE WHEN abs(geom.x) <= 180 AND abs(geom.y) <= 90
                THEN floor(geom.x / 30)::INTEGER || ':' || floor(geom.y / 30)::INTEGER ELSE 'none' END AS area,
           count(*) AS features, coalesce(sum(hit), 0)::BIGINT AS hits, count(name) AS named,
           min(oid) AS min_oid, max(oid) AS max_oid
    FROM places GROUP BY area
"""

DELIVER_EDITS_SQL = f"""{HITS_CTES},
    edits AS (
        SELECT oid, (coalesce(p.hit, 0) + coalesce(sum(hit_value), 0))::BIGINT AS hit
        FROM places p JOIN applied USING (oid) GROUP BY oid, p.hit)
    SELECT oid, hit, hit BETWEEN -2147483648 AND 2147483647 AS accepted,
           CASE WHEN NOT accepted THEN 'overflow' END AS error,
           'call-' || (row_number() OVER (ORDER BY oid) - 1) // 5000 AS call_id
    FROM edits
"""
