"""DuckDB reference queries for the ``geometry`` reports."""

from geomerge.plain_sql import HITS_CTES, READINGS_CTES, great_circle_metres

POINTS_OF_READINGS = f"""{READINGS_CTES}
    SELECT seq, r.source, p.px AS x, p.py AS y, p.pz AS z, p.srid, r.error
    FROM readings r LEFT JOIN (FROM readings WHERE error IS NULL) p USING (seq)
"""

XYZ_POINTS_OF_READINGS = f"""{READINGS_CTES}
    SELECT seq, p.px AS x, p.py AS y, p.pz AS z, p.srid,
           CASE WHEN r.error = 'reference' OR r.source = 'xy' THEN r.error ELSE 'missing' END AS error
    FROM readings r LEFT JOIN (FROM readings WHERE error IS NULL AND source = 'xy') p USING (seq)
"""

POINTS_OF_HITS = f"""{HITS_CTES}
    SELECT seq, x, y, CASE WHEN positioned THEN 4326 END AS srid,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
                WHEN lat IS NULL OR lon IS NULL THEN 'not_a_number'
                WHEN NOT positioned THEN 'out_of_range' END AS error
    FROM hits
"""

SPATIAL_REFERENCES_PER_DEVICE = """
    SELECT device_id, spatial_reference,
           CASE spatial_reference WHEN 'Wgs84' THEN 4326 WHEN 'WebMercator' THEN 3857 END AS srid,
           coalesce(spatial_reference IN ('Wgs84', 'WebMercator'), true) AS accepted, count(*) AS readings
    FROM survey_records GROUP BY device_id, spatial_reference
"""

PROJECTED_READINGS = f"""{READINGS_CTES}
    SELECT seq, mx AS x, my AS y, p.pz AS z, coalesce(r.error, CASE WHEN mx IS NULL THEN 'pole' END) AS error
    FROM readings r LEFT JOIN projected p USING (seq)
"""

_STEPS_CTES = f"""{READINGS_CTES},
    fixes AS (
        SELECT upload_id, seq, pz AS z, row_number() OVER (PARTITION BY upload_id ORDER BY seq) AS turn,
               CASE WHEN srid = 4326 THEN px ELSE degrees(px / 6378137) END AS x,
               CASE WHEN srid = 4326 THEN py ELSE degrees(2 * atan(exp(py / 6378137)) - pi() / 2) END AS y
        FROM readings WHERE error IS NULL),
    steps AS (
        SELECT b.upload_id, b.seq, a.seq AS previous_seq, {great_circle_metres("a.x", "a.y", "b.x", "b.y")} AS ground,
               b.z - a.z AS rise, sqrt(ground ** 2 + rise ** 2) AS slope
        FROM fixes a JOIN fixes b ON a.upload_id = b.upload_id AND a.turn + 1 = b.turn)
"""

STEPS_OF_WALKS = f"""{_STEPS_CTES}
    SELECT seq, previous_seq, round(ground, 3) AS ground_m, round(slope, 3) AS slope_m FROM steps
"""

GROUND_LENGTHS_OF_WALKS = f"""{_STEPS_CTES}
    SELECT upload_id, count(*) AS steps, round(sum(ground), 3) AS length_m, round(max(ground), 3) AS longest_step_m
    FROM steps GROUP BY upload_id
"""

SLOPE_LENGTHS_OF_WALKS = f"""{_STEPS_CTES}
    SELECT upload_id, count(*) AS steps, round(sum(slope), 3) AS slope_length_m,
           round(sum(greatest(rise, 0)), 3) AS climb_m
    FROM steps WHERE rise IS NOT NULL GROUP BY upload_id
"""

_FEATURES_CTE = """
    WITH features AS (
        SELECT layer, oid, name, geom.x AS x, geom.y AS y, geom.z AS z, geom.srid AS srid,
               CASE WHEN geom IS NULL THEN 'missing'
                    WHEN (isfinite(x) AND isfinite(y)) IS NOT TRUE THEN 'empty'
                    WHEN layer = 'places' AND (abs(x) > 180 OR abs(y) > 90) THEN 'out_of_range'
                    ELSE 'located' END AS state
        FROM (SELECT 'places' AS layer, oid, name, geom FROM places
              UNION ALL SELECT 'assets', oid, name, geom FROM assets))
"""

FEATURES_WITH_GEOMETRY_STATE = f"{_FEATURES_CTE} SELECT * FROM features"

REPROJECTED_FEATURES = f"""{_FEATURES_CTE},
    checked AS (
        SELECT *, CASE WHEN state <> 'located' THEN 'unlocated'
                       WHEN layer = 'places' AND abs(y) = 90 THEN 'pole' END AS error
        FROM features)
    SELECT layer, oid, 6378137 * radians(x) AS x, 6378137 * ln(tan(pi() / 4 + radians(y) / 2)) AS y, z,
           3857 AS srid, error
    FROM checked WHERE error IS NULL AND layer = 'places'
    UNION ALL
    SELECT layer, oid, degrees(x / 6378137), degrees(2 * atan(exp(y / 6378137)) - pi() / 2), z, 4326, error
    FROM checked WHERE error IS NULL AND layer = 'assets'
    UNION ALL
    SELECT layer, oid, NULL, NULL, NULL, NULL, error FROM checked WHERE error IS NOT NULL
"""

DRIFT_OF_PLACES = f"""
    SELECT oid, CASE WHEN usable IS NOT TRUE THEN 'no_attributes' WHEN drift <= 10 THEN 'ok'
                     WHEN geom.x = latitude AND geom.y = longitude THEN 'swapped'
                     WHEN located IS NOT TRUE THEN 'unlocated' ELSE 'drifted' END AS verdict,
           round(drift, 3) AS drift_m
    FROM (SELECT *, abs(longitude) <= 180 AND abs(latitude) <= 90 AS usable,
                 abs(geom.x) <= 180 AND abs(geom.y) <= 90 AS located,
                 CASE WHEN usable AND located THEN {great_circle_metres("longitude", "latitude", "geom.x", "geom.y")} END AS drift
          FROM places)
"""
