"""DuckDB reference queries for the ``records`` reports."""

from geomerge.plain_sql import HITS_CTES

RECORDS_WITH_LAYER_FIELDS = """
    SELECT seq, name, latitude, longitude, hit, score, NULL::TIMESTAMP AS created_at FROM hit_records
"""

CONVERTED_RECORDS = f"""{HITS_CTES}
    SELECT seq, name, lat AS latitude, lon AS longitude, hit_value AS hit, score_value AS score,
           NULL::TIMESTAMP AS created_at,
           nullif(concat_ws(';', CASE WHEN h.latitude IS NOT NULL AND lat IS NULL THEN 'latitude' END,
                                 CASE WHEN h.longitude IS NOT NULL AND lon IS NULL THEN 'longitude' END,
                                 CASE WHEN h.hit IS NOT NULL AND hit_value IS NULL THEN 'hit' END,
                                 CASE WHEN h.score IS NOT NULL AND score_value IS NULL THEN 'score' END),
                  '') AS bad_fields
    FROM hits h
"""

RECORDS_WITHOUT_POSITION = f"""{HITS_CTES}
    SELECT seq, upload_id, latitude, longitude,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
                WHEN lat IS NULL OR lon IS NULL THEN 'not_a_number' ELSE 'out_of_range' END AS reason
    FROM hits WHERE NOT positioned
"""

DELTAS_PER_UPLOAD_AND_POSITION = f"""{HITS_CTES}
    SELECT min(seq) AS first_seq, upload_id, y AS latitude, x AS longitude, count(*) AS records,
           sum(hit_value)::BIGINT AS hit, sum(score_value) AS score,
           last(name ORDER BY seq) AS name, last(remark ORDER BY seq) AS remark
    FROM hits WHERE valid GROUP BY upload_id, x, y
"""

LATEST_RECORD_PER_POSITION = f"""{HITS_CTES}
    SELECT seq, y AS latitude, x AS longitude, feed_id, logged_at, name, remark
    FROM hits WHERE positioned QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY seq DESC) = 1
"""

CHUNKS_PER_UPLOAD = """
    SELECT upload_id, chunk_no, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
    FROM (SELECT *, ((row_number() OVER (PARTITION BY upload_id ORDER BY seq) - 1) // 5000)::INTEGER AS chunk_no
          FROM hit_records)
    GROUP BY upload_id, chunk_no
"""
