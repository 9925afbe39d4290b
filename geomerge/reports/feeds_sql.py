"""DuckDB reference queries for the exact (non-approximate) reports in ``feeds``."""

from geomerge.plain_sql import HITS_CTES

QUALITY_PER_FEED = f"""{HITS_CTES}
    SELECT feed_id, feed_name, count(seq) AS records, count(seq) FILTER (NOT positioned) AS no_position,
           count(seq) FILTER (positioned AND NOT valid) AS bad_value,
           count(seq) FILTER (valid AND oid IS NOT NULL) AS matched,
           count(seq) FILTER (valid AND oid IS NULL) AS unmatched,
           count(seq) FILTER (epoch_us(received_at) - epoch_us(logged_at) > 3600000000) AS late,
           count(DISTINCT upload_id) AS uploads, count(DISTINCT upload_id) FILTER (NOT valid) AS bad_uploads
    FROM feeds FULL JOIN placed USING (feed_id) GROUP BY feed_id, feed_name
"""

HEAVY_POSITIONS = f"""{HITS_CTES}
    SELECT y AS latitude, x AS longitude, records
    FROM positions WHERE 500 * records >= (SELECT sum(records) FROM positions)
"""
