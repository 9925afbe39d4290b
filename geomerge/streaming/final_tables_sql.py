"""DuckDB SQL for the expected output tables of the streaming jobs after all input has been processed."""

from geomerge.catalog.harvest_sql import CATALOG_CTES
from geomerge.plain_sql import (
    HITS_CTES,
    READINGS_CTES,
    assign_aggregate,
    subtract_aggregate,
    utc_date,
)

STOCK_PER_ASSET = f"""{READINGS_CTES}
    SELECT oid, {subtract_aggregate("a.stock", "stock_value")}::BIGINT AS stock,
           {assign_aggregate("a.volume", "volume_value")} AS volume, count(seq) AS updates
    FROM assets a LEFT JOIN applied USING (oid) GROUP BY oid, a.stock, a.volume
"""

FIRST_DELIVERIES = """
    SELECT payload_id, feed_id, file_name, octet_length(body) AS body_bytes
    FROM payloads QUALIFY row_number() OVER (PARTITION BY feed_id, body ORDER BY payload_id) = 1
"""

HITS_PER_PLACE_AND_HOUR = f"""{HITS_CTES}
    SELECT oid, make_timestamp(floor(epoch_us(logged_at) / 3600000000)::BIGINT * 3600000000) AS hour_start,
           count(*) AS records, coalesce(sum(hit_value), 0)::BIGINT AS hits
    FROM applied WHERE logged_at IS NOT NULL GROUP BY oid, hour_start
"""

UNKNOWN_POSITIONS = f"""{HITS_CTES}
    SELECT min(seq) AS first_seq, y AS latitude, x AS longitude, count(*) AS records,
           coalesce(sum(hit_value), 0)::BIGINT AS hits, last(name ORDER BY seq) AS name,
           max(logged_at) AS last_logged_at
    FROM placed WHERE valid AND oid IS NULL GROUP BY x, y
"""

FIRST_THRESHOLD_CROSSINGS = f"""{HITS_CTES},
    running AS (
        SELECT oid, seq, coalesce(p.hit, 0) AS stored,
               (stored + sum(coalesce(hit_value, 0)) OVER (PARTITION BY oid ORDER BY seq))::BIGINT AS counter
        FROM applied JOIN places p USING (oid))
    SELECT oid, threshold, min(seq) AS seq, arg_min(counter, seq) AS hit
    FROM (SELECT *, unnest([100, 1000, 10000, 2147483648]) AS threshold FROM running)
    WHERE stored < threshold AND counter >= threshold GROUP BY oid, threshold
"""

LOADS_PER_FEED_AND_DAY = f"""
    SELECT *, records * 1000 / nullif(duration_ms, 0) AS records_per_s
    FROM (SELECT feed_id, {utc_date("started_at")} AS load_date, count(*) AS loads,
                 count(*) FILTER (status = 'FAILED') AS failed,
                 coalesce(sum(records) FILTER (timed), 0)::BIGINT AS records,
                 coalesce(sum(duration_ms) FILTER (timed), 0)::BIGINT AS duration_ms
          FROM (SELECT DISTINCT *, status = 'SUCCESS' AND records IS NOT NULL AND duration_ms IS NOT NULL AS timed
                FROM load_log)
          GROUP BY feed_id, load_date)
"""

CURRENT_REMOTE_LAYERS = (
    f"{CATALOG_CTES} SELECT * EXCLUDE (is_current) FROM named_layers WHERE is_current"
)
