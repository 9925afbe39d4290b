"""DuckDB reference queries for the ``load_log`` reports."""

RUNNING_THROUGHPUT_PER_FEED = """
    SELECT *, total_records * 1000 / nullif(total_ms, 0) AS records_per_s
    FROM (SELECT load_id, feed_id, (sum(records) OVER w)::BIGINT AS total_records,
                 (sum(duration_ms) OVER w)::BIGINT AS total_ms
          FROM (SELECT DISTINCT * FROM load_log)
          WHERE status = 'SUCCESS' AND records IS NOT NULL AND duration_ms IS NOT NULL
          WINDOW w AS (PARTITION BY feed_id ORDER BY load_id))
"""

FAILURE_STREAKS = """
    WITH loads AS (
        SELECT *, status IS DISTINCT FROM 'SUCCESS' AS bad, row_number() OVER w AS turn,
               lead(started_at) OVER w AS next_at
        FROM (SELECT DISTINCT * FROM load_log) WINDOW w AS (PARTITION BY feed_id ORDER BY started_at, load_id))
    SELECT arg_min(load_id, turn) AS first_load_id, feed_id, count(*) AS loads, min(started_at) AS began_at,
           last(next_at ORDER BY turn) AS recovered_at
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY feed_id ORDER BY turn) AS run FROM loads WHERE bad)
    GROUP BY feed_id, run HAVING count(*) >= 3
"""

RETRIES_PER_FAILED_FILE = """
    WITH attempts AS (
        SELECT *, row_number() OVER (PARTITION BY feed_id, file_name ORDER BY started_at, load_id) AS turn
        FROM (SELECT DISTINCT * FROM load_log))
    SELECT feed_id, file_name, count(*) FILTER (status = 'SUCCESS') > 0 AS recovered,
           coalesce(min(turn) FILTER (status = 'SUCCESS'), count(*)) AS attempts,
           (epoch_us(min(started_at) FILTER (status = 'SUCCESS')) - epoch_us(min(started_at))) // 1000000 AS delay_s
    FROM attempts GROUP BY feed_id, file_name HAVING count(*) FILTER (turn = 1 AND status = 'SUCCESS') = 0
"""
