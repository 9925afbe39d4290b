"""DuckDB reference queries for the reports in ``counters``."""

from geomerge.plain_sql import HITS_CTES, utc_date

CHANGES_PER_RECORD = f"""{HITS_CTES},
    after AS (
        SELECT seq, oid, p.hit AS stored_hit, p.name AS stored_name,
               coalesce(p.hit + sum(hit_value) OVER w, p.hit, sum(hit_value) OVER w)::BIGINT AS hit_after,
               coalesce(last_value(a.name IGNORE NULLS) OVER w, p.name) AS name_after
        FROM applied a JOIN places p USING (oid) WINDOW w AS (PARTITION BY oid ORDER BY seq))
    SELECT seq, oid, lag(hit_after, 1, stored_hit) OVER w AS hit_before, hit_after,
           lag(name_after, 1, stored_name) OVER w AS name_before, name_after
    FROM after WINDOW w AS (PARTITION BY oid ORDER BY seq)
"""

EXCESS_HITS_OF_RESENDS = f"""{HITS_CTES},
    contents AS (
        SELECT upload_id, list((feed_id, logged_at, name, latitude, longitude, hit, score, remark) ORDER BY seq) AS sent
        FROM hit_records GROUP BY upload_id),
    uploads AS (SELECT upload_id, upload_id > min(upload_id) OVER (PARTITION BY sent) AS resent FROM contents)
    SELECT oid, count(DISTINCT upload_id) FILTER (resent) AS resends,
           (coalesce(p.hit, 0) + coalesce(sum(hit_value), 0))::BIGINT AS hit_loaded,
           coalesce(sum(hit_value) FILTER (resent), 0)::BIGINT AS hit_excess, hit_loaded - hit_excess AS hit_corrected
    FROM applied JOIN uploads USING (upload_id) JOIN places p USING (oid) GROUP BY oid, p.hit HAVING resends > 0
"""

VOTED_NAMES_OF_NAMELESS_PLACES = f"""{HITS_CTES}
    SELECT oid, vote AS name, count(*) AS votes, (sum(count(*)) OVER (PARTITION BY oid))::BIGINT AS all_votes
    FROM (SELECT oid, seq, trim(name, ' ') AS vote FROM applied) JOIN places p USING (oid)
    WHERE vote <> '' AND coalesce(trim(p.name, ' '), '') = '' GROUP BY oid, vote
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY count(*) DESC, min(seq)) = 1
"""

COUNTERS_PER_PERIOD = f"""{HITS_CTES},
    days AS (
        SELECT oid, {utc_date("received_at")} AS valid_from, coalesce(sum(hit_value), 0)::BIGINT AS added
        FROM applied GROUP BY oid, valid_from)
    SELECT oid, valid_from, lead(valid_from) OVER w AS valid_to, added,
           (coalesce(hit, 0) + sum(added) OVER w)::BIGINT AS hit
    FROM days JOIN places USING (oid) WINDOW w AS (PARTITION BY oid ORDER BY valid_from)
"""

BUSIEST_PLACES_PER_DAY = f"""{HITS_CTES},
    days AS (
        SELECT oid, {utc_date("logged_at")} AS log_date, coalesce(sum(hit_value), 0)::BIGINT AS hits
        FROM applied WHERE logged_at IS NOT NULL GROUP BY oid, log_date)
    SELECT log_date, (row_number() OVER (PARTITION BY log_date ORDER BY hits DESC, oid))::INTEGER AS place_rank,
           oid, name, hits
    FROM days JOIN places USING (oid) QUALIFY place_rank <= 10
"""

HITS_PER_MAP_TILE = f"""{HITS_CTES}
    SELECT zoom::INTEGER AS zoom, least(floor((x + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INTEGER AS tile_x,
           floor((1 - asinh(tan(radians(y))) / pi()) / 2 * 2 ** zoom)::INTEGER AS tile_y,
           count(*) AS records, coalesce(sum(hit_value), 0)::BIGINT AS hits
    FROM (SELECT x, y, hit_value, unnest(range(13)) AS zoom FROM hits WHERE valid AND abs(y) <= 85.05) GROUP BY ALL
"""
