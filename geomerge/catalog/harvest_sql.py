"""DuckDB reference queries for the reports in ``harvest``."""

CATALOG_CTES = """
    WITH objects AS MATERIALIZED (
        SELECT DISTINCT * FROM catalog_docs
        WHERE CASE WHEN json_valid(body)
                   THEN json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'error') END),
    lists AS (
        SELECT *, body -> list AS content, coalesce(json_type(content), 'NULL') AS kind
        FROM (SELECT *, unnest(CASE WHEN service = '' THEN ['folders', 'services'] ELSE ['layers'] END) AS list
              FROM objects)),
    raw_entries AS MATERIALIZED (
        SELECT doc_id, list, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS entry_no
        FROM (SELECT *, json_extract(content, '$[*]') AS items FROM lists WHERE kind = 'ARRAY')),
    misshapen AS (
        SELECT doc_id FROM lists WHERE kind NOT IN ('ARRAY', 'NULL')
        UNION ALL
        SELECT doc_id FROM raw_entries
        WHERE json_type(item) NOT IN ('NULL', CASE list WHEN 'folders' THEN 'VARCHAR' ELSE 'OBJECT' END)
           OR json_type(item -> 'name') NOT IN ('NULL', 'VARCHAR')
           OR list = 'services' AND json_type(item -> 'type') NOT IN ('NULL', 'VARCHAR')
           OR list = 'layers' AND json_type(item -> 'id') <> 'NULL'
              AND (json_type(item -> 'id') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(item ->> 'id' AS INTEGER) IS NULL)),
    usable AS MATERIALIZED (
        SELECT * EXCLUDE (body), lag(doc_id) OVER w AS previous_doc_id, lead(doc_id) OVER w IS NULL AS is_current
        FROM objects ANTI JOIN misshapen USING (doc_id)
        WINDOW w AS (PARTITION BY server_url, folder, service ORDER BY fetched_at, doc_id)),
    entries AS (FROM usable JOIN raw_entries USING (doc_id)),
    folders AS (
        SELECT DISTINCT doc_id, server_url, folder, is_current, item ->> '$' AS folder_name
        FROM entries WHERE list = 'folders' AND folder_name IS NOT NULL),
    services AS (
        SELECT DISTINCT doc_id, server_url, folder, is_current, item ->> 'name' AS service_name
        FROM entries WHERE list = 'services' AND (item ->> 'type') = 'FeatureServer' AND service_name IS NOT NULL),
    layers AS (
        SELECT *, try_cast(item ->> 'id' AS INTEGER) AS layer_id, item ->> 'name' AS layer_name
        FROM entries WHERE list = 'layers' AND layer_id IS NOT NULL AND layer_name IS NOT NULL),
    named_layers AS (
        SELECT server_url, folder, service, layer_name, min(layer_id) AS layer_id, doc_id, is_current
        FROM layers GROUP BY ALL)
"""
"""CTEs for the valid pages (``usable``) and their ``folders``, ``services``, ``layers`` and ``named_layers``."""

CATALOG_FOLDERS_SQL = (
    f"{CATALOG_CTES} SELECT doc_id, server_url, folder_name FROM folders"
)

CATALOG_SERVICES_SQL = (
    f"{CATALOG_CTES} SELECT doc_id, server_url, folder, service_name FROM services"
)

CATALOG_LAYERS_SQL = f"{CATALOG_CTES} SELECT doc_id, entry_no, server_url, folder, service, layer_id, layer_name FROM layers"

CATALOG_DRIFT_SQL = f"""{CATALOG_CTES},
    before AS (
        SELECT u.doc_id, layer_name, layer_id AS old_id FROM usable u JOIN named_layers l ON l.doc_id = previous_doc_id)
    SELECT doc_id, layer_name, previous_doc_id,
           CASE WHEN old_id IS NULL THEN 'added' WHEN layer_id IS NULL THEN 'removed' ELSE 'renumbered' END AS change,
           old_id, layer_id AS new_id
    FROM before FULL JOIN named_layers USING (doc_id, layer_name) JOIN usable USING (doc_id)
    WHERE previous_doc_id IS NOT NULL AND old_id IS DISTINCT FROM layer_id
"""

CATALOG_CRAWL_GAPS_SQL = f"""{CATALOG_CTES},
    gaps AS (
        (SELECT server_url, '' AS folder, '' AS service FROM catalog_docs
         UNION SELECT server_url, folder_name, '' FROM folders WHERE is_current AND folder = ''
         UNION SELECT server_url, folder, service_name FROM services WHERE is_current)
        EXCEPT SELECT server_url, folder, service FROM usable)
    SELECT server_url, folder, service, count(DISTINCT doc_id) AS attempts, max(fetched_at) AS last_attempt_at
    FROM gaps LEFT JOIN catalog_docs USING (server_url, folder, service) GROUP BY ALL
"""
