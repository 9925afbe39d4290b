"""DuckDB reference queries for the validations in ``targets``."""

from geomerge.catalog.harvest_sql import CATALOG_CTES

_TARGET_CTES = f"""{CATALOG_CTES},
    versions AS (
        SELECT *,
               row_number() OVER (PARTITION BY server_url, folder, service, layer_name ORDER BY schema_id DESC) AS age
        FROM layer_schemas),
    fields AS (
        SELECT schema_id, field.name AS field_name, arg_max(field.type, place) AS type
        FROM (SELECT schema_id, unnest(layer_fields) AS field, generate_subscripts(layer_fields, 1) AS place
              FROM layer_schemas)
        WHERE field.name IS NOT NULL AND field.type IS NOT NULL GROUP BY ALL),
    targets AS MATERIALIZED (
        SELECT t.*, v.schema_id, editable, geometry_type
        FROM (SELECT * REPLACE (coalesce(folder, '') AS folder) FROM layer_targets) t
        LEFT JOIN (FROM versions WHERE age = 1) v USING (server_url, folder, service, layer_name)),
    listed AS (
        SELECT *, unnest(split(field_list, ';')) AS field_name, generate_subscripts(split(field_list, ';'), 1) AS place
        FROM targets),
    unknown AS (
        SELECT target_id, arg_min(field_name, place) AS first_unknown
        FROM listed ANTI JOIN fields USING (schema_id, field_name)
        WHERE schema_id IS NOT NULL AND field_list <> '' GROUP BY target_id),
    resolved AS (
        SELECT t.*, l.layer_id,
               CASE WHEN NOT EXISTS (FROM usable u WHERE u.server_url = t.server_url AND u.folder || u.service = '')
                    THEN 'server'
                    WHEN t.folder <> '' AND NOT EXISTS (
                        FROM folders f WHERE f.is_current AND f.server_url = t.server_url AND f.folder = ''
                                         AND folder_name = t.folder)
                    THEN 'folder'
                    WHEN NOT EXISTS (
                        FROM services s WHERE s.is_current AND s.server_url = t.server_url AND s.folder = t.folder
                                          AND service_name = t.service)
                    THEN 'service'
                    WHEN l.layer_id IS NULL THEN 'layer' END AS missing
        FROM targets t LEFT JOIN (FROM named_layers WHERE is_current) l USING (server_url, folder, service, layer_name))
"""

RESOLVE_LAYERS_SQL = f"""{_TARGET_CTES}
    SELECT target_id, missing, CASE WHEN missing IS NULL THEN layer_id END AS layer_id,
           CASE WHEN missing IS NULL
                THEN concat_ws('/', server_url, 'rest/services', nullif(folder, ''), service, 'FeatureServer', layer_id)
           END AS resource
    FROM resolved
"""

_NORMALIZED_ADDRESS = r"[regexp_replace(lower(name), '[^\pL0-9]', '', 'g') FOR name IN [server_url, folder, service, layer_name]]"

SUGGEST_TARGET_ADDRESSES_SQL = f"""{_TARGET_CTES},
    current_layers AS (SELECT *, {_NORMALIZED_ADDRESS} AS loose FROM named_layers WHERE is_current),
    mistyped AS (
        SELECT target_id, {_NORMALIZED_ADDRESS} AS loose
        FROM targets ANTI JOIN current_layers USING (server_url, folder, service, layer_name))
    SELECT target_id, server_url, folder, service, layer_name, layer_id,
           count(*) OVER (PARTITION BY target_id) AS candidates
    FROM mistyped JOIN current_layers USING (loose)
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY server_url, folder, service, layer_name) = 1
"""

VALIDATE_HEADERS_SQL = f"""{_TARGET_CTES}
    SELECT target_id, CASE WHEN schema_id IS NULL THEN 'no_schema' WHEN coalesce(field_list, '') = '' THEN 'empty'
                           WHEN first_unknown IS NOT NULL THEN 'unknown_field' ELSE 'valid' END AS verdict,
           first_unknown
    FROM targets LEFT JOIN unknown USING (target_id)
"""

VALIDATE_LOAD_SETTINGS_SQL = f"""{_TARGET_CTES},
    updates AS (
        SELECT *, regexp_replace(entry, '^[+-]', '') AS field_name
        FROM (SELECT target_id, schema_id, unnest(split(update_list, ';')) AS entry
              FROM targets WHERE update_list <> ''))
    SELECT target_id, 'operation' AS problem
    FROM targets WHERE (operation IN ('ADD', 'EDIT', 'ADD OR EDIT')) IS NOT TRUE
    UNION SELECT target_id, 'batch_size' FROM targets WHERE batch_size < 1
    UNION SELECT target_id, 'radius' FROM targets WHERE radius < 0
    UNION SELECT target_id, 'spatial_reference' FROM targets WHERE spatial_reference NOT IN ('Wgs84', 'WebMercator')
    UNION SELECT target_id, 'update_unlisted'
          FROM updates ANTI JOIN (FROM listed WHERE field_list <> '') USING (target_id, field_name)
    UNION SELECT target_id, 'field_type' FROM listed JOIN fields USING (schema_id, field_name)
          WHERE field_list <> '' AND type NOT IN ('INTEGER', 'DOUBLE', 'TEXT')
    UNION SELECT target_id, 'signed_text' FROM updates JOIN fields USING (schema_id, field_name)
          WHERE entry <> field_name AND type = 'TEXT'
"""

TARGET_STATUSES_SQL = f"""{_TARGET_CTES}
    SELECT target_id,
           CASE WHEN (server_url LIKE 'http://%' OR server_url LIKE 'https://%') IS NOT TRUE THEN 'bad_url'
                WHEN missing IS NOT NULL THEN 'no_' || missing WHEN schema_id IS NULL THEN 'no_schema'
                WHEN editable IS NOT TRUE THEN 'read_only' WHEN geometry_type IS DISTINCT FROM 'POINT' THEN 'not_point'
                WHEN coalesce(field_list, '') = '' OR first_unknown IS NOT NULL THEN 'bad_header'
                ELSE 'ok' END AS status,
           CASE WHEN status <> 'bad_url' AND missing IS NULL THEN layer_id END AS layer_id
    FROM resolved LEFT JOIN unknown USING (target_id)
"""

SCHEMA_DRIFT_IMPACT_SQL = f"""{_TARGET_CTES}
    SELECT DISTINCT target_id, l.field_name, CASE WHEN newer.type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
           older.type AS old_type, newer.type AS new_type
    FROM listed l JOIN (FROM versions WHERE age = 2) v USING (server_url, folder, service, layer_name)
    JOIN fields older ON older.schema_id = v.schema_id AND older.field_name = l.field_name
    LEFT JOIN fields newer ON newer.schema_id = l.schema_id AND newer.field_name = l.field_name
    WHERE newer.type IS DISTINCT FROM older.type
"""
