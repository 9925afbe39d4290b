"""Reference implementations of some jobs in DuckDB SQL. The tests compare the jobs' output against these queries."""

_CONNECTED_COMPONENTS_CTE = """
    reached(id, component_id) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT links.b, reached.component_id FROM reached JOIN links ON links.a = reached.id
    ),
    outcomes AS (
        SELECT id, min(component_id) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
        FROM reached GROUP BY id
    )
"""

SIMILAR_DOCUMENT_GROUPS_SQL = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM words),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle FROM numbered
        WINDOW next_five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY i <= greatest(n - 4, 1)
    ),
    nodes AS (SELECT doc_id AS id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY id),
    common AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    ),
    links AS (
        SELECT a, b FROM common JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
        WHERE 100 * shared >= 75 * (x.size + y.size - shared)
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS doc_id, size AS n_shingles, component_id FROM nodes JOIN outcomes USING (id)
"""

SIMILAR_EMBEDDING_GROUPS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
    ),
    links AS (
        SELECT a.id AS a, b.id AS b FROM usable a JOIN usable b ON a.id <> b.id
        WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM outcomes
"""
