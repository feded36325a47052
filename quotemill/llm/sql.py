"""Brute-force DuckDB SQL reference implementations of the near-duplicate queries, used in tests."""

_REACHABLE = """
    reach AS (
        SELECT id, id AS other FROM nodes
        UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other),
    components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

TEXT_DUPLICATES = rf"""
    WITH RECURSIVE nodes AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT id, unnest(
            [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(1, len(words) - 4))]) AS shingle
        FROM nodes WHERE len(words) > 0),
    sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
    links AS (
        SELECT a, b
        FROM (SELECT x.id AS a, y.id AS b, count(*) AS common
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
        WHERE 100 * common >= 85 * (x.size + y.size - common)),
    {_REACHABLE}
    SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, id = component_id AS kept
    FROM components LEFT JOIN sizes USING (id)"""

VECTOR_DUPLICATES = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector, label FROM embeddings),
    usable AS MATERIALIZED (
        FROM nodes
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0),
    links AS (
        SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
        WHERE x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.93),
    {_REACHABLE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
    FROM components"""
