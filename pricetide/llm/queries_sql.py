"""DuckDB SQL reference implementations of some of `queries`. Used to check results in tests, not meant to scale."""

_COMPONENTS_CTE = """
paths(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT links.b, other FROM paths JOIN links ON links.a = id WHERE other < links.b
),
reach AS (SELECT id, min(other) AS label FROM paths GROUP BY id)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id <> y.id AND len(x.v) = len(y.v)
    WHERE list_cosine_similarity(x.v, y.v) >= 0.95
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, label AS component_id, id = label AS kept
FROM reach
"""

SHINGLE_GROUPS = rf"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
),
words AS (SELECT id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM nodes),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) AS shingle
    FROM words WINDOW ahead AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS MATERIALIZED (SELECT id, count(*) AS n FROM shingles GROUP BY id),
shared AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b, x.n = shared.n AND y.n = shared.n AS equal
    FROM shared JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(n, 0) AS n_shingles, label AS component_id,
    coalesce((SELECT min(b) FROM links WHERE a = id AND equal), id) AS class_id
FROM reach LEFT JOIN sizes USING (id)
"""

# The `quality_verdicts` columns that can be computed without a suffix array.
BASE_QUALITY_MEASURES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    len(w) < 50 OR 100 * coalesce(n, 0) > 50 * len(w) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
