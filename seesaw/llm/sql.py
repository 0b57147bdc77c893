"""Brute-force DuckDB versions of the corpus queries expressible in plain SQL, used as a readable spec and a cross-check."""

# Labels each node in ``nodes(id)`` with the smallest id in its connected component. ``links(a, b)`` must contain each
# edge in both directions.
_CONNECTED_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

_IS_FINITE_PREDICATE = (
    "len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))"
)

EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings WHERE {_IS_FINITE_PREDICATE}),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v) AND x.vec_id != y.vec_id
    WHERE list_dot_product(x.v, y.v) / nullif(sqrt(list_dot_product(x.v, x.v) * list_dot_product(y.v, y.v)), 0) >= 0.98
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

SHINGLE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]) AS shingle
    FROM worded
),
nodes AS (SELECT doc_id AS id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
meetings AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
),
links AS (
    SELECT a, b FROM meetings JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM components JOIN nodes USING (id)
"""

HIGHEST_INNER_PRODUCTS = f"""
WITH steps AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings WHERE {_IS_FINITE_PREDICATE} AND len(embedding) > 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM steps q JOIN steps c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Assigns each subvector to its nearest centroid in ``books_{0}``, then recomputes the centroids as ``books_{1}``.
_K_MEANS_ROUND = """
nearest_{0} AS MATERIALIZED (
    SELECT vec_id, label, part, p.v, entry,
        (list_dot_product(p.v, p.v) - 2 * list_dot_product(p.v, b.v) + list_dot_product(b.v, b.v))::BIGINT AS squared
    FROM parts p JOIN books_{0} b USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY squared, entry) = 1
),
books_{1} AS MATERIALIZED (
    SELECT part, entry, list(mean ORDER BY place) AS v
    FROM (
        SELECT part, entry, place, floor(sum(x) / count(*)) AS mean
        FROM (SELECT part, entry, unnest(v) AS x, generate_subscripts(v, 1) AS place FROM nearest_{0}) GROUP BY ALL
    )
    GROUP BY part, entry
    UNION ALL
    SELECT * FROM books_{0} ANTI JOIN nearest_{0} USING (part, entry)
),
"""

PRODUCT_CODES = f"""
WITH steps AS (
    SELECT vec_id, label, row_number() OVER (ORDER BY vec_id) - 1 AS place,
        list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v, len(embedding) // 4 AS width
    FROM embeddings WHERE {_IS_FINITE_PREDICATE}
),
parts AS MATERIALIZED (
    SELECT vec_id, label, place, part, v[part * width + 1:(part + 1) * width] AS v FROM steps, range(4) AS _(part)
),
books_0 AS (SELECT part, place AS entry, v FROM parts WHERE place < 256),
{"".join(_K_MEANS_ROUND.format(iteration, iteration + 1) for iteration in range(5))}
digest AS (
    SELECT sha256(string_agg(array_to_string(v::BIGINT[], ','), ',' ORDER BY part, entry)) AS codebooks_sha256
    FROM books_4
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(squared)::BIGINT AS error,
    (sum(sum(squared)) OVER (PARTITION BY label))::BIGINT AS label_error, (FROM digest) AS codebooks_sha256
FROM nearest_4 GROUP BY vec_id, label
"""

FILTER_STEPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
outcomes AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, filter_order[:step - 1], '') = failed AS arrives
    FROM judged, orders, range(1, 6) AS _(step) WHERE length(filter_order) = 5
),
counted AS (
    SELECT part, filter_order, step::INT AS step,
        count(*) FILTER (arrives AND NOT fails) AS kept,
        count(*) FILTER (arrives AND fails) AS removed,
        count(*) FILTER (NOT arrives AND fails) AS redundant,
        count(*) FILTER (failed = filter_order[step]) AS unique_fails,
        count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
        count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
