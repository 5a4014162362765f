"""DuckDB reference queries that define the expected results independently of the Spark code.

They read the corpus tables as views of the same names and use all-pairs comparisons where simplest.
"""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

# Requires the tables ``nodes(id)`` and ``links(one, other)``, with each edge in both directions.
_REACHABLE = """
reachable(id, root) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT other, root FROM reachable JOIN links ON id = one WHERE root < other
)"""

# The water-filling level is the maximum of the levels obtained by capping sources in saturation order.
MIXTURE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS.format(text="text")}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS whole,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256,
       length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""

_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

TOP_INNER_PRODUCTS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings WHERE {_FINITE}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),{_REACHABLE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links,
       min(root) AS component_id, id = min(root) AS kept
FROM reachable GROUP BY id
"""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
nodes AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id AS one, b.id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),{_REACHABLE}
SELECT id AS doc_id, size AS n_shingles, min(root) AS component_id
FROM reachable JOIN nodes USING (id) GROUP BY ALL
"""
