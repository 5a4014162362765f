import duckdb
import numpy as np
import pytest

from tests.llm.support import reference_component_roots, table
from trainyard.llm import queries, sql
from trainyard.llm.embedding_dedup import QuantizedVectors, near_duplicate_embeddings
from trainyard.llm.exact_search import quantize, top_inner_products

WEIGHTS_SCHEMA = "vec_id long, weights array<long>"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
NAN, INF = float("nan"), float("inf")


def run_duckdb_query(folder, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
        return sorted(conn.sql(query).fetchall())


def brute_force_top_k(query_vectors, candidates, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(map(int.__mul__, query, vector)), key)
            for key, vector in candidates
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("density, largest", [(1.0, 2), (0.04, 9), (1.0, 10**8)])
def test_search_across_multiple_blocks_matches_brute_force(spark, density, largest):
    rng = np.random.default_rng(0)
    weights = rng.integers(-largest, largest + 1, (300, 24)) * (
        rng.random((300, 24)) < density
    )
    weights[::3] = weights[0]
    rows = list(enumerate(weights.tolist()))
    vectors = table(spark, WEIGHTS_SCHEMA, rows, "id", "score", "rank", "query_id")
    actual = top_inner_products(
        vectors.where("vec_id % 2 = 0"), vectors, 7, block_weights=2000
    )
    assert sorted(actual.collect()) == brute_force_top_k(rows[::2], rows, 7)


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, 5, 7]),
        (5, [-1, 5, 7]),
    ]
    vectors = table(
        spark, WEIGHTS_SCHEMA, [*valid_rows, (6, None), (7, [1, None]), (None, [9])]
    )
    actual = top_inner_products(vectors, vectors, 20).collect()
    assert sorted(actual) == brute_force_top_k(valid_rows[:-1], valid_rows, 20)
    first_vector = vectors.limit(1)
    assert top_inner_products(
        first_vector, first_vector, 1, skip_own=False
    ).collect() == [(1, 1, 1, 5)]
    assert top_inner_products(vectors, vectors.limit(0), 1).collect() == []
    assert top_inner_products(vectors.limit(0), vectors, 1).collect() == []


def test_large_scores_are_exact_and_saturate_on_long_overflow(spark):
    vectors = table(
        spark, WEIGHTS_SCHEMA, [(1, [2**61, 1]), (2, [3, 1]), (3, [4, 1]), (4, [-5, 0])]
    )
    actual = (
        top_inner_products(vectors.limit(1), vectors, 3)
        .select("vec_id", "score")
        .collect()
    )
    assert actual == [(3, 2**63 - 1), (2, 3 * 2**61 + 1), (4, 1 - 2**63)]


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = table(
        spark,
        "v array<float>",
        zip([[0.5, -0.001], None, [NAN], [1.0, -INF], [None], []]),
    )
    assert [vector for (vector,) in vectors.select(quantize("v", 64)).collect()] == [
        [32, -1],
        *[None] * 4,
        [],
    ]


def test_top_k_query_matches_reference_sql(spark, corpus_folder):
    expected = run_duckdb_query(corpus_folder, sql.TOP_INNER_PRODUCTS)
    assert sorted(queries.exact_top_k(spark, corpus_folder).collect()) == expected


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_int8_cosine_upper_bound_is_valid_and_tight(width):
    unit_vectors = np.random.default_rng(width).normal(size=(200, width))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantized = QuantizedVectors.of(unit_vectors)
    slack = quantized.highest_cosines(quantized) - unit_vectors @ unit_vectors.T
    assert quantized.codes.dtype == np.int8 and 0 < slack.min() <= slack.max() < 0.03


def test_duplicates_near_threshold_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 600)] + rng.normal(
        0, 0.2, (600, 16)
    )
    vectors[::5], labels = vectors[0], rng.choice([0, 0, 0, 1, 2], 600)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    adjacency = (
        (cosines >= 0.98) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    )
    assert (np.abs(cosines - 0.98) < 0.001).sum() > 100
    roots = reference_component_roots(range(600), np.argwhere(adjacency).tolist())

    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(600), vectors.tolist(), labels.tolist()),
        "node",
        "kept",
        "vector",
    )
    actual = near_duplicate_embeddings(
        embeddings, within="label", block_rows=70
    ).collect()
    assert sorted(actual) == [
        (key, adjacency[key].sum(), root, key == root)
        for key, root in sorted(roots.items())
    ]


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [NAN, 1.0], [INF, 1.0], [None, 1.0]]
    rows = [(key, vector, 1) for key, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    duplicates = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    actual = near_duplicate_embeddings(
        table(spark, EMBEDDINGS_SCHEMA, rows + duplicates), within="label"
    ).collect()
    assert sorted(actual) == [
        *((key, 0, key, True) for key, *_ in rows),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert (
        near_duplicate_embeddings(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )


def test_embedding_duplicates_query_matches_reference_sql(spark, corpus_folder):
    expected = run_duckdb_query(corpus_folder, sql.EMBEDDING_GROUPS)
    assert (
        sorted(queries.embedding_duplicates(spark, corpus_folder).collect()) == expected
    )
