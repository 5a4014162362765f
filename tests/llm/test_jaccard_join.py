import re
from itertools import combinations
from random import Random

import duckdb
import pytest

from tests.llm.support import reference_component_roots, table
from trainyard.llm import jaccard_join, queries, sql
from trainyard.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)

COLUMNS = "doc_id long, text string"


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(texts, threshold_pct=75, width=5):
    sets = {key: shingles(text, width) for key, text in texts.items()}
    return {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= threshold_pct * len(sets[left] | sets[right])
    }


def words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def planted():
    """Generate synthetic clusters of edited copies above and below the threshold, plus a transitive chain."""
    rng, texts = Random(0), set()
    for cluster, edits in enumerate([1, 2, 3, 4]):
        for _ in range(45):
            tokens = words(
                1000 * cluster, 1000 * cluster + rng.randint(90, 110)
            ).split()
            for _ in range(rng.randint(edits - 1, edits)):
                tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(9)}"
            texts.add(" ".join(tokens))
    texts |= {words(9000 + 6 * step, 9060 + 6 * step) for step in range(25)}
    texts |= {
        f"{words(20_000, 20_030)} {words(30_000 + 50 * n, 30_000 + 51 * n)}"
        for n in range(20)
    }
    return dict(zip(rng.sample(range(1000), len(texts)), sorted(texts)))


@pytest.mark.parametrize("open_per_posting", [64, 0])
def test_groups_match_brute_force(spark, planted, monkeypatch, open_per_posting):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "_OPEN_PER_POSTING", open_per_posting)
    texts = planted | {
        2000 + i: next(iter(planted.values())).upper() for i in range(100)
    }
    roots = reference_component_roots(texts, brute_force_similar_pairs(texts))
    assert 10 < len(set(roots.values())) < 150
    actual = near_duplicate_groups(
        table(spark, COLUMNS, texts.items()).repartition(3)
    ).collect()
    sets = {key: frozenset(shingles(texts[key])) for key in sorted(texts)}
    canonical_ids = {ngrams: key for key, ngrams in reversed(sets.items())}
    assert sorted(actual) == [
        (key, len(ngrams), roots[key], canonical_ids[ngrams])
        for key, ngrams in sets.items()
    ]


@pytest.mark.parametrize("percent, width, fragments", [(75, 5, 8), (60, 3, 1)])
def test_pairs_and_similarities_match_brute_force(
    spark, planted, percent, width, fragments
):
    actual = similar_pairs(
        table(spark, COLUMNS, planted.items()), percent / 100, width, fragments
    ).collect()
    expected = brute_force_similar_pairs(planted, percent, width)
    assert sorted(actual) == [
        (*pair, similarity) for pair, similarity in sorted(expected.items())
    ]


@pytest.mark.parametrize("edits", [1, 4])
def test_large_cluster_above_or_below_threshold_verifies_few_pairs(
    spark, monkeypatch, edits
):
    rng, rows, pair_counts = Random(0), [], []
    for key in range(400):
        tokens = words(0, 180).split()
        for position in rng.sample(range(4, 176, 5), edits):
            tokens[position] = f"edit{key}"
        rows.append((key, " ".join(tokens)))
    original_verify = jaccard_join._FragmentIndex._verify

    def count_and_verify(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard_join._FragmentIndex, "_verify", count_and_verify)
    actual = (
        near_duplicate_groups(table(spark, COLUMNS, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == reference_component_roots(
        range(400), brute_force_similar_pairs(dict(rows))
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_grouping_handles_edge_case_rows(spark):
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[
            (5, "Two words"),
            (6, "two\x0bWORDS "),
            (7, "two words more"),
            (8, "É"),
            (9, "é"),
        ],
        *[(10, words(0, 7)), (11, words(0, 8)), (12, words(1, 9))],
        *[(13, words(100, 200_100)), (14, words(110, 200_100))],
        *[(15, "a a a a a a a"), (15, "a a a a a a a"), (None, "a a a a a")],
    ]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
        (9, 1, 9),
    ]
    expected += [
        (10, 3, 10),
        (11, 4, 10),
        (12, 4, 12),
        (13, 199_996, 13),
        (14, 199_986, 13),
    ]
    expected += [(15, 1, 15), (15, 1, 15), (None, 1, 15)]
    documents = table(spark, COLUMNS, rows, "size", "node", "digest", "component_id")
    actual = near_duplicate_groups(documents).drop("copy_of").collect()
    assert sorted(actual, key=lambda row: row.doc_id or 99) == expected


def test_dedup_keeps_smallest_id_per_group_and_preserves_columns(spark):
    rows = [
        (3, words(0, 50)),
        (1, words(0, 51)),
        (2, words(0, 50)),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, COLUMNS, rows, "later_id")
    ).collect()
    assert sorted(deduplicated) == [
        (key, text, "clash") for key, text in rows if key not in (2, 3)
    ]


def test_dedup_keeps_one_row_per_group_with_duplicate_or_null_keys(spark):
    duplicate_rows = [(1, words(0, 50))] * 3 + [(1, words(0, 51))]
    same_key_rows = [(2, words(0, 52)), (2, words(100, 150))]
    null_key_rows = [
        (None, words(0, 50)),
        (None, words(200, 250)),
        (None, words(200, 250)),
        (None, "other"),
    ]
    documents = table(
        spark,
        COLUMNS,
        duplicate_rows + same_key_rows + null_key_rows,
        "row",
        "text_hash",
        "one_stays",
    )
    deduplicated = drop_near_duplicates(documents.repartition(3))
    assert deduplicated.columns == documents.columns
    actual = sorted((row.text.split()[0], row.doc_id) for row in deduplicated.collect())
    assert actual == [("other", None), ("w0", 1), ("w100", 2), ("w200", None)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, COLUMNS, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_folder):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{corpus_folder}/documents.parquet'"
        )
        expected = sorted(conn.sql(sql.JACCARD_GROUPS).fetchall())
    assert sorted(queries.jaccard_groups(spark, corpus_folder).collect()) == expected
