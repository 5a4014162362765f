from collections import Counter, defaultdict
from fractions import Fraction
from statistics import median

import duckdb
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from tests.llm.support import table, thorough_settings
from tests.support.compare import assert_rows
from trainyard.llm import queries, sql
from trainyard.llm.mixing import plan_mixture, water_fill, word_count

COLUMNS = "doc_id long, source string, words long"


def test_water_fill_redistributes_excess_from_capped_sources():
    sizes = {"tiny": 1, "small": 10, "large": 89}
    weights = {"tiny": 2, "small": 1, "large": 1}
    assert water_fill(sizes, weights, None, 3) == {"tiny": 3, "small": 30, "large": 67}
    assert water_fill(sizes, weights, 1000, 3) == {"tiny": 3, "small": 30, "large": 267}
    with pytest.raises(ValueError, match="weights"):
        water_fill(sizes, weights | {"tiny": float("nan")}, None, 3)


@thorough_settings
@for_all(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), max_size=8))
def test_targets_below_cap_are_proportional_to_weights(sources):
    sizes, weights = (
        {name: source[i] for name, source in enumerate(sources)} for i in (0, 1)
    )
    targets = water_fill(sizes, weights, None, 2)
    levels = {
        targets[name] / weights[name]
        for name in sizes
        if targets[name] < 2 * sizes[name]
    }
    assert sum(targets.values()) == sum(sizes.values()) and len(levels) <= 1
    level = max(levels, default=Fraction(0))
    assert targets == {
        name: min(2 * sizes[name], level * weights[name]) for name in sizes
    }


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\n", "a\x0bb\x0cc\rd", "a\xa0b\x1cc", "word " * 300_000]
    counts = (
        table(spark, "text string", zip(texts)).select(word_count("text")).collect()
    )
    assert [count for (count,) in counts] == [0, 0, 0, 4, 1, 300_000]


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    documents = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'rare', 'hot') AS source",
        "1 + id % 97 AS words",
    )
    weights = {"rare": 3, "hot": 1}
    mixture = plan_mixture(documents, weights, "words", seed=1)
    assert mixture == plan_mixture(documents.repartition(5), weights, "words", seed=1)
    assert mixture.sources != plan_mixture(documents, weights, "words", seed=2).sources
    for source, total_words in (
        mixture.apply(documents).groupBy("source").sum("words").collect()
    ):
        assert abs(total_words - mixture.sources[source].target) <= 97 / 2


def test_mixture_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, 10),
        (2, "a", None),
        (3, "a", 10),
        (3, "a", 10),
        (None, "b", 30),
        (4, "unweighted", 99),
    ]
    documents = table(spark, COLUMNS, rows, "copies", "target", "row", "_plan", "size")
    mixture = plan_mixture(
        documents, {None: 9, "a": 4, "b": 3, "absent": 5}, "words", budget=100
    )
    mixed = mixture.apply(documents)
    assert mixed.columns == documents.columns and {
        row[3:] for row in mixed.collect()
    } == {("clash",) * 5}
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 3, 2: 2, 3: 4, None: 1}


def test_empty_input_returns_empty_mixture(spark):
    documents = table(spark, COLUMNS, [])
    for weights in ({}, {"a": 1}):
        assert (
            plan_mixture(documents, weights, "words").apply(documents).collect() == []
        )


def test_query_targets_match_reference_sql_and_are_met_within_tolerance(
    spark, corpus_folder
):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{corpus_folder}/documents.parquet'"
        )
        expected = conn.sql(sql.MIXTURE_TARGETS).df().to_dict("records")
    result = queries.mix_sources(spark, corpus_folder)
    assert_rows(result.select("doc_id", "size", "source_size", "target"), expected)
    rows_by_source = defaultdict(list)
    for row in result.collect():
        rows_by_source[row.source].append(row)
        assert (
            row.taken == row.copies * row.size
            and row.copies - row.target // row.source_size in (0, 1)
        )
        assert row.copies <= 3
    relative_errors = []
    for rows in rows_by_source.values():
        absolute_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert absolute_error <= max(row.size for row in rows) / 2
        relative_errors.append(absolute_error / rows[0].target)
    assert median(relative_errors) < 0.005
