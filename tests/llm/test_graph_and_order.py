from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.llm.support import reference_component_roots, table
from trainyard.llm import components
from trainyard.llm.ordering import with_exclusive_cumsum


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE partition coalescing disabled, so no task sees the whole table."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_connected_components_handles_long_path_star_and_degenerate_edges(many_tasks):
    path = Random(0).sample(range(-50, 100), 150)
    edges = [
        *pairwise(path),
        *((1000, leaf) for leaf in range(500, 700)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    edges_df = table(many_tasks, "a long, b long", [*edges, (None, 5)]).repartition(8)
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    actual = components.connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_graph_has_no_components(spark):
    assert (
        components.connected_components(table(spark, "a long, b long", [])).collect()
        == []
    )


def test_cumsum_is_correct_across_partitions_with_skewed_key(many_tasks):
    df = many_tasks.range(3000).selectExpr("if(id % 3 = 0, 7, id) AS hot", "id")
    actual = sorted(
        with_exclusive_cumsum(df, ["hot", "id"], col("id"), "before").collect()
    )
    assert [row.before for row in actual] == list(
        accumulate((row.id for row in actual), initial=0)
    )[:-1]


def test_cumsum_keeps_one_partition_per_range(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed_df = with_exclusive_cumsum(session.range(1600), ["id"], lit(1), "position")
    assert indexed_df.where("position != id").isEmpty()
    partition_sizes = (
        indexed_df.groupBy(spark_partition_id()).agg(count("position")).collect()
    )
    assert len(partition_sizes) == 16 and max(size for _, size in partition_sizes) < 150
