"""Connected components of an edge list, using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps are
aggregations and joins, so a high-degree node is pre-aggregated or split like any other skewed key.
Each task also contracts the edges in its own partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from trainyard.execution import materialize, stage
from trainyard.session import get_shared_folder
from trainyard.sources import files

_EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two long columns. Nodes that are their own root are omitted from the result.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    edges = edges.toDF("node", "root").where("node != root")
    with files.work_folder(spark, get_shared_folder(spark)) as staging_dir:
        while True:
            edges = stage(
                edges.mapInArrow(_contract_partition, "node long, root long"),
                staging_dir,
            )
            if _is_forest_of_stars(edges):
                return materialize(edges.distinct())
            edges = _small_star_step(stage(_large_star_step(edges), staging_dir))


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the component root of each node in ``0..num_nodes-1`` for an in-memory edge list."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([col.to_numpy() for col in edges.columns]), return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node points to exactly one root, treating roots as pointing to themselves."""
    pointers = edges.union(edges.select("root", "root"))
    return (
        pointers.groupBy("node")
        .agg(expr("min(root) < max(root) AS torn"))
        .where("torn")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's smallest neighbour, materialized so that joins on it can split skewed keys."""
    return materialize(
        edges.groupBy(F.col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return edges.join(_min_neighbours(edges, "node"), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
