"""Exact near-duplicate detection for embeddings, using tiled int8 products with error bounds.

Each unit vector is quantized as ``scale * codes + error`` with int8 codes. By the Cauchy-Schwarz
inequality, the cosine similarity of two vectors differs from the dot product of their scaled codes
by at most ``e1 + e2 + e1 * e2``, where ``e`` is the norm of a vector's quantization error. Only
pairs whose upper bound reaches the threshold are verified in double precision.

Identical vectors are deduplicated before comparison. Each group is split into blocks according to
its size, and each pair of blocks forms a tile. Tiles emit match counts and local component roots
instead of individual pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, size, when

from trainyard.execution import broadcast_if_small, materialize
from trainyard.functions.syntax import quote
from trainyard.llm.columns import is_finite
from trainyard.llm.components import connected_components, find_component_roots
from trainyard.llm.tiling import assign_block, explode_blocks

_MAX_CODE = 127
# Well above the float32 rounding error from scaling and comparing the exact code products.
_ROUNDING_MARGIN = 1e-5
_BATCH_ROWS = 256
_COMPONENTS_PER_BATCH = 1 << 18


class QuantizedVectors(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with quantization error norms in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantizedVectors:
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_CODE).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            unit_vectors - codes * scales[:, None].astype(float), axis=1
        )
        return cls(codes, scales, errors.astype(np.float32))

    def take(self, indices: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*(field[indices] for field in self))

    def highest_cosines(self, other: QuantizedVectors) -> np.ndarray:
        """Return an upper bound on the cosine similarity of every pair."""
        # Use floats to take advantage of BLAS. Sums of int8 products are exact at this precision.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        bounds = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        bounds *= self.scales[:, None]
        bounds *= other.scales
        bounds += np.outer(1 + self.errors, 1 + other.errors)
        bounds -= 1 - _ROUNDING_MARGIN
        return bounds


def near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Match vectors that share a ``within`` value and have a cosine similarity of at least ``threshold``.

    Returns one row per key: ``vec_id``, ``n_links`` (the number of other vectors it matches),
    ``component_id`` (the smallest key in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    A vector has no matches if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null ``within`` value. Vectors of different dimensions never match. Rows with the same
    key are deduplicated by keeping the greatest vector, and rows with a null key are dropped.
    Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1 or block_rows < 1:
        raise ValueError(
            "threshold must lie in [-1, 1] and block_rows must be positive"
        )
    entry_expr = f"struct({quote(vector)} AS vector, {quote(within) if within else 0} AS label) AS entry"
    is_valid = is_finite("vector") & expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0)"
    )
    rows = materialize(
        embeddings.selectExpr(f"bigint({quote(key)}) AS vec_id", entry_expr)
        .where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("entry").alias("entry"))
        .select("vec_id", "entry.*")
        .withColumn(
            "content",
            when(is_valid, expr("unhex(md5(to_json(struct(label, vector))))")),
        )
    )
    distinct_vectors = materialize(
        rows.where("content IS NOT NULL")
        .groupBy("content", "label", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    matches = materialize(_compare_in_tiles(distinct_vectors, threshold, block_rows))
    results = (
        distinct_vectors.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(matches.select("node", "root")), "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, node) AS root",
        )
    )
    return (
        rows.join(results, "content", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _compare_in_tiles(
    distinct_vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    vectors = distinct_vectors.select(
        "label", size("vector").alias("width"), "node", "copies", "vector"
    )
    block_counts = vectors.groupBy("label", "width").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    tile_keys = ["label", "width", "low", "high"]
    return (
        vectors.join(broadcast_if_small(block_counts), ["label", "width"])
        .withColumn("own", assign_block("node", col("blocks")))
        .withColumn("other", explode_blocks(col("blocks")))
        .selectExpr(
            *vectors.columns,
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own AS block",
        )
        # Without this, Spark would reuse the join's partitioning and run all tiles of a label in one task.
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            "node long, links long, root long",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the match count and local component root of each vector with a match in this tile."""
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    vectors = (
        pc.list_flatten(tile["vector"]).to_numpy().astype(float).reshape(len(nodes), -1)
    )
    # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    norms = np.linalg.norm(vectors, axis=1)
    quantized = QuantizedVectors.of(vectors / norms[:, None])

    rows = np.flatnonzero(blocks == low_block)
    columns = np.flatnonzero(blocks == high_block)
    column_vectors = quantized.take(columns)
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(rows), _BATCH_ROWS):
        batch_rows = rows[start : start + _BATCH_ROWS]
        is_candidate = (
            quantized.take(batch_rows).highest_cosines(column_vectors) >= threshold
        )
        if low_block == high_block:
            is_candidate &= batch_rows[:, None] < columns
        left, right = np.nonzero(is_candidate)
        left, right = batch_rows[left], columns[right]
        is_match = (
            _dot_products(vectors, left, right) / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        roots = find_component_roots(len(nodes), roots[left], roots[right])[roots]
    return pa.table(
        {"node": nodes, "links": match_counts, "root": nodes[roots]}
    ).filter(match_counts > 0)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    batch_size = max(_COMPONENTS_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return products
