"""Exact top-k inner product search using exhaustive term-at-a-time scoring.

A vector is a sparse row of integer weights, one per term (dimension). Queries and candidates are
split into blocks, and each pair of blocks forms a tile of bounded size. Each tile builds an
inverted index of its candidates, accumulates postings term by term into dense score arrays, and
selects its top k with a partial sort. The per-tile results are then merged for each query.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, lit, size, when

from trainyard.execution import materialize
from trainyard.functions.syntax import double_literal, quote
from trainyard.llm.batches import find_run_starts
from trainyard.llm.columns import is_finite
from trainyard.llm.tiling import assign_block, explode_blocks
from trainyard.operators.ranking import top_k
from trainyard.sources.formats.spans import lengths_to_offsets

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Number of scores accumulated at once, sized to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17
# Posting lists covering at least this fraction of the candidates are stored as dense arrays.
_DENSITY_THRESHOLD = 0.1


def quantize(vector: str, scale: float) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision, or null unless all are finite."""
    weights_expr = (
        f"transform({quote(vector)}, x -> floor({double_literal(scale)} * double(x)))"
    )
    return when(is_finite(vector), expr(weights_expr))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "weights",
    skip_own: bool = True,
    block_weights: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a long ``key`` and an integer ``vector`` column; see ``quantize``. Ties go to
    the smaller key, and ``skip_own`` excludes candidates with the same key as the query. Each block
    holds about ``block_weights`` vector components.

    Rows with a null key, a null vector or a null vector element are ignored. Short or empty vectors
    are treated as zero-padded, and scores are clamped to the range of a long. Duplicate candidates
    are ranked separately, while queries with the same key are deduplicated by keeping the greatest
    vector. The result is empty if either input is empty.
    """
    if min(k, block_weights) < 1:
        raise ValueError("k and block_weights must be positive")
    queries = materialize(
        _select_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.max("weights").alias("weights"))
    )
    candidates = materialize(_select_valid_vectors(candidates, key, vector))
    query_blocks = _blocks(queries, block_weights)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        _blocks(candidates, block_weights), parallelism // query_blocks
    )

    def group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
        block_cols = query_block.alias("query_block"), candidate_block.alias(
            "candidate_block"
        )
        return df.select(*block_cols, "id", "weights").groupBy(
            "query_block", "candidate_block"
        )

    query_blocks_lit = lit(query_blocks)
    candidate_blocks_lit = lit(candidate_blocks)
    hits = (
        group_by_tile(
            queries,
            assign_block("id", query_blocks_lit),
            explode_blocks(candidate_blocks_lit),
        )
        .cogroup(
            group_by_tile(
                candidates,
                explode_blocks(query_blocks_lit),
                assign_block("id", candidate_blocks_lit),
            )
        )
        .applyInArrow(
            lambda tile_queries, tile_candidates: _search_tile(
                tile_queries, tile_candidates, k, skip_own
            ),
            "query_id long, vec_id long, score long",
        )
    )
    top_hits = top_k(hits, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_hits.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return df.selectExpr(
        f"bigint({quote(key)}) AS id",
        f"cast({quote(vector)} AS array<bigint>) AS weights",
    ).where("id IS NOT NULL AND forall(weights, x -> x IS NOT NULL)")


def _blocks(df: DataFrame, block_weights: int) -> int:
    num_weights = df.agg(F.sum(size("weights") + 1)).first()[0]
    return math.ceil((num_weights or 1) / block_weights)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    score_bound = _max_norm(queries["weights"]) * _max_norm(candidates["weights"])
    score_type = np.int32 if score_bound < 2e9 else np.int64
    index = _InvertedIndex(candidates["weights"], score_type)
    float_index = (
        _InvertedIndex(candidates["weights"], np.float64)
        if score_bound > 9e18
        else None
    )
    sentinel = np.iinfo(score_type).min
    hits = []
    for batch in queries.to_batches(max(_SCORES_PER_BATCH // len(candidate_ids), 1)):
        query_ids = batch["id"].to_numpy()
        scores = index.scores(batch["weights"])
        if float_index:
            # Integer sums wrap on overflow, so they are correct unless the final score is out of range.
            float_scores = float_index.scores(batch["weights"])
            scores[float_scores >= 2.0**63], scores[float_scores <= -(2.0**63)] = (
                -(sentinel + 1),
                sentinel + 1,
            )
        if skip_own:
            scores[query_ids[:, None] == candidate_ids] = sentinel
        rows, columns = np.nonzero(_top_k_mask(scores, k) & (scores > sentinel))
        hit_arrays = [
            query_ids[rows],
            candidate_ids[columns],
            scores[rows, columns].astype(np.int64),
        ]
        hits.append(pa.record_batch(hit_arrays, schema=_HITS_SCHEMA))
    return pa.Table.from_batches(hits).combine_chunks()


class _InvertedIndex:
    def __init__(self, vectors: pa.ChunkedArray, score_type: type):
        self._size, self._type = len(vectors), score_type
        self._postings: dict[int, tuple[np.ndarray | None, np.ndarray]] = {}
        for term, (rows, weights) in _build_postings(
            vectors.combine_chunks(), score_type
        ).items():
            if len(rows) >= _DENSITY_THRESHOLD * self._size:
                dense_weights = np.zeros(self._size, score_type)
                dense_weights[rows] = weights
                rows, weights = None, dense_weights
            self._postings[term] = rows, weights

    def scores(self, queries: pa.Array) -> np.ndarray:
        """Return one dense row of scores per query by summing the weighted postings of its terms."""
        scores = np.zeros((len(queries), self._size), self._type)
        for term, (query_rows, query_weights) in _build_postings(
            queries, self._type
        ).items():
            if term in self._postings:
                rows, weights = self._postings[term]
                scores[query_rows if rows is None else np.ix_(query_rows, rows)] += (
                    query_weights[:, None] * weights
                )
        return scores


def _build_postings(
    vectors: pa.Array, weight_type: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the row indices and weights of its nonzero entries."""
    weights = vectors.flatten().to_numpy()
    rows = pc.list_parent_indices(vectors).to_numpy()
    terms = (
        np.arange(len(rows))
        - lengths_to_offsets(pc.list_value_length(vectors).to_numpy())[rows]
    )
    nonzero = np.flatnonzero(weights)
    nonzero = nonzero[np.argsort(terms[nonzero], kind="stable")]
    terms, rows, weights = (
        terms[nonzero],
        rows[nonzero],
        weights[nonzero].astype(weight_type),
    )
    term_ranges = pairwise([*find_run_starts(terms).tolist(), len(terms)])
    return {
        int(terms[start]): (rows[start:end], weights[start:end])
        for start, end in term_ranges
    }


def _max_norm(vectors: pa.ChunkedArray) -> float:
    squares = pc.list_flatten(vectors).to_numpy().astype(float) ** 2
    return math.sqrt(
        np.bincount(pc.list_parent_indices(vectors).to_numpy(), squares).max(initial=0)
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without a full sort. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    mask = scores >= kth_score
    excess_ties = mask.sum(axis=1) - k
    for row in np.flatnonzero(excess_ties):
        mask[
            row, np.flatnonzero(scores[row] == kth_score[row])[-excess_ties[row] :]
        ] = False
    return mask
