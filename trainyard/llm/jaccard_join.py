"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first, and pivots split that order into fragments with equal
posting counts. Each set is stored as one segment per fragment. The overlap of two sets is counted
per fragment and summed per pair, as in Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics" (2017).

Four steps prune candidate pairs without introducing false negatives:

- Identical sets are deduplicated, and sets that share too few shingles with the rest of the corpus
  are dropped.
- Prefix and positional filtering: two sets are a candidate pair only if their prefixes share a
  shingle early enough for the remaining shingles to reach the threshold.
- When only components are needed, the sets in each posting list are first compared with a single
  hub set. This merges a cluster of near-duplicates in linear time, and pairs within a component
  need no verification.
- The bitmap filter of Sandes et al. (2020) prunes most pairs in a cluster that falls just below the
  threshold. It runs inside the join, so those pairs are never emitted as rows.
"""

from __future__ import annotations

import itertools
import logging
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    xxhash64,
)

from trainyard.execution import broadcast_if_small, materialize
from trainyard.llm.columns import as_key, as_text, select_id_and_text
from trainyard.llm.components import connected_components
from trainyard.llm.shingles import Shingler, count_shared_shingles, build_shingle_sets
from trainyard.llm.tiling import assign_block, explode_blocks
from trainyard.operators.joins import join_null_safe

# A token is a shingle's global sort key: its log frequency in the high bits, followed by its hash.
_HASH_BITS, _LEVELS = 58, 31
_NUM_FRAGMENTS = 8
_SETS_PER_BLOCK = 2048
_BITMAP_WORDS = 16
# Another hub pass is only worthwhile while more than this many comparisons remain per posting.
_OPEN_PER_POSTING = 64
# The row with the smallest value of this sort key is its group's representative.
_PRECEDENCE = "struct(doc_id IS NULL AS keyless, doc_id, text_hash)"

_log = logging.getLogger(__name__)


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    num_fragments: int = _NUM_FRAGMENTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` per row.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. ``component_id`` is the smallest key in the connected component, and ``copy_of``
    is the smallest key with an identical set. Shingles are compared by fingerprints of at least
    58 bits.

    A text with fewer than ``width`` words forms a single shingle. A text that is null or has no
    words has an empty set and matches nothing. Long texts are not truncated. Each row is matched on
    its own text, even if its key is null or duplicated. Empty input produces an empty result.
    """
    corpus = _Corpus.of(documents, threshold, width, num_fragments, key, text)
    return corpus.grouped_rows().selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first_copy.doc_id, doc_id) AS copy_of",
    )


def similar_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    num_fragments: int = _NUM_FRAGMENTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all matching pairs of distinct sets as ``left_id`` < ``right_id``, with their ``jaccard``.

    Each set is identified by its ``copy_of`` value from ``near_duplicate_groups``. That function
    handles edge cases the same way and is preferable when a large cluster of near-duplicates would
    produce too many pairs.
    """
    corpus = _Corpus.of(documents, threshold, width, num_fragments, key, text)
    return (
        corpus.index.all_links()
        .join(corpus.names.selectExpr("node AS one", "doc_id AS one_id"), "one")
        .join(corpus.names.selectExpr("node AS other", "doc_id AS other_id"), "other")
        .selectExpr(
            "least(one_id, other_id) AS left_id",
            "greatest(one_id, other_id) AS right_id",
            "overlap / (sizes - overlap) AS jaccard",
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) in each group, leaving its columns unchanged.

    Each row is matched on its own text, even if its key is null or duplicated, and exact duplicate
    rows are kept only once. Content hashes break ties. Texts with no words belong to no group and
    are all kept.
    """
    grouped = _Corpus.of(
        documents, threshold, width, _NUM_FRAGMENTS, key, text
    ).grouped_rows()
    duplicates = broadcast_if_small(
        grouped.where("size > 0")
        .groupBy(expr(_PRECEDENCE).alias("listed"), "first")
        .count()
        .where("listed != first OR count > 1")
        .selectExpr("listed.doc_id", "listed.text_hash", "listed = first AS one_stays")
    )
    keyed_rows = documents.select(
        struct("*").alias("row"), *_row_identity(as_key(key), as_text(text))
    )
    join_keys = ["doc_id", "text_hash"]
    deduped = join_null_safe(keyed_rows, duplicates, join_keys, "left_anti").select(
        "row"
    )
    tied_keys = duplicates.where("one_stays")
    if not tied_keys.isEmpty():
        tied_rows = join_null_safe(
            keyed_rows, tied_keys, join_keys, "left_semi"
        ).groupBy(*join_keys)
        deduped = deduped.union(
            tied_rows.agg(expr("min_by(row, xxhash64(to_json(row))) AS row")).select(
                "row"
            )
        )
    return deduped.select("row.*")


def _row_identity(key: Column, text: Column) -> tuple[Column, Column]:
    """Return a composite key of ID and text hash to distinguish rows with null or duplicate keys."""
    return key.alias("doc_id"), xxhash64(text).alias("text_hash")


@dataclass(frozen=True)
class _Corpus:
    """Per-row set digests, a representative row per distinct set, and an index of sets that may match."""

    rows: DataFrame
    classes: DataFrame
    names: DataFrame
    index: _FragmentIndex

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        threshold: float,
        width: int,
        num_fragments: int,
        key: str,
        text: str,
    ) -> _Corpus:
        min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < min_jaccard <= 1 or num_fragments < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and fragments must be positive"
            )
        shingler = Shingler(width)
        texts = select_id_and_text(documents, key, text)
        keyed_texts = texts.select(*_row_identity(col("doc_id"), col("text")), "text")
        rows = _materialize_step(
            build_shingle_sets(keyed_texts, shingler, with_shingles=False)
        )
        shared_counts = count_shared_shingles(
            texts, shingler, rows.agg(F.sum("size")).first()[0] or 0
        )
        classes = _materialize_step(
            rows.where("size > 0")
            .groupBy("digest", "owner", "size")
            .agg(expr(f"min({_PRECEDENCE}) AS first_copy"))
            .join(shared_counts, "owner", "left")
            .selectExpr(
                "digest",
                "first_copy",
                f"n_shared >= {_min_overlap(min_jaccard)} AS may_link",
            )
        )
        candidate_ids = broadcast_if_small(
            classes.where("may_link").selectExpr("first_copy.doc_id AS wanted_id")
        )
        sets = _materialize_step(
            build_shingle_sets(
                texts.join(candidate_ids, expr("doc_id <=> wanted_id"), "left_semi"),
                shingler,
                True,
            )
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles"))
            .withColumn("node", monotonically_increasing_id())
        )
        node_lookup = _materialize_step(sets.drop("shingles"))
        return cls(
            rows,
            classes,
            node_lookup,
            _FragmentIndex.of(sets, min_jaccard, num_fragments),
        )

    def grouped_rows(self) -> DataFrame:
        """Return ``rows`` with their group (``first``) and set (``first_copy``) representatives, if any."""
        members = (
            self.names.join(self.index.components(), "node", "left")
            .join(self.classes, "digest")
            .selectExpr("digest", "first_copy", "coalesce(root, node) AS root")
        )
        representatives = _materialize_step(
            members.groupBy("root").agg(F.min("first_copy").alias("first_linked"))
        )
        representative_by_digest = members.join(representatives, "root").select(
            "digest", "first_linked"
        )
        groups = self.classes.join(
            representative_by_digest, "digest", "left"
        ).selectExpr(
            "digest", "first_copy", "coalesce(first_linked, first_copy) AS first"
        )
        return self.rows.join(_materialize_step(groups), "digest", "left")


@dataclass(frozen=True)
class _FragmentIndex:
    """Index of each set's segments by fragment and its token prefix. Matching sets share a prefix token."""

    threshold: Fraction
    segments: DataFrame
    prefixes: DataFrame

    @classmethod
    def of(
        cls, sets: DataFrame, threshold: Fraction, num_fragments: int
    ) -> _FragmentIndex:
        postings = sets.selectExpr(
            "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        levels = postings.groupBy("shingle").count().where("count > 1")
        levels = levels.selectExpr(
            "shingle", f"least(floor(log2(count)), {_LEVELS - 1}) AS level"
        )
        token_expr = f"shiftleft(level, {_HASH_BITS}) | shiftrightunsigned(shingle, {64 - _HASH_BITS})"
        # Shingles unique to one set sort first. They count towards its size but are not stored.
        sorted_sets = _materialize_step(
            postings.join(_materialize_step(levels), "shingle")
            .groupBy("node", "size")
            .agg(expr(f"sort_array(collect_list({token_expr})) AS tokens"))
            .where(f"size(tokens) >= {_min_overlap(threshold)}")
        )
        bounds = itertools.pairwise(_compute_pivots(sorted_sets, num_fragments))
        segment_exprs = ", ".join(
            f"filter(tokens, t -> t >= {low}L AND t < {high}L)" for low, high in bounds
        )
        segments = sorted_sets.selectExpr(
            "node", f"posexplode(array({segment_exprs})) AS (fragment, segment)"
        )
        prefixes = sorted_sets.selectExpr(
            "node",
            "size",
            "size(tokens) AS stored",
            f"slice(tokens, 1, int(size(tokens) - {_min_overlap(threshold)} + 1)) AS prefix",
        )
        return cls(
            threshold,
            _materialize_step(segments.where("size(segment) > 0")),
            _materialize_step(prefixes),
        )

    def all_links(self) -> DataFrame:
        postings = self._postings(None)
        return self._verify(
            self._remaining_pairs(postings.join(self._open_lists(postings, 0), "token"))
        )

    def components(self) -> DataFrame:
        """Find components by running hub passes while worthwhile, then verifying all unmerged candidates."""
        components, prev_pending = None, None
        for iteration in itertools.count():
            postings = self._postings(components)
            list_stats = self._open_lists(postings, iteration)
            num_postings, num_pending = list_stats.selectExpr(
                "sum(members)", "sum(double(outsiders) * members)"
            ).first()
            _log.info(
                "pass %d: %s postings leave %s comparisons open",
                iteration,
                num_postings,
                num_pending,
            )
            if not num_postings:
                return (
                    self.prefixes.selectExpr("node", "node AS root")
                    if components is None
                    else components
                )
            within_budget = num_pending <= _OPEN_PER_POSTING * num_postings
            is_last = iteration > 0 and (
                within_budget or 2 * num_pending > prev_pending
            )
            generate_pairs = self._remaining_pairs if is_last else self._hub_pairs
            edges = self._verify(
                generate_pairs(postings.join(list_stats, "token"))
            ).select("one", "other")
            components = connected_components(
                edges if components is None else edges.union(components)
            )
            if is_last:
                return components
            prev_pending = num_pending

    def _postings(self, components: DataFrame | None) -> DataFrame:
        """Return one row per prefix token, with the previous token and the inclusive remaining token count."""
        if components is None:
            sets = self.prefixes.withColumn("root", col("node"))
        else:
            sets = self.prefixes.join(components, "node", "left")
        return sets.selectExpr("*", "posexplode(prefix) AS (place, token)").selectExpr(
            "token",
            "node",
            "coalesce(root, node) AS root",
            "size",
            "stored",
            "stored - place AS rest",
            "get(prefix, place - 1) AS previous",
        )

    def _open_lists(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Return the tokens shared by multiple components, each with its largest component and a hub.

        The first pass uses the set with the lowest fraction of unique shingles as the hub, since
        near-duplicates are more similar to their original than to each other. Later passes take
        the hub from a pseudorandomly chosen component.
        """
        hub_sort_key = f"xxhash64(root, {iteration})" if iteration else "size / stored"
        return _materialize_step(
            postings.groupBy("token", "root")
            .agg(
                count("*").alias("members"),
                expr(f"min(struct({hub_sort_key}, node)) AS hub"),
            )
            .groupBy("token")
            .agg(
                expr("sum(members) AS members"),
                expr("sum(members) - max(members) AS outsiders"),
                expr("max(struct(members, root)).root AS largest"),
                expr("min(hub).node AS hub"),
            )
            .where("outsiders > 0")
        )

    def _hub_pairs(self, postings: DataFrame) -> DataFrame:
        return self._pairs(postings.where("node = hub"), postings, lit(True))

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate all remaining candidate pairs that span two components.

        Each such pair has a set outside the largest component of its first shared posting list, so
        only those sets are used as probes.
        """
        postings = _materialize_step(postings.join(self._bitmaps(), "node"))
        is_canonical_order = expr("b.root = b.largest OR a.node < b.node")
        already_paired = expr("coalesce(a.previous = b.previous, false)")
        hamming_distance = " + ".join(
            f"bit_count(a.bitmap[{n}] ^ b.bitmap[{n}])" for n in range(_BITMAP_WORDS)
        )
        may_match = self._is_enough(
            f"(a.stored + b.stored - ({hamming_distance}))", "2 * (a.size + b.size)"
        )
        return self._pairs(
            postings.where("root != largest"),
            postings,
            is_canonical_order & ~already_paired & may_match,
        )

    def _bitmaps(self) -> DataFrame:
        """Build an XOR bitmap for each set.

        Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on
        the number of tokens in which their sets differ.
        """
        word_index = f"shiftright(token, 6) % {_BITMAP_WORDS}"
        bit_mask = "shiftleft(1L, int(token & 63))"
        word_exprs = ", ".join(
            f"bit_xor(if({word_index} = {n}, {bit_mask}, 0L))"
            for n in range(_BITMAP_WORDS)
        )
        tokens = self.segments.select("node", explode("segment").alias("token"))
        return tokens.groupBy("node").agg(expr(f"array({word_exprs}) AS bitmap"))

    def _pairs(
        self, probes: DataFrame, postings: DataFrame, condition: Column
    ) -> DataFrame:
        num_blocks = ceil(col("members") / _SETS_PER_BLOCK)
        probes = probes.withColumn("block", explode_blocks(num_blocks)).alias("a")
        postings = postings.withColumn("block", assign_block("node", num_blocks)).alias(
            "b"
        )
        positional_filter = self._is_enough(
            "least(a.rest, b.rest)", "(a.size + b.size)"
        )
        return _materialize_step(
            probes.join(postings, ["token", "block"])
            .where(expr("a.root != b.root") & positional_filter & condition)
            .selectExpr(
                "least(a.node, b.node) AS one",
                "greatest(a.node, b.node) AS other",
                "a.size + b.size AS sizes",
            )
            .distinct()
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        return _materialize_step(
            pairs.join(self.segments.toDF("one", "fragment", "ones"), "one")
            .join(
                self.segments.toDF("other", "fragment", "others"), ["other", "fragment"]
            )
            .groupBy("one", "other", "sizes")
            .agg(F.sum(size(array_intersect("ones", "others"))).alias("overlap"))
            .where(self._is_enough("overlap", "sizes"))
        )

    def _is_enough(self, overlap: str, sizes: str) -> Column:
        """Check ``overlap / (sizes - overlap) >= threshold`` using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return expr(f"{numerator + denominator}L * {overlap} >= {numerator}L * {sizes}")


def _min_overlap(threshold: Fraction) -> str:
    """Return a SQL expression for the minimum overlap that a set of a given ``size`` needs to match."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"((size * {numerator} + {denominator - 1}) DIV {denominator})"


def _compute_pivots(sorted_sets: DataFrame, num_fragments: int) -> list[int]:
    """Return fragment boundaries that balance posting counts. Tokens are uniform within each level."""
    tokens = sorted_sets.select(explode("tokens").alias("token"))
    counts = dict(tokens.groupBy(shiftright("token", _HASH_BITS)).count().collect())
    cumulative = np.cumsum([0, *(counts.get(level, 0) for level in range(_LEVELS))])
    quantiles = np.interp(
        np.arange(1, num_fragments) * cumulative[-1] / num_fragments,
        cumulative,
        np.arange(_LEVELS + 1),
    )
    return sorted(
        {0, *(int(level * 2**_HASH_BITS) for level in quantiles), _LEVELS << _HASH_BITS}
    )


def _materialize_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result. This also lets adaptive query execution split skewed keys
    in downstream joins, which it does not do when a join side comes directly from an aggregation.
    """
    return materialize(df, free_shuffles=True)
