"""Find each page's nearest sibling: the closest page on the same host that is not a duplicate.

The search uses outlines, which store a hash and a size per line instead of text. Identical pages on
a host are deduplicated first. Outlines are range-partitioned by URL, so partitions stay balanced
regardless of host size. A search that reaches the end of its range continues in other ranges.

A page duplicates every page in a run if it duplicates their common content. Long runs of
near-duplicates, including entire ranges, can therefore be skipped without pairwise comparisons.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, spark_partition_id, xxhash64
from xxhash import xxh3_64_intdigest

from trainyard.execution import broadcast_if_small, materialize, stage
from trainyard.llm.alignment import lcs_positions, is_unmatched_weight_below
from trainyard.llm.batches import map_rows
from trainyard.llm.page_lines import FURNITURE, Line

# A neighbour is a duplicate, not a sibling, if fewer than this many of the page's characters are unmatched.
_MIN_UNIQUE_CHARS = 20

OUTLINE_SCHEMA = (
    "digest binary, host string, path string, page_id long, hashes binary, sizes binary"
)
# A page from range ``home`` searches ``range`` backwards (``step`` -1) or forwards (1). ``shared``
# is set once a sibling is found. Rows with step 0 describe the pages in the searched range.
_SEARCH_SCHEMA = (
    f"{OUTLINE_SCHEMA}, addresses array<long>, home int, range int, step int, goes_on boolean,"
    " closeness int, partner_id long, shared array<int>"
)
_SORT_COLUMNS = ("host", "path", "page_id", "digest")


def build_outline(lines: list[Line]) -> dict[str, bytes]:
    """Return the packed ``hashes`` and ``sizes`` of the lines. Boilerplate lines have size 0."""
    return {
        "hashes": array(
            "Q", [xxh3_64_intdigest(line.text.encode()) for line in lines]
        ).tobytes(),
        "sizes": array(
            "I", [0 if line.kind == FURNITURE else len(line.text) for line in lines]
        ).tobytes(),
    }


def find_partners(outlines: DataFrame, ranges: int) -> DataFrame:
    """Return the ``partner_id`` and ``shared`` line positions for each ``digest`` with a sibling.

    ``outlines`` is scanned several times, so it should come from a stored table.
    """
    sc = outlines.sparkSession.sparkContext
    pages = (
        _deduplicate_pages(outlines)
        .repartitionByRange(ranges, *_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    pages = materialize(
        pages.withColumn("range", spark_partition_id()), free_shuffles=True
    )
    # Each range boundary splits at most one host, so only a few rows per range are collected.
    split_hosts = (
        pages.groupBy("host").agg(expr("min(range) < max(range) AS cut")).where("cut")
    )
    search_local = partial(
        _search_local_range, {row.host for row in split_hosts.collect()}
    )
    pass_results = all_results = materialize(
        map_rows(pages, search_local, _SEARCH_SCHEMA)
    )
    summary_rows = (
        pass_results.where("step = 0")
        .select("host", "range", "hashes", "addresses")
        .collect()
    )
    summaries = sc.broadcast([row.asDict() for row in sorted(summary_rows)])

    # Summaries may not prune every range without a sibling. Double the fan-out to limit the number of passes.
    fanout = 1
    while not (
        visits := _route_to_next_ranges(pass_results, summaries, fanout)
    ).isEmpty():
        pass_results = materialize(
            _search_elsewhere(pages, visits, ranges), free_shuffles=True
        )
        all_results = all_results.unionByName(pass_results)
        fanout = 2 * fanout

    nearest_expr = "min_by(struct(partner_id, shared), struct(-closeness, step, step * range)) AS nearest"
    matches = (
        all_results.where("shared IS NOT NULL")
        .groupBy("digest")
        .agg(expr(nearest_expr))
    )
    return stage(matches.select("digest", "nearest.*"))


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Keep the first page per digest, adding ``addresses``: hashes of its URLs that have multiple digests."""
    fetches = outlines.select("digest", xxhash64("host", "path").alias("address"))
    changed_urls = (
        fetches.groupBy("address")
        .agg(expr("min(digest) < max(digest) AS changed"))
        .where("changed")
    )
    addresses = (
        fetches.join(stage(changed_urls), "address", "left_semi")
        .groupBy("digest")
        .agg(collect_set("address").alias("addresses"))
    )
    first_pages = outlines.groupBy("digest").agg(
        expr("min(struct(host, path, page_id, hashes, sizes)) AS page")
    )
    return first_pages.join(addresses, "digest", "left").selectExpr(
        "digest", "page.*", "coalesce(addresses, array()) AS addresses"
    )


class _SiblingIndex:
    """Index over a host's sorted pages or range summaries, in blocks of ``2 ** level`` members."""

    def __init__(self, members: Iterable[dict]) -> None:
        self.members = list(members)
        self._blocks: dict[tuple[int, int], dict] = {}

    def summary(self) -> dict:
        """Return line hashes and URL hashes common to all members."""
        return self._common(len(self.members).bit_length(), 0)

    def candidates(self, page: dict, start: int, step: int) -> Iterator[dict]:
        """Yield members from ``start`` in direction ``step``, skipping duplicates and versions of ``page``."""
        position, level = start, 0
        while 0 <= position < len(self.members):
            block = position >> level
            if _is_duplicate_page(page, self._common(level, block)):
                position = (block + 1) << level if step > 0 else (block << level) - 1
                level += 1
            elif level:
                level -= 1
            else:
                yield self.members[position]
                position += step

    def _common(self, level: int, block: int) -> dict:
        if not level:
            return self.members[block]
        if (2 * block + 1) << (level - 1) >= len(self.members):
            return self._common(level - 1, 2 * block)
        if (level, block) not in self._blocks:
            left = self._common(level - 1, 2 * block)
            right = self._common(level - 1, 2 * block + 1)
            hashes = _unpack_hashes(left)
            shared_hashes = [
                hashes[position]
                for position in lcs_positions(hashes, _unpack_hashes(right))
            ]
            self._blocks[level, block] = {
                "hashes": array("Q", shared_hashes).tobytes(),
                "addresses": list(
                    set(left["addresses"]).intersection(right["addresses"])
                ),
            }
        return self._blocks[level, block]


def _unpack_hashes(page: dict) -> list[int]:
    return array("Q", page["hashes"]).tolist()


def _is_duplicate_page(page: dict, other: dict) -> bool:
    """Return whether ``other`` shares a URL with ``page`` or contains nearly all its text in order."""
    if not set(page["addresses"]).isdisjoint(other["addresses"]):
        return True
    content_lines = [
        (line_hash, size)
        for line_hash, size in zip(_unpack_hashes(page), array("I", page["sizes"]))
        if size
    ]
    return is_unmatched_weight_below(
        content_lines, _unpack_hashes(other), _MIN_UNIQUE_CHARS
    )


def _common_path_prefix_length(page: dict, other: dict) -> int:
    return len(commonprefix([page["path"], other["path"]]))


def _align_with_sibling(page: dict, sibling: dict, step: int) -> dict:
    return {
        "digest": page["digest"],
        "range": sibling["range"],
        "step": step,
        "closeness": _common_path_prefix_length(page, sibling),
        "partner_id": sibling["page_id"],
        "shared": lcs_positions(_unpack_hashes(page), _unpack_hashes(sibling)),
    }


def _search_local_range(cut_hosts: set[str], pages: Iterator[dict]) -> Iterator[dict]:
    for (host, source_range), group in groupby(pages, itemgetter("host", "range")):
        index = _SiblingIndex(group)
        if host in cut_hosts:
            yield index.summary() | {"host": host, "range": source_range, "step": 0}
        for position, page in enumerate(index.members):
            siblings = []
            for step in (-1, 1):
                if sibling := next(index.candidates(page, position + step, step), None):
                    siblings.append((sibling, step))
                elif host in cut_hosts:
                    yield page | {"home": source_range, "step": step, "goes_on": True}
            if siblings:
                yield _align_with_sibling(
                    page,
                    *max(
                        siblings,
                        key=lambda match: _common_path_prefix_length(page, match[0]),
                    ),
                )


def _route_to_next_ranges(
    pass_results: DataFrame, summaries: Broadcast, fanout: int
) -> DataFrame:
    """Route each pending search to the next ``fanout`` ranges that may contain a sibling."""

    def route_searches(searches: Iterator[dict]) -> Iterator[dict]:
        index_by_host = {
            host: _SiblingIndex(group)
            for host, group in groupby(summaries.value, itemgetter("host"))
        }
        for page in searches:
            index = index_by_host[page["host"]]
            step = page["step"]
            start = (
                bisect_left(index.members, page["range"], key=itemgetter("range"))
                + step
            )
            for rank, summary in enumerate(
                islice(index.candidates(page, start, step), fanout), 1
            ):
                yield page | {"range": summary["range"], "goes_on": rank == fanout}

    matched = pass_results.where("shared IS NOT NULL").select("digest", "step")
    pending = pass_results.where("goes_on").join(
        matched, ["digest", "step"], "left_anti"
    )
    return materialize(
        map_rows(pending, route_searches, _SEARCH_SCHEMA), free_shuffles=True
    )


def _search_elsewhere(pages: DataFrame, visits: DataFrame, ranges: int) -> DataFrame:
    """Search the target ranges, replicating each per source range to avoid skew from long duplicate runs."""
    partition_keys = ("home", "range", "host")

    def search_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (*_, step), group in groupby(rows, itemgetter(*partition_keys, "step")):
            if not step:
                index = _SiblingIndex(group)
                continue
            for page in group:
                start = 0 if step > 0 else len(index.members) - 1
                sibling = next(index.candidates(page, start, step), None)
                yield _align_with_sibling(page, sibling, step) if sibling else page

    # This side is small: one row per range pair. Spark would only detect that after shuffling all pages.
    range_pairs = broadcast_if_small(visits.select(*partition_keys).distinct())
    target_pages = pages.join(range_pairs, ["range", "host"]).withColumn("step", lit(0))
    combined = target_pages.unionByName(visits, allowMissingColumns=True).repartition(
        ranges, *partition_keys
    )
    return map_rows(
        combined.sortWithinPartitions(*partition_keys, F.abs("step"), *_SORT_COLUMNS),
        search_partition,
        _SEARCH_SCHEMA,
    )
