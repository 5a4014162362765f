"""Pack documents into training sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the context window. Pieces of equal length are interchangeable,
so planning needs only a histogram of piece lengths, whose size is bounded by the window. Spark then
indexes the pieces and looks up each one's slot in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from trainyard.execution import stage
from trainyard.llm.batches import split_batches
from trainyard.llm.columns import select_id_and_text
from trainyard.llm.ordering import with_exclusive_cumsum
from trainyard.llm.tokenization import ID_TYPE, Encoder, SharedTokenizer, serialize_ids
from trainyard.sources.formats.spans import lengths_to_offsets

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_position",
    "end_position",
    "first_sequence",
    "first_offset",
    "copies",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``windows`` sequences, each holding ``copies[length]`` pieces per length."""

    copies: dict[int, int]
    windows: int


def pack_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    window: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize, split and pack documents into one row per training sequence, padded with ``end_id``."""
    pieces_df = split_documents(documents, tokenizer, end_id, window, key, text)
    return assemble_sequences(place_pieces(pieces_df, window), window, pad_id=end_id)


def split_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    window: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into full windows and a remainder.

    Returns a staged table of ``piece_id``, ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens`` and ``ids`` as little-endian 32-bit integers. A null or empty text produces only
    ``end_id``. Every row is treated as a separate document, even if its key is null or duplicated.
    """
    if window < 1 or end_id < 0:
        raise ValueError("window must be positive and end_id must not be negative")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            ) * window
            boundaries = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(boundaries),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": serialize_ids(ids, boundaries),
                }
            )

    df = select_id_and_text(documents, key, text)
    return stage(
        df.mapInArrow(tokenize_and_split, _PIECES_SCHEMA).withColumn(
            "piece_id", monotonically_increasing_id()
        )
    )


def place_pieces(pieces_df: DataFrame, window: int = 1024) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from ``split_documents``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by a hash of their document and start offset. Empty input produces no rows.
    """
    histogram = dict(pieces_df.groupBy("length").count().collect())
    slots_df = pieces_df.sparkSession.createDataFrame(
        _build_slot_table(plan_windows(histogram, window), histogram)
    )
    keys_df = pieces_df.select(
        "length", xxhash64("doc_id", "start", "doc_tokens").alias("turn"), "piece_id"
    )
    placements_df = (
        with_exclusive_cumsum(keys_df, keys_df.columns, lit(1), "position")
        .join(broadcast(slots_df), "length")
        .where("position >= first_position AND position < end_position")
        .selectExpr(
            "piece_id",
            "first_sequence + (position - first_position) DIV copies AS sequence_id",
            "first_offset + (position - first_position) % copies * length AS offset",
        )
    )
    return pieces_df.drop("sequence_id", "offset").join(placements_df, "piece_id")


def assemble_sequences(placed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``n_padding``, ``ids`` and its pieces in order.

    The pieces are described by ``doc_ids``, ``starts`` and ``lengths``, from which a trainer derives
    attention masks. A sequence is padded to the window unless its length is a power of two, in which
    case it can be batched without padding.
    """
    piece_struct = "struct(offset, doc_id, start, length, ids)"
    # A full-window piece is already a complete sequence, so it skips the shuffle.
    full_df = placed_df.where(col("length") == window).selectExpr(
        "sequence_id", f"array({piece_struct}) AS pieces"
    )
    grouped_df = (
        placed_df.where(col("length") < window)
        .groupBy("sequence_id")
        .agg(expr(f"sort_array(collect_list({piece_struct})) AS pieces"))
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return (
        full_df.union(grouped_df)
        .withColumn(
            "n_tokens",
            expr("aggregate(pieces.length, 0L, (total, more) -> total + more)"),
        )
        .withColumn(
            "n_padding",
            expr(f"if(bit_count(n_tokens) = 1, 0L, {int(window)} - n_tokens)"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "n_padding",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            "concat(aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)),"
            f" unhex(repeat('{pad_hex}', int(n_padding)))) AS ids",
        )
    )


def plan_windows(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Build packing patterns for a histogram of piece lengths, greedily minimising each window's slack.

    Each window starts with the longest remaining piece, which saves short pieces for filling gaps. A
    pattern is repeated until too few pieces of one of its lengths remain. That at least halves the
    length's count and leaves it below the window, so the number of patterns does not grow with the corpus.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    if not all(0 < length <= window for length in remaining):
        raise ValueError(f"a piece must hold 1 to {window} ids")
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        copies = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, window - longest
        )
        copies = {longest: copies.pop(longest, 0) + 1} | copies
        num_windows = min(
            remaining[length] // count for length, count in copies.items()
        )
        patterns.append(PackingPattern(copies, num_windows))
        for length, count in copies.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                del remaining[length]
    return patterns


def solve_subset_sum(piece_counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the piece counts per length that best fill ``capacity``, preferring earlier lengths.

    Bit ``s`` of the ``reachable`` bitset is set if some subset of the pieces sums to ``s``. The bitset
    is saved before each length, and the counts are recovered by backtracking through those states.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length, count in piece_counts.items():
        if reachable >> capacity:
            break
        usable, step = min(count, capacity // length), 1
        if usable:
            history.append((length, reachable))
        # Binary decomposition: groups of 1, 2, 4, ... pieces cover every count up to ``usable``.
        while usable:
            group_size = min(step, usable)
            reachable |= (reachable << group_size * length) & capacity_mask
            usable, step = usable - group_size, step * 2
    total, copies = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            copies[length] = copies.get(length, 0) + 1
    return copies


def _build_slot_table(
    patterns: list[PackingPattern], histogram: Mapping[int, int]
) -> pa.Table:
    """Map ranges of piece positions, numbered by ascending length, to their slots in each pattern."""
    lengths = sorted(histogram)
    next_position = dict(
        zip(
            lengths,
            lengths_to_offsets([histogram[length] for length in lengths]).tolist(),
        )
    )
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            first_position = next_position[length]
            next_position[length] += copies * pattern.windows
            slots.append(
                (
                    length,
                    first_position,
                    next_position[length],
                    sequence_id,
                    offset,
                    copies,
                )
            )
            offset += copies * length
        sequence_id += pattern.windows
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
