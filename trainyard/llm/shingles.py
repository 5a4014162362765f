"""Hash word shingles to 64-bit fingerprints and count how many each text shares with other texts.

Most shingles in a corpus occur in only one text. They are identified without a row per shingle:
each task deduplicates shingles map-side and sends one packed message per bucket. A shingle that
occurs in a third of all texts is therefore shuffled once per batch, not once per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from trainyard.llm.batches import lists, find_run_starts, split_batches
from trainyard.session import get_shuffle_partitions
from trainyard.sources.formats.spans import lengths_to_offsets

_SHINGLES_PER_BUCKET = 1_000_000
_MESSAGE_SCHEMA = (
    "bucket int, owners array<long>, n_shared array<int>, n_lone array<int>,"
    " lone_keys array<int>, shared_keys array<int>"
)


class Shingler:
    """Computes word shingle fingerprints, splitting on ASCII whitespace and lowercasing only A-Z."""

    def __init__(self, width: int):
        if width < 1:
            raise ValueError("a shingle has at least one word")
        self._factors = [
            np.uint64(xxhash.xxh3_64_intdigest(b"", position) | 1)
            for position in range(width)
        ]

    def of_text(self, text: bytes) -> np.ndarray:
        """Return sorted distinct fingerprints. A non-blank text under ``width`` words yields one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        factors = self._factors[: len(word_hashes)]
        num_shingles = len(word_hashes) - len(factors) + bool(factors)
        shingles = np.zeros(num_shingles, np.uint64)
        for position, factor in enumerate(factors):
            shingles += word_hashes[position : position + num_shingles] * factor
        shingles.sort()
        return shingles[find_run_starts(shingles)].view(np.int64)

    def of_batch(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            self.of_text(text or b"")
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]


def build_shingle_sets(
    texts: DataFrame, shingler: Shingler, with_shingles: bool
) -> DataFrame:
    """Replace each row's ``text`` with its shingle set's ``size``, 128-bit ``digest`` and ``owner`` id,
    which is the join key for the output of ``count_shared_shingles``.
    """
    passthrough_schema = texts.drop("text").schema

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = shingler.of_batch(batch)
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            columns = {
                **{name: batch[name] for name in passthrough_schema.names},
                "size": sizes,
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                    pa.binary(),
                ),
                "owner": pa.array(map(_compute_owner_id, shingle_sets), pa.int64()),
            }
            if with_shingles:
                columns["shingles"] = lists(
                    np.concatenate(shingle_sets), lengths_to_offsets(sizes)
                )
            yield pa.record_batch(columns)

    schema = f"{passthrough_schema.toDDL()}, size long, digest binary, owner long"
    return texts.mapInArrow(
        shingle_batches, schema + ", shingles array<long>" * with_shingles
    )


def count_shared_shingles(
    texts: DataFrame, shingler: Shingler, total_shingles: int
) -> DataFrame:
    """Return ``owner`` and ``n_shared``, an upper bound on the shingles a set shares with other sets.

    Identical sets have the same owner and do not count as sharing with each other. Shingle keys are
    truncated to 32 bits within a bucket, so collisions can inflate the count but never reduce it.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * math.ceil(
        (total_shingles or 1) / (num_partitions * _SHINGLES_PER_BUCKET)
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets_by_owner = {
                _compute_owner_id(shingles): shingles
                for shingles in shingler.of_batch(batch)
                if len(shingles)
            }
            if sets_by_owner:
                yield _build_bucket_messages(sets_by_owner, num_buckets)

    return (
        texts.mapInArrow(emit_messages, _MESSAGE_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _count_shared_in_bucket(messages, num_buckets),
            "bucket long, owners array<long>, n_shared array<long>",
        )
        .groupBy("bucket")
        .applyInArrow(lambda counts: _sum_by_owner(counts), "owner long, n_shared long")
    )


def _compute_owner_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) >> 1


def _build_bucket_messages(
    sets_by_owner: dict[int, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Build one message per bucket with this batch's singleton keys by owner and its distinct shared keys."""
    shingles = np.concatenate(list(sets_by_owner.values()))
    owner_indices = np.repeat(
        np.arange(len(sets_by_owner)),
        [len(hashes) for hashes in sets_by_owner.values()],
    )
    group_ids = (shingles >> 32) % num_buckets * len(sets_by_owner) + owner_indices
    order = np.argsort(group_ids)
    shingles, group_ids = shingles[order], group_ids[order]
    _, first_indices, inverse, counts = np.unique(shingles, True, True, True)
    is_singleton = counts[inverse] == 1
    is_first_shared = np.zeros(len(shingles), bool)
    is_first_shared[first_indices[counts > 1]] = True

    group_starts = find_run_starts(group_ids)
    group_offsets = np.append(group_starts, len(group_ids))
    bucket_ids, owner_indices = np.divmod(group_ids[group_starts], len(sets_by_owner))
    bucket_starts = find_run_starts(bucket_ids)
    bucket_offsets = np.append(bucket_starts, len(bucket_ids))
    singleton_counts = np.diff(lengths_to_offsets(is_singleton)[group_offsets])

    def pack_keys(mask: np.ndarray) -> pa.Array:
        return lists(
            shingles[mask].astype(np.int32),
            lengths_to_offsets(mask)[group_offsets[bucket_offsets]],
        )

    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int32),
            "owners": lists(
                np.fromiter(sets_by_owner, np.int64)[owner_indices], bucket_offsets
            ),
            "n_shared": lists(
                (np.diff(group_offsets) - singleton_counts).astype(np.int32),
                bucket_offsets,
            ),
            "n_lone": lists(singleton_counts.astype(np.int32), bucket_offsets),
            "lone_keys": pack_keys(is_singleton),
            "shared_keys": pack_keys(is_first_shared),
        }
    )


def _count_shared_in_bucket(messages: pa.Table, num_buckets: int) -> pa.Table:
    """Count each owner's shared shingles in this bucket, then re-bucket by owner for the final sum."""
    owners, singleton_counts, keys = (
        _flatten_column(messages, name) for name in ("owners", "n_lone", "lone_keys")
    )
    order = np.argsort(keys)
    keys = keys[order]
    owner_indices = np.repeat(np.arange(len(owners)), singleton_counts)[order]
    multi_owner_keys = keys[1:][
        (keys[1:] == keys[:-1])
        & (owners[owner_indices[1:]] != owners[owner_indices[:-1]])
    ]
    shared_keys = pa.array(
        np.concatenate([multi_owner_keys, _flatten_column(messages, "shared_keys")])
    )
    is_shared = pc.is_in(keys, shared_keys).to_numpy(zero_copy_only=False)
    counts = _flatten_column(messages, "n_shared") + np.bincount(
        owner_indices[is_shared], minlength=len(owners)
    )

    # Deduplicate by owner: identical sets from different batches have the same count.
    owner_counts = pa.table({"owner": owners, "n": counts}).filter(counts > 0)
    owner_counts = owner_counts.group_by("owner", use_threads=False).aggregate(
        [("n", "max")]
    )
    owners = owner_counts["owner"].to_numpy()
    counts = owner_counts["n_max"].to_numpy()
    order = np.argsort(owners % num_buckets)
    owners, counts = owners[order], counts[order]
    starts = find_run_starts(owners % num_buckets)
    offsets = np.append(starts, len(owners))
    return pa.table(
        {
            "bucket": owners[starts] % num_buckets,
            "owners": lists(owners, offsets),
            "n_shared": lists(counts, offsets),
        }
    )


def _sum_by_owner(counts: pa.Table) -> pa.Table:
    flattened = pa.table(
        {
            "owner": _flatten_column(counts, "owners"),
            "n": _flatten_column(counts, "n_shared"),
        }
    )
    totals = flattened.group_by("owner", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"owner": totals["owner"], "n_shared": totals["n_sum"]})


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()
