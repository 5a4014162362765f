"""Store a corpus as a single stream of bit-packed token ids, written and read in parallel by executors.

A store is a directory of shard files (see ``bit_packing``) and a Parquet manifest that records each
shard's offset in the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from trainyard.llm.batches import find_run_starts, split_batches
from trainyard.llm.bit_packing import ShardReader, ShardWriter, bits_for
from trainyard.llm.columns import select_id_and_text
from trainyard.llm.ordering import with_exclusive_cumsum
from trainyard.llm.tokenization import Encoder, SharedTokenizer, serialize_ids
from trainyard.session import get_shuffle_partitions
from trainyard.sources import files
from trainyard.sources.formats.file_access import resolve_filesystem
from trainyard.sources.identity import digest, table_identity
from trainyard.sources.publish import publish
from trainyard.sources.tables import load_table, save_table

_MANIFEST = "manifest"
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Load the manifest: ``file``, ``n_documents``, ``n_tokens`` and ``start`` for each shard."""
        return load_table(self.spark, f"{self.folder}/{_MANIFEST}")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset and ``ids`` (little-endian 32-bit integers)."""
        store_uri = files.qualify(self.spark, self.folder)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with _open(f"{store_uri}/{shard['file']}") as file:
                    yield from _read_documents(ShardReader(file), shard["start"])

        shards = self.shards().repartition(get_shuffle_partitions(self.spark))
        return shards.mapInArrow(read_shards, "doc_id long, start long, ids binary")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, such as a training window, from the overlapping blocks."""
        shard_start = col("start")
        shard_end = col("start") + col("n_tokens")
        shards = (
            self.shards()
            .where((shard_start < stop) & (shard_end > start))
            .select("start", "file")
        )
        chunks = [np.empty(0, np.uint32)]
        for offset, file_name in sorted(shards.collect()):
            with _open(files.qualify(self.spark, f"{self.folder}/{file_name}")) as file:
                chunks.append(ShardReader(file).ids(start - offset, stop - offset))
        return np.concatenate(chunks)


def write_token_store(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    folder: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    block_ids: int = 1 << 14,
    shard_ids: int = 1 << 28,
) -> TokenStore:
    """Tokenize each document in full, append ``end_id``, and write them in ascending ``key`` order.

    Ids use the minimum bit width for the vocabulary. A block holds up to ``block_ids`` ids, and a
    shard is closed once it reaches ``shard_ids`` ids. The output directory is published atomically.

    A null or empty text is stored as just ``end_id``, and a long text spans multiple blocks. Every
    row is stored: null keys sort first, and duplicate keys are ordered by text hash. An empty table
    produces a store with no shards.
    """
    if end_id < 0 or min(block_ids, shard_ids) < 1:
        raise ValueError(
            "end_id must not be negative, and block_ids and shard_ids must be positive"
        )
    spark = documents.sparkSession
    input_df = select_id_and_text(documents, key, text)
    layout = _StoreLayout(tokenizer, end_id, block_ids, shard_ids)

    def write_store(staging_dir: str) -> None:
        sort_keys = ("doc_id", xxhash64("text"))
        with files.work_folder(spark, staging_dir) as work_dir:
            shard_stats = (
                input_df.repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
                .mapInArrow(
                    lambda batches: layout.write_shards(batches, work_dir, staging_dir),
                    "file string, n_documents long, n_tokens long",
                )
            )
            save_table(shard_stats, f"{work_dir}/shards")
            shards = load_table(spark, f"{work_dir}/shards")
            manifest = with_exclusive_cumsum(shards, ["file"], col("n_tokens"), "start")
            save_table(manifest, f"{staging_dir}/{_MANIFEST}")

    settings = {
        "input": table_identity(input_df),
        "tokenizer": digest(
            tokenizer.definition.value, tokenizer.special_strings_as_text
        ),
        "end_id": end_id,
        "bits": layout.bits,
    }
    publish(spark, folder, write_store, settings)
    return TokenStore(spark, folder)


@dataclass(frozen=True)
class _StoreLayout:
    tokenizer: SharedTokenizer
    end_id: int
    block_ids: int
    shard_ids: int

    @property
    def bits(self) -> int:
        return bits_for(max(self.tokenizer.vocabulary_size, self.end_id + 1))

    def write_shards(
        self, batches: Iterator[pa.RecordBatch], work_dir: str, folder: str
    ) -> Iterator[pa.RecordBatch]:
        """Write one range partition of documents. Task retries produce the same file names and token ids."""
        encoder = Encoder(self.tokenizer)
        remaining_batches = split_batches(batches, "text")
        for shard_index, first_batch in enumerate(remaining_batches):
            file_name = (
                f"shard-{TaskContext.get().partitionId():08}-{shard_index:06}.ids"
            )
            filesystem, temp_path = resolve_filesystem(f"{work_dir}/{uuid.uuid4().hex}")
            with filesystem.open_output_stream(temp_path) as stream:
                shard = ShardWriter(stream, self.bits, self.block_ids)
                for batch in chain([first_batch], remaining_batches):
                    shard.add(
                        batch["doc_id"], *encoder.encode(batch["text"], self.end_id)
                    )
                    if shard.n_tokens >= self.shard_ids:
                        break
                shard.finish()
            _, target_path = resolve_filesystem(f"{folder}/{file_name}")
            if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
                filesystem.move(temp_path, target_path)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": file_name,
                        "n_documents": shard.n_documents,
                        "n_tokens": shard.n_tokens,
                    }
                ]
            )


def _open(path: str) -> pa.NativeFile:
    filesystem, resolved_path = resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def _read_documents(shard: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    doc_ids, doc_offsets = shard.documents()
    for start, end in pairwise(
        [*find_run_starts(doc_offsets[:-1] // _IDS_PER_BATCH), len(doc_ids)]
    ):
        offsets = doc_offsets[start : end + 1]
        ids = serialize_ids(shard.ids(offsets[0], offsets[-1]), offsets - offsets[0])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": shard_start + offsets[:-1],
                "ids": ids,
            }
        )
