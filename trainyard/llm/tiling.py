"""Split both sides of a pairwise comparison into blocks to distribute skewed groups across tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def assign_block(key: str, num_blocks: Column) -> Column:
    """Hash the key uniformly into one of ``num_blocks`` blocks. Deterministic across task retries."""
    return pmod(xxhash64(key), num_blocks).cast("int")


def explode_blocks(num_blocks: Column) -> Column:
    """Generate one row for each block index from 0 to ``num_blocks - 1``."""
    return explode(sequence(lit(0), (num_blocks - 1).cast("int")))
