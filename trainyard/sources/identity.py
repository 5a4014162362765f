"""Input fingerprinting, so that a committed output is reused only for the same input."""

from __future__ import annotations

import hashlib
import json
import re
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

# Column, subquery and lambda IDs, which differ between sessions that build the same plan.
_SESSION_ID_PATTERN = re.compile(
    r'"id":\d+(?:,"jvmId":"[^"]+")?|"(?:cteId|createTime)":\d+|"name":"[xyz]_\d+"|_pyspark_[0-9a-f]+'
)
# Expressions whose semantics are not captured in the serialized plan.
_OPAQUE_EXPR_PATTERN = re.compile(
    r"PythonUD|ScalaUD|ScalarSubquery|ListQuery|expressions\.Exists"
)


def digest(*parts: Any) -> str:
    """Return a truncated SHA-256 hash of bytes and JSON-serializable values."""
    hasher = hashlib.sha256()
    for part in parts:
        content = (
            part
            if isinstance(part, bytes)
            else json.dumps(part, sort_keys=True).encode()
        )
        hasher.update(hashlib.sha256(content).digest())
    return hasher.hexdigest()[:32]


def table_identity(df: DataFrame) -> str:
    """Return a fingerprint of ``df`` that is stable across sessions.

    File-based queries are fingerprinted by logical plan, file names and total file size, without
    reading rows. Data from other sources or from Python code is scanned and hashed by content.
    """
    plan = df._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    source_fingerprints = [
        _fingerprint_source(df, leaves.apply(i)) for i in range(leaves.size())
    ]
    if None not in source_fingerprints and not _OPAQUE_EXPR_PATTERN.search(
        plan_json := plan.toJSON()
    ):
        return digest(_normalize_plan_ids(plan_json), source_fingerprints)
    return _fingerprint_content(df)


def _fingerprint_content(df: DataFrame) -> str:
    row_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast(
        "decimal(38, 0)"
    )
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return digest(df.dtypes, row_count, str(hash_sum))


def _fingerprint_source(df: DataFrame, leaf) -> list[int] | None:
    """Fingerprint the data of a plan leaf in the JVM. Return None for unsupported sources."""
    match leaf.nodeName():
        case "Range" | "OneRowRelation" | "CTERelationRef":
            return []
        case "LocalRelation":
            return [leaf.data().size(), leaf.data().hashCode()]
        case "LogicalRelation" if (
            leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            file_index = leaf.relation().location()
            paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(
                file_index.inputFiles()
            ).toSet()
            return [paths.size(), file_index.sizeInBytes(), paths.hashCode()]
    return None


def _normalize_plan_ids(plan_json: str) -> str:
    id_map: dict[str, int] = {}
    return _SESSION_ID_PATTERN.sub(
        lambda match: str(id_map.setdefault(match[0], len(id_map))), plan_json
    )
