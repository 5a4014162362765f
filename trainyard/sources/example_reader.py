"""Reader for example files: gzip-compressed TFRecord files of Example messages.

Scan tasks only deserialize the bytes; the schema is applied in Spark SQL.

A file is *corrupt* if its compression, framing, a checksum or a payload is bad, in which case it yields
no records. A record is *invalid* if it violates the schema. Neither fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trainyard.execution import stage
from trainyard.functions.syntax import quote, string_literal
from trainyard.operators.conformance import (
    first_violation_sql,
    typed_value_sql,
    violation,
)
from trainyard.schema import VALUE_TYPES, Feature, FeatureSchema
from trainyard.sources.example_files import FileList, Files, list_files, scan_files
from trainyard.sources.formats import tfrecord
from trainyard.sources.formats.example_scan import (
    ExampleScan,
    all_features,
    merged_features,
)
from trainyard.sources.identity import digest

ORIGIN_COLUMNS = ("file_path", "record_no", "split")

# Error columns for outputs that mix valid and rejected rows: the reason and the offending feature.
FAULT, FAULTY_FEATURE = "_fault", "_feature"

_GENERIC_FEATURE_TYPE = (
    "struct<feature: string, kind: string, int_values: array<bigint>, float_values: array<float>, "
    "bytes_values: array<binary>, copies: bigint>"
)

# Returns the fault column unchanged. array_compact excludes the projection from whole-stage codegen,
# which would inline the code for all features into one method too large for the JVM to compile.
_FAULT_COPY_EXPR = "nvl2(fault, get(array_compact(array(fault)), 0), NULL)"


def scan_records(
    spark: SparkSession, files: Files, merge_copies: bool = False
) -> DataFrame:
    """Read example files without a schema.

    Returns one row per record of each intact file, with a ``features`` array, plus one summary row
    per file, with a null record_no and ``fault`` set if the file is corrupt. For callers that only
    need counts, ``merge_copies`` deduplicates features in nearby records and counts them in ``copies``.
    """
    scan = ExampleScan(merged_features if merge_copies else all_features)
    return scan_files(spark, files, scan, f"array<{_GENERIC_FEATURE_TYPE}>")


def explode_features(scanned_df: DataFrame) -> DataFrame:
    """Return one row per record and feature, with its kind and its values in that kind's column."""
    return scanned_df.selectExpr("file_path", "record_no", "inline(features)").drop(
        "copies"
    )


def damaged_files(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.where("fault IS NOT NULL").select("file_path", "split", "fault")


@dataclass(frozen=True)
class Examples:
    """Example files decoded with a schema."""

    rows: DataFrame
    schema: FeatureSchema
    files: FileList
    is_staged: bool = False

    @classmethod
    def read(cls, spark: SparkSession, files: Files, schema: FeatureSchema) -> Examples:
        files = list_files(spark, files)
        return cls(_decode(spark, files, schema, keep_damaged=False), schema, files)

    @property
    def identity(self) -> str:
        """A fingerprint of the files and schema, so a job does not reuse output from a different input."""
        return digest(self.files.identity, self.schema.to_json())

    def staged(self) -> Examples:
        """Materialize the decoded rows as a Parquet table, for jobs that need multiple passes."""
        if self.is_staged:
            return self
        return replace(
            self, rows=stage(self.rows.drop("payload_bytes")), is_staged=True
        )

    def with_rejected(self) -> DataFrame:
        """Return ``records`` and ``rejected`` together, for jobs that write both in one pass.

        Rejected rows have ``FAULT`` set and null for every feature.
        """
        combined_df = self.rows.where(
            "record_no IS NOT NULL OR fault IS NOT NULL"
        ).selectExpr(
            *ORIGIN_COLUMNS,
            f"fault.violation AS {FAULT}",
            f"fault.feature AS {FAULTY_FEATURE}",
            "if(fault IS NULL, features, NULL) AS features",
        )
        return combined_df.select(*ORIGIN_COLUMNS, FAULT, FAULTY_FEATURE, "features.*")

    def records(self, origin_columns: Sequence[str] = ORIGIN_COLUMNS) -> DataFrame:
        """Return the valid records with the selected ``ORIGIN_COLUMNS`` and one column per feature."""
        valid_df = self.rows.where("record_no IS NOT NULL AND fault IS NULL")
        return valid_df.selectExpr(*origin_columns, "features.*")

    def rejected(self) -> DataFrame:
        """Return corrupt files (null record_no) and invalid records with their offending feature."""
        rejected_df = self.rows.where("fault IS NOT NULL")
        return rejected_df.selectExpr(
            *ORIGIN_COLUMNS, "fault.violation AS fault", "fault.feature"
        )


def create_empty_examples(spark: SparkSession, schema: FeatureSchema) -> DataFrame:
    """Return an empty DataFrame with the same columns as ``Examples.with_rejected``."""
    column_types = dict(zip(ORIGIN_COLUMNS, ("string", "bigint", "string"))) | {
        FAULT: "string",
        FAULTY_FEATURE: "string",
    }
    column_types |= {feature.name: feature.column_type for feature in schema}
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {sql_type}) AS {quote(name)}"
            for name, sql_type in column_types.items()
        )
    )


def verify_files(spark: SparkSession, files: Files, schema: FeatureSchema) -> DataFrame:
    """Return one row per file with its first error or 'ok', and record and byte counts up to that error.

    Data from a corrupt gzip stream cannot be trusted, so its counts are reported as 0.
    """
    decoded_df = _decode(spark, files, schema, keep_damaged=True)
    totals_df = decoded_df.groupBy("file_path", "split").agg(
        expr("coalesce(max(nvl2(record_no, NULL, fault.violation)), 'ok') AS status"),
        expr("count(record_no) AS good_records"),
        expr("coalesce(sum(payload_bytes), 0L) AS payload_bytes"),
        expr("count(fault.feature) AS misfit_records"),
    )
    return totals_df.withColumns(
        {
            name: expr(f"if(status = '{tfrecord.BAD_GZIP}', 0L, {name})")
            for name in ("good_records", "payload_bytes", "misfit_records")
        }
    )


def _build_positions_expr(schema: FeatureSchema) -> str:
    """Build SQL for a struct holding each schema feature's index in a record, or -1 if it is missing."""
    names = map(string_literal, schema.names)
    position_exprs = (
        f"'at_{i}', int(array_position(features.feature, {name})) - 1"
        for i, name in enumerate(names)
    )
    return f"named_struct({', '.join(position_exprs)})"


def _build_parse_expr(schema: FeatureSchema) -> str:
    """Build SQL for the ``fault`` and typed ``features`` of a scanned row with a ``positions`` column.

    If several features have the wrong kind, the last one is reported. An empty list of a different
    kind is treated as missing.
    """
    index_by_name = {name: index for index, name in enumerate(schema.names)}

    def build_values_expr(feature: Feature, kind: str | None = None) -> str:
        return f"get(features, positions.at_{index_by_name[feature.name]}).{kind or feature.kind}_values"

    def build_wrong_kind_clause(feature: Feature) -> str:
        other_sizes = (
            f"array_size({build_values_expr(feature, kind)})"
            for kind in VALUE_TYPES
            if kind != feature.kind
        )
        violation_expr = violation(string_literal(feature.name), "'wrong_kind'")
        return f"WHEN {build_values_expr(feature)} IS NULL AND greatest({', '.join(other_sizes)}) > 0 THEN {violation_expr}"

    corruption_expr = violation("string(NULL)", _FAULT_COPY_EXPR)
    fault_expr = (
        f"CASE WHEN record_no IS NULL THEN if(fault IS NULL, NULL, {corruption_expr}) "
        f"{' '.join(map(build_wrong_kind_clause, reversed(schema.features)))} "
        f"ELSE {first_violation_sql(schema.features, build_values_expr)} END"
    )
    fields_sql = ", ".join(
        f"{string_literal(f.name)}, {typed_value_sql(f, build_values_expr)}"
        for f in schema
    )
    return (
        f"named_struct('fault', {fault_expr}, 'features', named_struct({fields_sql}))"
    )


def _decode(
    spark: SparkSession, files: Files, schema: FeatureSchema, keep_damaged: bool
) -> DataFrame:
    """Scan the files and apply the schema, avoiding SQL lambdas, which Spark runs without codegen."""
    if not schema:
        raise ValueError("the schema has no features")
    scanned_df = scan_files(
        spark,
        files,
        ExampleScan(all_features, keep_damaged),
        f"array<{_GENERIC_FEATURE_TYPE}>",
    )
    indexed_df = scanned_df.withColumns(
        {
            "positions": expr(_build_positions_expr(schema)),
            "fault": expr(_FAULT_COPY_EXPR),
        }
    )
    # Wrap in a single-element array so Spark parses each record once, not once per downstream filter.
    parsed_df = indexed_df.selectExpr(
        *ORIGIN_COLUMNS,
        "payload_bytes",
        f"array({_build_parse_expr(schema)}) AS parsed",
    )
    return parsed_df.selectExpr(
        *ORIGIN_COLUMNS, "payload_bytes", "inline_outer(parsed)"
    )
