"""Data preparation preset for birth weight models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trainyard.functions.text import decode_codes
from trainyard.operators.columns import filter_positive
from trainyard.operators.sampling import split_by_range
from trainyard.plans.tabular import export_csv

# Inclusive year range of each split.
SPLIT_YEARS = {"train": (1980, 2004), "eval": (2005, 2007), "test": (2008, 2008)}
SPLITS = tuple(SPLIT_YEARS)

# Columns that must be positive, keyed by the name of their failure count column.
VALIDITY_RULES = {
    "bad_weight": "weight_pounds",
    "bad_mother_age": "mother_age",
    "bad_plurality": "plurality",
    "bad_gestation": "gestation_weeks",
    "bad_month": "month",
}

# Output fields, in CSV column order.
FIELDS = (
    "weight_pounds",
    "is_male",
    "mother_age",
    "mother_race",
    "plurality",
    "gestation_weeks",
)
CSV_SCHEMA = (
    "weight_pounds double, is_male boolean, mother_age bigint, mother_race string, "
    "plurality bigint, gestation_weeks bigint"
)

# Lookup table for mother_race codes. The misspelling for code 39 matches existing datasets.
RACE_NAMES = {
    1: "White",
    2: "Black",
    3: "American Indian",
    4: "Chinese",
    5: "Japanese",
    6: "Hawaiian",
    7: "Filipino",
    18: "Asian Indian",
    28: "Korean",
    39: "Samaon",
    48: "Vietnamese",
}
UNKNOWN_RACE = "Unknown"


def split_valid_records(
    df: DataFrame, splits: Sequence[str] = SPLITS, limit: int | None = None
) -> DataFrame:
    """Return ``split`` and ``FIELDS`` for up to ``limit`` valid records per requested split."""
    if not splits or set(splits) - set(SPLITS):
        raise ValueError(f"the splits must be among {SPLITS}, not {splits}")
    valid_df = filter_positive(df, list(VALIDITY_RULES.values()))
    year_ranges = {split: SPLIT_YEARS[split] for split in splits}
    return split_by_range(valid_df, "year", year_ranges, limit).selectExpr(
        "split", *FIELDS
    )


def prepare_births(
    df: DataFrame,
    output_folder: str,
    splits: Sequence[str] = SPLITS,
    limit: int | None = None,
) -> None:
    """Filter birth records, split them by year, decode race codes and write CSV shards.

    ``limit`` caps the number of rows per split for trial runs.
    """
    race_name = expr(decode_codes("mother_race", RACE_NAMES, UNKNOWN_RACE))
    prepared_df = split_valid_records(df, splits, limit).withColumn(
        "mother_race", race_name
    )
    export_csv(prepared_df, output_folder, splits, limit=limit)
