"""Tests for joining to a staged table without shuffling its rows."""

from collections import Counter

import pytest

from tests.llm.support import table
from tests.support.plans import settings
from trainyard.execution import stage
from trainyard.llm.stored_join import map_joined_rows

JOINED_SCHEMA = "key long, text string, label string"


def join_with_identity_map(staged_df, narrow_df):
    return map_joined_rows(
        staged_df, narrow_df, "key", lambda rows: rows, JOINED_SCHEMA
    )


@pytest.mark.parametrize(
    "layout",
    [
        {"spark.sql.files.maxRecordsPerFile": "700"},
        {"parquet.block.size": "1024", "spark.sql.files.maxPartitionBytes": "2k"},
    ],
)
def test_result_matches_left_join(spark, folder, layout):
    key_expr = (
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id % 900 END AS key"
    )
    wide_df = spark.range(3000, numPartitions=2).selectExpr(
        key_expr, "if(id % 5 = 0, NULL, md5(string(id))) AS text"
    )
    narrow_df = table(
        spark,
        "key long, label string",
        [(n, f"label {n}") for n in (None, *range(0, 1000, 2))],
    )
    with settings(spark, layout | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = join_with_identity_map(stage(wide_df, folder), narrow_df).collect()
    assert Counter(actual) == Counter(wide_df.join(narrow_df, "key", "left").collect())


def test_narrow_table_uses_shuffled_hash_join(spark, capsys):
    wide_df, narrow_df = (
        spark.range(9).selectExpr("id AS key", f"'a' AS {name}")
        for name in ("text", "label")
    )
    join_with_identity_map(stage(wide_df), narrow_df).explain()
    assert "ShuffledHashJoin [key" in capsys.readouterr().out


def test_handles_empty_table_on_either_side(spark):
    wide_df = spark.sql("SELECT 1L AS key, 'a' AS text")
    narrow_df = spark.sql("SELECT 1L AS key, 'b' AS label")
    assert join_with_identity_map(stage(wide_df.limit(0)), narrow_df).collect() == []
    assert join_with_identity_map(stage(wide_df), narrow_df.limit(0)).collect() == [
        (1, "a", None)
    ]


def test_raises_when_join_key_has_multiple_matches(spark):
    narrow_df = table(spark, "key long, label string", [(1, "b"), (1, "c")])
    with pytest.raises(Exception, match="is longer than"):
        join_with_identity_map(
            stage(spark.sql("SELECT 1L AS key, 'a' AS text")), narrow_df
        ).collect()
