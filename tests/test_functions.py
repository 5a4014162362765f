import math
import random

import pytest
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tests.support import plain
from trainyard.functions import calendar, hashing, numeric, text
from trainyard.functions.fingerprint import farm_fingerprint
from trainyard.functions.missing import fill_missing
from trainyard.functions.syntax import double_literal, quote, string_literal

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over the given values of column ``x``."""

    def evaluate_expr(sql, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.selectExpr(sql).collect()]

    return evaluate_expr


def test_literals_and_identifiers_round_trip_through_sql(spark):
    strings = ["it's", "a\\nb", "two\nlines", "${spark.app.name}", "100\\%", "🚕", ""]
    numbers = [0.1, -1e-300, 5e-324, 1e22, -INF]
    literals = [*map(string_literal, strings), *map(double_literal, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == strings + numbers
    assert spark.range(1).toDF("a.`b").selectExpr(quote("a.`b")).columns == ["a.`b"]


def test_ratio_label(evaluate):
    pairs = [
        (10.0, 2.0),
        (10.0, 2.01),
        (None, 1.0),
        (NAN, 5.0),
        (10.0, None),
        (10.0, NAN),
        (-5.0, None),
    ]
    sql = numeric.ratio_label("x.tips", "x.fare", 0.2)
    assert evaluate(sql, "struct<fare: double, tips: double>", pairs) == [
        0,
        1,
        1,
        0,
        0,
        0,
        1,
    ]


def test_bucketize_assigns_boundary_values_to_upper_bucket(evaluate):
    values = [-INF, -0.5, -0.0, 2.0, 3.0, NAN]
    assert evaluate(numeric.bucketize("x", [0.0, 2.0]), "double", values) == [
        0,
        0,
        1,
        2,
        2,
        2,
    ]
    assert evaluate(numeric.bucketize("x", []), "double", [NAN]) == [0]


def test_log_loss_stays_finite(evaluate):
    losses = evaluate(numeric.log_loss("x", "1"), "double", [-800.0, 0.0, 800.0])
    assert losses == pytest.approx([800, math.log(2), 0])


@pytest.mark.parametrize("resolution", numeric.BUCKET_RESOLUTIONS)
def test_magnitude_bucket_preserves_order(evaluate, resolution):
    magnitudes = [5e-324, 1e-300, 0.5, 1.0, math.nextafter(1, 2), 3.0, 1e308]
    values = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    buckets = evaluate(numeric.magnitude_bucket("x", resolution), "double", values)
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == len(values) - 2


def test_fill_missing(evaluate):
    array_type = ArrayType(DoubleType())
    filled = evaluate(
        fill_missing("x", array_type), "array<double>", [None, [], [2.0], [NAN]]
    )
    assert filled[:3] == [0, 0, 2] and math.isnan(filled[3])
    assert evaluate(fill_missing("x", StringType()), "string", [None, "a"]) == ["", "a"]
    with pytest.raises(Exception, match="holds several"):
        evaluate(fill_missing("x", array_type), "array<double>", [[1.0, 2.0]])


def test_hash_fraction_below_matches_numeric_comparison(evaluate):
    keys = ["a", "", "🚕"]
    fractions = [plain.md5_to_int(key) / 2**52 for key in keys]
    assert evaluate(hashing.selection_chance("x"), "string", [*keys, None]) == [
        *fractions,
        None,
    ]
    bounds = [
        0,
        1,
        1e-9,
        fractions[0],
        math.nextafter(fractions[0], 1),
        math.nextafter(fractions[0], 0),
    ]
    predicates = ", ".join(hashing.hash_fraction_below("x", bound) for bound in bounds)
    expected = [[fraction < bound for bound in bounds] for fraction in fractions]
    assert evaluate(f"array({predicates})", "string", [*keys, None]) == [
        *expected,
        [None] * len(bounds),
    ]


def test_farm_fingerprint_matches_guava_across_key_lengths(spark):
    hasher = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    rng = random.Random(0)
    keys = [
        "".join(rng.choices("abcxyz~", k=length)) for length in [*range(200), 1000] * 2
    ]
    keys += ["é", "🚕" * 9]
    df = spark.createDataFrame(
        [(key,) for key in [*keys, None]], "key string"
    ).coalesce(1)
    actual = [value for (value,) in df.select(farm_fingerprint(df["key"])).collect()]
    assert actual == [*(hasher.hashBytes(key.encode()).asLong() for key in keys), None]


@pytest.mark.parametrize(
    "literal, data_type",
    [("TIMESTAMP_NTZ'{}'", TimestampNTZType()), ("TIMESTAMP'{}Z'", TimestampType())],
)
@pytest.mark.parametrize(
    "time, expected",
    [
        ("2024-01-01 00:03:52.824425", (1, 0, 2, 1704067432, "2024-01")),
        ("1969-12-31 23:59:59.5", (12, 23, 4, -1, "1969-12")),
        ("2018-03-11 02:30:00", (3, 2, 1, 1520735400, "2018-03")),
    ],
)
def test_calendar_features_are_in_utc(spark, literal, data_type, time, expected):
    utc = calendar.to_utc_time(literal.format(time), data_type)
    parts = calendar.date_parts(utc).values()
    month = calendar.format_period(utc, "yyyy-MM")
    assert (
        spark.range(1).selectExpr(*parts, calendar.epoch_seconds(utc), month).first()
        == expected
    )


@pytest.mark.parametrize(
    "data_type, values",
    [
        (DoubleType(), [7.0, 7.25, 0.1 + 0.2, -0.0, NAN, INF, -INF, None]),
        (BooleanType(), [True, False, None]),
        (LongType(), [-1, None]),
    ],
)
def test_to_python_str_matches_builtin_str(evaluate, data_type, values):
    rendered = evaluate(
        text.to_python_str("x", data_type), data_type.simpleString(), values
    )
    assert rendered == [str(value) for value in values]


def test_decode_codes(evaluate):
    names = evaluate(text.decode_codes("x", {1: "one's"}), "bigint", [1, 2, None])
    assert names == ["one's", "Unknown", "Unknown"]
