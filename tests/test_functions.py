"""Test the money, date and key functions against Python's decimals, dates and strings."""

import random
from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.tables import INFINITY, NAN
from tickmark import session
from tickmark.functions import dates, keys, money


def round_to_six_places(amount):
    return Decimal(repr(amount)).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def generate_edge_case_amounts(count):
    rng = random.Random(3)
    generators = [
        lambda: rng.randrange(-(10**9), 10**9) / 100,
        lambda: (rng.randrange(-(10**8), 10**8) * 10 + 5) / 10**7,
        lambda: rng.uniform(-1, 1) * 10 ** rng.randint(-9, 14),
    ]
    return [rng.choice(generators)() for _ in range(count)]


def evaluate_column(spark, data_type, values, column):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(column))]


def test_amounts_round_half_away_from_zero_to_six_places(spark):
    amounts = generate_edge_case_amounts(5000)
    expected = [round_to_six_places(amount) for amount in amounts]
    assert evaluate_column(spark, "double", amounts, money.to_decimal("x")) == expected
    assert evaluate_column(spark, "double", amounts, money.round_amount("x")) == list(
        map(float, expected)
    )


def test_sums_match_decimal_sums_exactly(spark):
    rows = [
        (index % 700, amount)
        for index, amount in enumerate(generate_edge_case_amounts(5000))
    ]
    expected = defaultdict(Decimal)
    for group, amount in rows:
        expected[group] += round_to_six_places(amount)
    grouped = spark.createDataFrame(rows, "g int, x double").groupBy("g")
    actual = collect_rows(grouped.agg(money.exact_sum("x"), money.finite_sum("x")))
    assert sorted(actual) == [
        (group, total, float(total)) for group, total in expected.items()
    ]


@pytest.mark.parametrize(
    "amounts, finite, propagating",
    [
        ([0.1, 0.2, -0.3, None], 0.0, 0.0),
        ([1e18, 0.01, -1e18], 0.01, 0.01),
        ([1e19, 0.005, -1e19], 0.005, 0.005),
        ([1.234567890123456e20, -1.234567890123e20], 45_600_000.0, 45_600_000.0),
        ([9e18, 9e18], 1.8e19, 1.8e19),
        ([1.0, NAN], 1.0, NAN),
        ([1.0, -INFINITY], 1.0, -INFINITY),
        ([INFINITY, -INFINITY], 0.0, NAN),
        ([None], 0.0, 0.0),
    ],
)
def test_sums_skip_or_propagate_non_finite_amounts(spark, amounts, finite, propagating):
    df = spark.createDataFrame([(amount,) for amount in amounts], "x double")
    sums_df = df.agg(money.finite_sum("x"), money.propagating_sum("x"))
    assert_rows_equal(sums_df, [(finite, propagating)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_raise_on_overflow(spark, ansi):
    with session.overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        for sum_expr in (money.exact_sum("x"), money.finite_sum("x")):
            assert evaluate_column(spark, "double", [9e18, 9e18], sum_expr) == [
                18 * 10**18
            ]
            for amounts in ([9e21, 9e21], [1e300]):
                with pytest.raises(PySparkException, match="overflow"):
                    evaluate_column(spark, "double", amounts, sum_expr)


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    # Synthetic examples of malformed dates.
    invalid = [
        "2023-02-29",
        "2023-3-01",
        "2023-03-1 ",
        "2023-03-1T",
        " 2023-03-01",
        "2023-03-01\n",
    ]
    invalid += [
        "+023-03-01",
        "2023-13-01",
        "2023-00-10",
        "2023",
        "2023-03-01 00",
        "",
        None,
    ]
    invalid += ["２０２３-03-01"]
    actual = evaluate_column(
        spark, "string", ["2024-02-29", *invalid], dates.parse_date("x")
    )
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid)


def test_parse_year_requires_exactly_four_ascii_digits(spark):
    values = ["0007", "2023", "2023 ", "2023\n", "+202", "FY23", "２０２３", None]
    assert (
        evaluate_column(spark, "string", values, dates.parse_year("x"))
        == [7, 2023] + [None] * 6
    )


def test_year_text_pads_without_truncating(spark):
    actual = evaluate_column(
        spark, "int", [0, 24, 9999, 12345], dates.year_text(F.col("x"))
    )
    assert actual == ["0000", "0024", "9999", "12345"]


def test_dates_and_hours_use_utc(spark):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59, 999999, timezone.utc),
        datetime(1969, 12, 31, 0, 30, tzinfo=timezone.utc),
    ]
    days = evaluate_column(spark, "timestamp", timestamps, dates.utc_date("x"))
    hours = evaluate_column(spark, "timestamp", timestamps, dates.utc_hour("x"))
    assert days == [date(2025, 1, 1), date(1969, 12, 31)]
    assert hours == [datetime(2025, 1, 1, 23), datetime(1969, 12, 31)]


def test_normalize_text_only_trims_spaces_and_uppercases_ascii(spark):
    actual = evaluate_column(
        spark, "string", [" bu 1 ", "\tß-é", "  ", None], keys.normalize_text("x")
    )
    assert actual == ["BU 1", "\tß-é", None, None]


def test_null_safe_key_distinguishes_null_from_empty_string(spark):
    actual = evaluate_column(spark, "string", [None, "", "="], keys.null_safe_key("x"))
    assert None not in actual and len(set(actual)) == 3
