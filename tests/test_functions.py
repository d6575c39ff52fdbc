"""Tests for money, wall-clock time and text column expressions."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.support import make_df, make_record, collect_sorted_tuples
from tillbook.functions import money, wallclock
from tillbook.functions.text import extract_distinct_words


def evaluate(spark, field, values, *columns):
    df = make_df(
        spark, [make_record(i, **{field: value}) for i, value in enumerate(values)]
    )
    aliased = [column.alias(f"result_{i}") for i, column in enumerate(columns)]
    return [
        row[1] if len(columns) == 1 else row[1:]
        for row in collect_sorted_tuples(df.select("arrival_seq", *aliased))
    ]


def test_to_cents_rounds_half_up_after_float_multiplication(spark):
    expected = {
        1.005: 100,
        2.675: 268,
        -1.005: -100,
        -0.125: -12,
        0.125: 13,
        59.970000000000006: 5997,
    }
    assert evaluate(spark, "total_sales", expected, money.to_cents()) == list(
        expected.values()
    )


def test_to_cents_double_supports_values_beyond_bigint_range(spark):
    assert evaluate(spark, "total_sales", [-0.125, 1e300], money.to_cents_double()) == [
        -12.0,
        1e300 * 100,
    ]


def test_line_total_is_not_rounded(spark):
    df = make_df(spark, [make_record(1, product_price=0.1, product_quantity=3)])
    assert collect_sorted_tuples(df.select(money.line_total())) == [
        (0.30000000000000004,)
    ]


def test_format_time_omits_trailing_fractional_zeros(spark):
    times = [
        datetime(2025, 3, 30, 2, 30),
        datetime(2025, 1, 1, 0, 0, 10, 120000),
        datetime(1900, 1, 1, 0, 0, 0, 1),
    ]
    assert evaluate(
        spark, "transaction_date", times, wallclock.format_time("transaction_date")
    ) == [
        "2025-03-30T02:30:00",
        "2025-01-01T00:00:10.12",
        "1900-01-01T00:00:00.000001",
    ]


def test_epoch_conversions_ignore_daylight_saving_time(spark):
    times = [
        datetime(2025, 3, 30, 2, 30),
        datetime(2024, 10, 27, 3),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    epoch_deltas = [time - datetime(1970, 1, 1) for time in times]
    assert evaluate(
        spark,
        "transaction_date",
        times,
        wallclock.to_epoch_micros(),
        wallclock.to_epoch_hour(),
    ) == [
        (delta // timedelta(microseconds=1), delta // timedelta(hours=1))
        for delta in epoch_deltas
    ]


def test_calendar_keys_use_wall_clock_time(spark):
    keys = [
        wallclock.truncate_to_day(),
        wallclock.truncate_to_month(),
        *wallclock.year_and_month(),
    ]
    assert evaluate(
        spark, "transaction_date", [datetime(2024, 12, 31, 23, 59, 59, 999999)], *keys
    ) == [(date(2024, 12, 31), date(2024, 12, 1), 2024, 12)]


def test_extract_distinct_words_returns_alphanumeric_tokens(spark):
    names = ["CAFÉ & tea_V-68 tea", "café🎁x²", None]
    assert evaluate(
        spark,
        "product_name",
        names,
        extract_distinct_words("product_name", F.lit(None).cast("string")),
    ) == [
        ["café", "tea", "v", "68"],
        ["cafe", "x"],
        [],
    ]
