"""Tests for group slicing and sliced window functions, using native Spark windows as the reference."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    collect_dicts,
    make_df,
    get_physical_plan,
    make_record,
    collect_sorted_tuples,
)
from tillbook.operators import slices
from tillbook.operators.ordered import (
    GroupSum,
    LastNonNull,
    Lead,
    RowNumber,
    RunningSum,
    over_groups,
    over_slices,
    with_previous_in_slices,
    with_previous,
)
from tillbook.operators.ranking import latest_per_key, top_n_per_group
from tillbook.operators.slices import SLICE, SLICE_ROWS_SETTING, slice_groups
from tillbook.session import temporary_settings

SORT_COLUMNS = ["transaction_date", "transaction_id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame: about half the rows share one customer, and half of those share one timestamp."""
    rng = random.Random(5)
    start = datetime(2025, 3, 30, 2, 30, 0, 123456)
    records = [
        make_record(
            i,
            customer_id=rng.choice(
                ["hot", "hot", "hot", None, "", f"cold-{rng.randrange(300)}"]
            ),
            currency=rng.choice(["EUR", "GBP"]),
            product_quantity=rng.randint(-5, 9),
            product_name=rng.choice([None, "kettle"]),
            transaction_date=start
            + timedelta(microseconds=rng.choice([0, rng.randrange(-900, 900)])),
        )
        for i in range(3000)
    ]
    return make_df(spark, records)


@pytest.mark.parametrize("keys", [["customer_id"], ["customer_id", "product_name"], []])
@pytest.mark.parametrize("slice_rows", ["20", "1000000"])
def test_sliced_window_functions_match_native_windows(spark, rows, keys, slice_rows):
    sparse_col = F.when(F.col("arrival_seq") % 97 == 0, F.col("arrival_seq"))
    with temporary_settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        sliced = with_previous_in_slices(
            slice_groups(rows, keys, SORT_COLUMNS), "product_name"
        )
    sliced = over_slices(
        sliced,
        nth=RowNumber(),
        running=RunningSum("product_quantity"),
        overall=GroupSum("product_quantity"),
        after=Lead("product_name", "arrival_seq"),
        last_rare=LastNonNull(sparse_col),
    )
    actual_df = over_slices(
        sliced, per=["currency"], running_in_currency=RunningSum("product_quantity")
    ).unsliced()
    window = Window.partitionBy(*keys).orderBy(*SORT_COLUMNS)
    quantity_sum = F.sum("product_quantity")
    expected_df = rows.withColumns(
        {
            "nth": F.row_number().over(window),
            "running": quantity_sum.over(window),
            "running_in_currency": quantity_sum.over(
                Window.partitionBy(*keys, "currency").orderBy(*SORT_COLUMNS)
            ),
            "overall": quantity_sum.over(Window.partitionBy(*keys)),
            "before": F.lag(F.struct("product_name")).over(window),
            "after": F.lead(F.struct("product_name", "arrival_seq")).over(window),
            "last_rare": F.last(sparse_col, ignorenulls=True).over(window),
        }
    )
    assert collect_dicts(actual_df.orderBy("arrival_seq")) == collect_dicts(
        expected_df.orderBy("arrival_seq")
    )


def test_slice_size_is_bounded_under_key_and_timestamp_skew(spark, rows):
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "100"}):
        sliced = slice_groups(rows, ["customer_id"], SORT_COLUMNS)
    assert sliced.any_split
    assert (
        sliced.rows.groupBy(*sliced.slice_keys).count().agg(F.max("count")).first()[0]
        <= 250
    )


def test_slice_count_is_bounded(rows, small_slices, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICES", 8)
    assert (
        slice_groups(rows, [], SORT_COLUMNS).rows.select(SLICE).distinct().count() == 8
    )


def test_small_input_uses_single_shuffle_and_no_join(rows):
    plan = get_physical_plan(
        over_groups(rows, ["customer_id"], SORT_COLUMNS, nth=RowNumber())
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_groups_keep_separate_slice_boundaries_on_hash_collision(spark, small_slices):
    """Spark's hash skips nulls, so these two keys collide."""
    keys = [("same", None), (None, "same")]
    df = spark.createDataFrame(
        [(*keys[n % 9 == 0], n) for n in range(300)], "a string, b string, n int"
    )
    expected_df = df.withColumn(
        "before", F.lag(F.struct("n")).over(Window.partitionBy("a", "b").orderBy("n"))
    )
    assert collect_dicts(
        with_previous(df, ["a", "b"], ["n"], "n").orderBy("n")
    ) == collect_dicts(expected_df.orderBy("n"))


def test_small_groups_are_not_split(spark, rows):
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "100"}):
        assert not slice_groups(rows, ["transaction_id"], SORT_COLUMNS).any_split


def test_with_previous_uses_single_shuffle_for_split_groups(rows, small_slices):
    plan = get_physical_plan(
        with_previous(rows, ["customer_id"], SORT_COLUMNS, "product_name")
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [
        make_record(2, 1, product_name=None, total_sales=5.0),
        make_record(1, 1),
        make_record(3, 2),
    ]
    latest_df = latest_per_key(
        make_df(spark, versions), ["transaction_id"], ["arrival_seq"]
    )
    assert collect_sorted_tuples(
        latest_df, "arrival_seq", "product_name", "total_sales"
    ) == [
        (2, None, 5.0),
        (3, "copper kettle", 20.0),
    ]


@pytest.mark.parametrize("limit", [1, 10, 1000])
def test_top_n_applies_limit_before_shuffle(rows, limit):
    plan = get_physical_plan(
        top_n_per_group(rows, ["customer_id"], SORT_COLUMNS, limit, "place")
    )
    assert f"row_number(), {limit}, Partial" in plan.split("Exchange")[-1]


def test_top_n_rejects_limit_above_pushdown_threshold(rows):
    with pytest.raises(ValueError, match="whole groups"):
        top_n_per_group(rows, ["customer_id"], SORT_COLUMNS, 1001, "place")
