"""Tests for sales aggregates and the revenue tables derived from them."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan, make_record, collect_sorted_tuples
from tillbook.operators import totals
from tillbook.operators.validate import filter_complete
from tillbook.schema import SALES_PER_CATEGORY, SALES_PER_DAY, SALES_PER_MONTH
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.tables import InputReader


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def state(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "state"))


def compute_category_totals(spark, amounts_by_category):
    records = [
        make_record(1, product_category=category, total_sales=amount)
        for category, amounts in amounts_by_category.items()
        for amount in amounts
    ]
    return dict(
        collect_sorted_tuples(
            totals.CATEGORY.table_rows(
                totals.aggregate_grain(make_df(spark, records), totals.CATEGORY)
            )
        )
    )


def test_single_amount_is_unrounded_and_multiple_amounts_are_rounded_before_summing(
    spark,
):
    amounts = {
        "one": [1.005],
        "two": [0.004, 0.004],
        "refund": [59.970000000000006, -0.125],
    }
    assert compute_category_totals(spark, amounts) == {
        "one": 1.005,
        "two": 0.0,
        "refund": 59.85,
    }


def test_extreme_amounts_do_not_overflow_or_lose_small_amounts(spark):
    amounts = {"kept": [1e300, 1e300, 0.01], "taken back": [1e300, 0.01, -1e300]}
    assert compute_category_totals(spark, amounts) == {
        "kept": 2 * (1e300 * 100) / 100,
        "taken back": 0.01,
    }


def test_cents_beyond_bigint_range_sum_and_balance_exactly(spark):
    copy_col = F.explode(F.array_repeat(F.lit(0), 93_000))
    sales_df = make_df(spark, [make_record(1, total_sales=9.99e11)]).withColumn(
        "copy", copy_col
    )
    other_sales_df = make_df(
        spark, [make_record(2, total_sales=0.01), make_record(3, total_sales=2e15)]
    )
    aggregates_df = totals.aggregate_all_grains(
        sales_df.drop("copy").union(other_sales_df)
    )
    totals.check_balance(aggregates_df)
    assert (
        collect_sorted_tuples(aggregates_df, "total_cents")
        == [(93_000 * 999 * 10**11 + 1 + 2 * 10**17,)] * 3
    )
    with pytest.raises(totals.UnbalancedTotalsError, match="too large"):
        totals.check_balance(
            totals.aggregate_all_grains(
                make_df(spark, [make_record(1, total_sales=1e300)])
            )
        )


@pytest.mark.parametrize(
    "damage", ["row_key != '2025-01-15'", "target != 'sales_per_month'"]
)
def test_check_balance_raises_on_unbalanced_aggregates(spark, damage):
    aggregates_df = totals.aggregate_all_grains(
        make_df(
            spark,
            [make_record(1), make_record(2, transaction_date=datetime(2025, 2, 1))],
        )
    )
    totals.check_balance(aggregates_df)
    with pytest.raises(totals.UnbalancedTotalsError):
        totals.check_balance(aggregates_df.where(damage))


def test_all_grains_use_single_pruned_scan_with_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(
        totals.aggregate_all_grains(
            filter_complete(InputReader(spark, sample_dir).records())
        )
    )
    assert plan.count("FileScan") == 1
    assert "partial_sum" in plan.split("Exchange")[-1]
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan
    assert "product_name" not in plan
