"""Tests comparing approximate reports with exact results."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.support import read_table, collect_sorted_tuples
from tillbook.analytics.customers import (
    build_daily_sketches,
    estimate_distinct_customers,
)
from tillbook.plans.customers import approx_distinct_customers
from tillbook.plans.dashboards import approx_amount_percentiles


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    customers_by_period = defaultdict(list)
    for row in read_table(data_dir, "stored_transactions"):
        day = row["transaction_date"].date().isoformat()
        if row["customer_id"] is not None:
            for period in (("day", day), ("month", day[:7]), ("all", "all")):
                customers_by_period[period].append(row["customer_id"])

    report = collect_sorted_tuples(approx_distinct_customers(spark, data_dir))
    assert [row[:3] for row in report] == sorted(
        (*period, len(ids)) for period, ids in customers_by_period.items()
    )
    for grain, period, _, estimate in report:
        exact = len(set(customers_by_period[grain, period]))
        assert abs(estimate - exact) <= 0.05 * exact


def test_daily_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    transactions = spark.range(2_000_000).selectExpr(
        "string(id % 1500000) AS customer_id",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(int(id / 1000000)) AS transaction_date",
    )
    sketches = build_daily_sketches(transactions)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 34_000
    for grain, _, _, estimate in collect_sorted_tuples(
        estimate_distinct_customers(sketches)
    ):
        assert abs(estimate / (1_000_000 if grain == "day" else 1_500_000) - 1) < 0.025


def test_approx_percentiles_are_observed_amounts_within_one_percent_rank_error(
    spark, data_dir
):
    amounts_by_group = defaultdict(list)
    estimates = defaultdict(dict)
    for row in read_table(data_dir, "stored_transactions"):
        sold_at = row["transaction_date"]
        amounts_by_group[sold_at.year, sold_at.month, row["currency"]].append(
            row["total_sales"]
        )

    for *group, percentile, count, amount in collect_sorted_tuples(
        approx_amount_percentiles(spark, data_dir)
    ):
        amounts = amounts_by_group[tuple(group)]
        assert count == len(amounts) and amount in amounts
        assert (
            100 * sum(value < amount for value in amounts) <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= amount for value in amounts) >= (percentile - 1) * count
        )
        estimates[tuple(group)][percentile] = amount

    assert estimates.keys() == amounts_by_group.keys()
    for by_percentile in estimates.values():
        assert list(by_percentile) == [1, 5, 25, 50, 75, 95, 99]
        assert list(by_percentile.values()) == sorted(by_percentile.values())
