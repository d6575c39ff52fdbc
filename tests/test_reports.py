"""Tests for the reports, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

from tests.support import (
    make_df,
    make_message,
    transaction,
    collect_sorted_tuples,
    make_uuid,
)
from tillbook.analytics.after_sales import match_refunds, build_price_history
from tillbook.analytics.reconcile import reconcile_served_totals
from tillbook.analytics.topic_audits import compute_reject_rates
from tillbook.schema import MESSAGES, TRANSACTIONS


def noon_on_day(day):
    return datetime(2025, 1, 1, 12) + timedelta(days=day - 1)


def test_refund_matches_latest_purchase_as_of_refund_time(spark):
    def make_sale(number, day, amount, **overrides):
        quantity = 1 if amount > 0 else -1
        return transaction(
            number,
            transaction_date=noon_on_day(day),
            product_quantity=quantity,
            total_sales=amount,
            **overrides
        )

    purchases = [
        make_sale(11, 2, 20.0),
        make_sale(12, 4, 10.0),
        make_sale(13, 9, 50.0),
        make_sale(14, 1, 5.0, customer_id=None),
    ]
    refunds = [make_sale(1, 1, -5.0), make_sale(2, 2, -20.0), make_sale(3, 7, -10.01)]
    refunds += [
        make_sale(4, 7, -5.0, currency="GBP"),
        make_sale(5, 7, -5.0, customer_id=None),
    ]
    matched_df = match_refunds(make_df(spark, purchases + refunds, TRANSACTIONS))
    assert collect_sorted_tuples(
        matched_df, "transaction_id", "purchase_id", "days_since_purchase", "status"
    ) == [
        (make_uuid(1), None, None, "no_purchase"),
        (make_uuid(2), make_uuid(11), 0, "matched"),
        (make_uuid(3), make_uuid(12), 3, "exceeds_purchase"),
        (make_uuid(4), None, None, "no_purchase"),
        (make_uuid(5), None, None, "no_purchase"),
    ]


def test_price_history_ignores_outliers_and_starts_new_period_when_price_reverts(spark):
    prices = [(1, 10.0), (3, 10.0), (3, 10.0), (3, 1.0), (4, 8.0), (5, 0.0), (9, 10.0)]
    sales = [
        transaction(i, transaction_date=noon_on_day(day), product_price=price)
        for i, (day, price) in enumerate(prices)
    ]
    assert collect_sorted_tuples(
        build_price_history(make_df(spark, sales, TRANSACTIONS)).drop(
            "product_id", "revenue"
        )
    ) == [
        (1, 10.0, date(2025, 1, 1), date(2025, 1, 3), 8),
        (2, 8.0, date(2025, 1, 4), date(2025, 1, 4), 2),
        (3, 10.0, date(2025, 1, 9), date(2025, 1, 9), 2),
    ]


def test_reject_spike_detection_uses_trailing_four_week_baseline(spark):
    rejects_by_day = {1: 0, 2: 1, 30: 9, 59: 9}
    messages = [
        make_message(100 * day + i, "{" if i < reject_count else transaction())
        | {"broker_time": noon_on_day(day)}
        for day, reject_count in rejects_by_day.items()
        for i in range(10)
    ]
    report_df = compute_reject_rates(make_df(spark, messages, MESSAGES))
    assert collect_sorted_tuples(
        report_df, "broker_date", "main_reason", "reject_rate", "usual_rate", "is_spike"
    ) == [
        (noon_on_day(1).date(), None, 0.0, None, False),
        (noon_on_day(2).date(), "malformed", 0.1, 0.0, False),
        (noon_on_day(30).date(), "malformed", 0.9, 0.1, True),
        (noon_on_day(59).date(), "malformed", 0.9, None, False),
    ]


def test_reconciliation_reports_each_mismatch_type(spark):
    totals = [
        ("sales_per_category", "gone", 1.0),
        ("sales_per_category", "kitchenware", 20.0),
    ]
    totals += [("sales_per_day", "2025-01-15", 39.99)]
    totals_df = spark.createDataFrame(
        totals, "target string, row_key string, total_sales double"
    )
    transactions_df = make_df(
        spark, [transaction(1), transaction(2, product_category=None)], TRANSACTIONS
    )
    assert collect_sorted_tuples(
        reconcile_served_totals(totals_df, transactions_df),
        "row_key",
        "excess_cents",
        "status",
    ) == [
        ("2025-01", -4000, "missing_total"),
        ("2025-01-15", -1, "different"),
        ("gone", 100, "no_transactions"),
        ("kitchenware", 0, "equal"),
    ]
