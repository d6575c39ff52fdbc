"""Tests for the ML models, using brute-force references for exact results and held-out data otherwise."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_cents,
    collect_dicts,
    make_df,
    read_table,
    make_record,
    transaction,
    collect_sorted_tuples,
)
from tillbook.analytics.affinity import filter_purchases
from tillbook.models import recommendations
from tillbook.models.anomalies import fit_profile, score_records
from tillbook.models.categories import fit_rules, predict_categories, review_categories
from tillbook.models.forecast import forecast_revenue
from tillbook.models.segments import segment_customers
from tillbook.plans import models
from tillbook.schema import TRANSACTIONS
from tillbook.sources.tables import InputReader


def make_transactions_df(spark, *overrides):
    return make_df(
        spark,
        [transaction(i, **fields) for i, fields in enumerate(overrides)],
        TRANSACTIONS,
    )


def assert_good_segments(rows):
    log_rfm = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    points = (log_rfm - log_rfm.mean(axis=0)) / np.where(
        np.ptp(log_rfm, axis=0) > 0, log_rfm.std(axis=0), np.inf
    )
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= (points**2).sum() / 2


def test_segments_cover_all_customers_and_are_compact(spark, data_dir):
    transactions = read_table(data_dir, "stored_transactions")
    by_customer = defaultdict(list)
    for row in transactions:
        if row["customer_id"] is not None:
            by_customer[row["customer_id"]].append(row)

    def get_latest_date(rows):
        return max((row["transaction_date"].date() for row in rows), default=None)

    as_of = get_latest_date(transactions)
    rows = collect_sorted_tuples(models.customer_segments(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(
        (
            customer,
            (as_of - get_latest_date(txns)).days,
            len(txns),
            sum(to_cents(row["total_sales"]) for row in txns) / 100,
        )
        for customer, txns in by_customer.items()
    )
    if rows:
        assert_good_segments(rows)


def test_five_distinct_points_fill_five_segments_despite_skew(spark):
    amounts = [10.0] * 3000 + [10.01, 10.02, 500.0, -3.0]
    customers = [
        {"customer_id": str(i), "total_sales": amount}
        for i, amount in enumerate(amounts)
    ]
    assert_good_segments(
        collect_sorted_tuples(
            segment_customers(make_transactions_df(spark, *customers))
        )
    )


@pytest.mark.parametrize("amounts", [[1.0], [1.0, 1.0], [1.0, 2.0, 2.0]])
def test_fewer_than_five_distinct_points_get_one_segment_each(spark, amounts):
    customers = [
        {"customer_id": str(i), "total_sales": amount}
        for i, amount in enumerate(amounts)
    ]
    assert len(
        set(
            collect_sorted_tuples(
                segment_customers(make_transactions_df(spark, *customers)), "segment"
            )
        )
    ) == len(set(amounts))


def test_segmentation_logs_when_segments_are_empty(spark, caplog):
    segment_customers(
        make_transactions_df(
            spark,
            {"customer_id": "a", "total_sales": 1.0},
            {"customer_id": "b", "total_sales": 2.0},
        )
    )
    assert "fills 2 of 5 segments" in caplog.text


@pytest.mark.parametrize("days", [13, 14, 45])
def test_forecast_matches_least_squares_fit(spark, days):
    rng = random.Random(days)
    start = datetime(2025, 3, 1)
    amounts = [
        rng.randint(1, 9000) / 100 if day % 5 != 4 or day == days - 1 else 0
        for day in range(days)
    ]
    sales = [
        {"transaction_date": start + timedelta(days=day), "total_sales": amount}
        for day, amount in enumerate(amounts)
        if amount
    ]
    design_matrix = np.array([[*np.eye(7)[day % 7], day] for day in range(days + 28)])
    predictions = (
        design_matrix[days:] @ np.linalg.lstsq(design_matrix[:days], amounts)[0]
    )

    forecast = collect_sorted_tuples(
        forecast_revenue(make_transactions_df(spark, *sales)),
        "forecast_date",
        "forecast_sales",
    )
    expected = {
        (start + timedelta(days=days + offset)).date(): value
        for offset, value in enumerate(predictions)
    }
    assert dict(forecast) == pytest.approx(expected if days >= 14 else {}, abs=1e-9)


def test_classifier_accuracy_is_comparable_to_per_name_majority_baseline(
    spark, data_dir
):
    rows = {
        row["transaction_id"]: row
        for row in read_table(data_dir, "stored_transactions")
    }
    months = {key: f"{row['transaction_date']:%Y-%m}" for key, row in rows.items()}
    last_month = max(months.values(), default=None)
    training_ids = {
        key
        for key in rows
        if months[key] != last_month and rows[key]["product_category"] is not None
    }
    category_counts = defaultdict(Counter)
    for key in training_ids:
        for name in {rows[key]["product_name"], None}:
            category_counts[name][rows[key]["product_category"]] += 1

    def predict_baseline(name):
        counts = category_counts.get(name, category_counts[None])
        return min(counts, key=lambda category: (-counts[category], category))

    report = collect_sorted_tuples(models.category_classifier(spark, data_dir))
    holdout_ids = rows.keys() - training_ids
    assert [row[:2] for row in report] == sorted(
        (key, rows[key]["product_category"]) for key in holdout_ids
    )
    assert {predicted for _, _, predicted in report} <= set(category_counts[None])

    products = {
        key: (rows[key]["product_name"], rows[key]["product_brand"])
        for key, _, _ in report
    }
    assert len({(products[key], predicted) for key, _, predicted in report}) == len(
        set(products.values())
    )
    labelled = [row for row in report if row[1] is not None]
    model_correct = sum(label == predicted for _, label, predicted in labelled)
    baseline_correct = sum(
        label == predict_baseline(rows[key]["product_name"])
        for key, label, _ in labelled
    )
    assert model_correct >= baseline_correct - 0.05 * len(labelled)


def test_classifier_falls_back_from_name_to_tokens_brand_and_majority_class(spark):
    def make_products_df(*products):
        columns = ["product_name", "product_brand", "product_category"]
        return make_transactions_df(
            spark, *[dict(zip(columns, row)) for row in products]
        )

    training_df = make_products_df(
        *[("red kettle", "Hearth", "kitchen"), ("starter kit", "Hearth", "kitchen")]
        * 4,
        *[("red spade", "Loam", "garden"), ("starter kit", "Loam", "garden")] * 5,
    )
    expected = [
        (None, None, "garden"),
        ("Blue KETTLE", None, "kitchen"),
        ("novelty", "Hearth", "kitchen"),
        ("starter kit", None, "garden"),
        ("starter kit", "Hearth", "kitchen"),
    ]
    predictions_df = predict_categories(
        make_products_df(*expected), fit_rules(training_df)
    )
    assert (
        collect_sorted_tuples(
            predictions_df, "product_name", "product_brand", "predicted_category"
        )
        == expected
    )


def test_prediction_is_null_without_earlier_training_month(spark):
    assert collect_sorted_tuples(
        review_categories(make_transactions_df(spark, {})), "predicted_category"
    ) == [(None,)]


def test_recommends_top_ten_unpurchased_products_per_customer(spark, data_dir):
    purchased = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product in collect_sorted_tuples(
        filter_purchases(InputReader(spark, data_dir).transactions()),
        "customer_id",
        "product_id",
    ):
        purchased[customer].add(product)
    for customer, *rec in collect_sorted_tuples(
        models.product_recommendations(spark, data_dir)
    ):
        recs_by_customer[customer].append(rec)

    catalogue = set().union(*purchased.values())
    assert recs_by_customer.keys() <= purchased.keys()
    for customer, products in purchased.items():
        ranks, recommended, scores = (
            [rec[column] for rec in recs_by_customer[customer]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalogue - products)) + 1))
        assert len(set(recommended) & (catalogue - products)) == len(recommended)
        assert scores == sorted(scores, reverse=True)


def test_candidate_pruning_does_not_change_recommendations(
    spark, sample_dir, monkeypatch
):
    def generate_all_candidates(interests_df, ranked_products_df, count):
        joined_df = interests_df.join(ranked_products_df, ["reason", "because_of"])
        return joined_df.selectExpr(
            "customer_id",
            "product_id",
            "interest * share AS score",
            "reason",
            "because_of",
        )

    pruned = collect_sorted_tuples(models.product_recommendations(spark, sample_dir))
    monkeypatch.setattr(recommendations, "_reachable_offers", generate_all_candidates)
    assert pruned == collect_sorted_tuples(
        models.product_recommendations(spark, sample_dir)
    )


def test_recommendations_beat_popularity_baseline_on_holdout_purchases(
    spark, sample_dir
):
    purchases_df = filter_purchases(InputReader(spark, sample_dir).transactions())
    is_training = (
        F.col("transaction_date")
        < purchases_df.agg(F.date_sub(F.max("transaction_date"), 90)).scalar()
    )
    purchased = set(
        collect_sorted_tuples(
            purchases_df.where(is_training), "customer_id", "product_id"
        )
    )
    holdout = (
        set(
            collect_sorted_tuples(
                purchases_df.where(~is_training), "customer_id", "product_id"
            )
        )
        - purchased
    )

    popular = [
        product
        for product, _ in Counter(
            product for _, product in sorted(purchased)
        ).most_common()
    ]
    baseline = set()
    for customer in {customer for customer, _ in purchased}:
        baseline.update(
            [
                (customer, product)
                for product in popular
                if (customer, product) not in purchased
            ][:10]
        )
    recommended = set(
        collect_sorted_tuples(
            recommendations.recommend_products(purchases_df.where(is_training)),
            "customer_id",
            "product_id",
        )
    )
    assert len(recommended & holdout) >= 1.25 * len(baseline & holdout)


def test_every_record_gets_finite_anomaly_score(spark, data_dir):
    rows = collect_dicts(models.transaction_anomaly_scores(spark, data_dir))
    arrival_seqs = [
        row["arrival_seq"] for row in read_table(data_dir, "transaction_records")
    ]
    assert sorted(row["arrival_seq"] for row in rows) == sorted(arrival_seqs)
    assert all(0 <= row["anomaly_score"] < 1000 and row["main_reason"] for row in rows)


def test_anomalies_are_scored_against_customer_history_and_report_main_reason(spark):
    history = [{"total_sales": 15.0 + i % 10} for i in range(60)]
    history += [
        {"customer_id": "trader", "total_sales": 5000.0, "payment_method": "invoice"}
    ] * 60
    new_records = [
        make_record(0),
        make_record(
            1, customer_id="trader", total_sales=5000.0, payment_method="invoice"
        ),
        make_record(2, total_sales=5000.0),
        make_record(3, transaction_date=datetime(2025, 1, 16, 3)),
        make_record(4, payment_method="invoice"),
        make_record(5, currency="GBP"),
    ]
    scored_df = score_records(
        make_df(spark, new_records), fit_profile(make_transactions_df(spark, *history))
    )
    _, scores, reasons = zip(
        *collect_sorted_tuples(scored_df, "arrival_seq", "anomaly_score", "main_reason")
    )
    assert max(scores[:2]) + 3 < min(scores[2:])
    assert reasons[2:] == ("amount", "hour", "payment", "currency")


def test_account_takeovers_score_higher_than_holdout_records(spark, sample_dir):
    reader = InputReader(spark, sample_dir)
    profile = fit_profile(reader.transactions())
    # Simulate an account takeover: 40x the amount, shifted 12 hours from the customer's usual time.
    takeover_df = reader.records().withColumns(
        {
            "total_sales": F.col("total_sales") * 40,
            "transaction_date": F.expr("transaction_date + INTERVAL 12 HOUR"),
        }
    )
    normal, anomalous = (
        np.array(
            collect_sorted_tuples(
                score_records(df, profile), "anomaly_score", "needs_review"
            )
        )
        for df in (reader.records(), takeover_df)
    )
    auc = np.searchsorted(normal[:, 0], anomalous[:, 0]).mean() / len(normal)
    assert auc > 0.9
    assert (
        normal[:, 1].mean() < 0.03 and anomalous[:, 1].mean() > 5 * normal[:, 1].mean()
    )
