"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.customers import compute_customer_totals
from tillbook.functions.money import from_cents
from tillbook.functions.wallclock import truncate_to_day
from tillbook.storage import cached, materialize

_RFM_FEATURES = ("recency_days", "transaction_count", "revenue")
_MAX_FIT_ATTEMPTS = 8


def segment_customers(transactions: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each customer's recency, transaction count, revenue and assigned ``segment``.

    Recency is measured in days before the table's latest transaction. The three features are log-transformed
    and standardised so that neither high spenders nor feature scales dominate the distance.
    """
    totals = materialize(compute_customer_totals(transactions))
    last_day = transactions.agg(F.max(truncate_to_day()).cast("string")).first()[0]
    customers = totals.select(
        "customer_id",
        F.datediff(
            F.lit(last_day).cast("date"), truncate_to_day("last_purchase")
        ).alias("recency_days"),
        "transaction_count",
        from_cents("cents").alias("revenue"),
    )
    features, total_sum_squares = _standardise_features(customers)
    if total_sum_squares == 0:
        return customers.withColumn("segment", F.lit(0))
    with cached(features.select("point")) as training:
        model = _fit_kmeans(training, n_segments, total_sum_squares)
    return model.transform(features).drop("point")


def _standardise_features(customers: DataFrame) -> tuple[DataFrame, float]:
    """Return the customers with a standardised feature vector (``point``), and the total sum of squares."""
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0))) for name in _RFM_FEATURES
    ]
    count, *stats = customers.agg(
        F.count("*"),
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ],
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_features, stats)
        if varies
    ]
    if not scaled_features:
        return customers, 0.0
    return customers.withColumn(
        "point", array_to_vector(F.array(*scaled_features))
    ), float(count * len(scaled_features))


def _fit_kmeans(
    features: DataFrame, n_segments: int, total_sum_squares: float
) -> KMeansModel:
    """Return the first model with no empty clusters and a cost of at most half the total sum of squares.

    If no seed qualifies, log a warning and return the best model.
    """

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=n_segments,
        initSteps=4,
        maxIter=100,
        tol=5e-3,
    )
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        models.append(kmeans.setSeed(seed).fit(features))
        if score_model(models[-1]) >= (n_segments, -total_sum_squares / 2):
            return models[-1]
    best_model = max(models, key=score_model)
    n_nonempty = score_model(best_model)[0]
    unexplained_ratio = best_model.summary.trainingCost / total_sum_squares
    logging.getLogger("tillbook").warning(
        "the best of %d starts fills %d of %d segments and leaves %.0f%% of the scatter",
        *(_MAX_FIT_ATTEMPTS, n_nonempty, n_segments, 100 * unexplained_ratio),
    )
    return best_model
