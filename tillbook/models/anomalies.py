"""Anomaly scoring of incoming transactions against the history in the serving table.

The score is the sum of four components, each a surprisal in nats:

* amount: a heavy-tailed distribution of the log amount, centred on the customer's mean,
* hour: the shop-wide frequency of the hour of day,
* payment: how often the customer uses the payment method,
* currency: how often the customer uses the currency.

Per-customer estimates are smoothed towards a shop-wide prior whose influence shrinks as the customer's
history grows, so new or unknown customers are scored against the shop-wide baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import LookupTable

# Number of transactions at which a customer's history has the same weight as the shop-wide prior.
_PRIOR_WEIGHT = 3.0
_DEGREES_OF_FREEDOM = 8.0
_MIN_VARIANCE = 0.01
_CATEGORICAL_FEATURES = {"payment": "payment_method", "currency": "currency"}
_SCORE_COMPONENTS = ("amount", "hour", *_CATEGORICAL_FEATURES)


@dataclass(frozen=True)
class BuyingProfile:
    """Baseline purchasing behaviour: shop-wide statistics and per-customer lookup tables."""

    transaction_count: int
    mean: float
    variance: float
    per_hour: list[int]
    customers: LookupTable
    # Shop-wide and per-customer value counts for each categorical feature.
    shop_choices: dict[str, LookupTable]
    customer_choices: dict[str, LookupTable]


def fit_profile(transactions: DataFrame) -> BuyingProfile:
    """Fit a baseline profile to ``transactions`` from the serving table."""
    log_amount = _log_amount()
    hourly_stats = transactions.groupBy(F.hour("transaction_date").alias("hour"))
    hourly_stats = hourly_stats.agg(
        F.count("*").alias("n"),
        F.sum(log_amount).alias("sum"),
        F.sum(log_amount**2).alias("squares"),
    )
    by_hour = {row["hour"]: row for row in hourly_stats.collect()}
    count = sum(row["n"] for row in by_hour.values())
    mean = sum(row["sum"] for row in by_hour.values()) / max(count, 1)
    variance = sum(row["squares"] for row in by_hour.values()) / max(count, 1) - mean**2

    customer_stats = transactions.where("customer_id IS NOT NULL").groupBy(
        "customer_id"
    )
    customer_stats = customer_stats.agg(
        F.count("*").alias("history_count"),
        F.sum(log_amount - mean).alias("offsets"),
        F.sum((log_amount - mean) ** 2).alias("squared_offsets"),
    )
    customer_counts, shop_counts = {}, {}
    for feature in _CATEGORICAL_FEATURES.values():
        value_counts = LookupTable(
            transactions.groupBy("customer_id", feature).agg(
                F.count("*").alias("own_count")
            )
        )
        customer_counts[feature] = value_counts
        shop_counts[feature] = LookupTable(
            value_counts.rows.groupBy(feature).agg(
                F.sum("own_count").alias("shop_count")
            )
        )
    return BuyingProfile(
        transaction_count=count,
        mean=mean,
        variance=max(variance, _MIN_VARIANCE),
        per_hour=[by_hour[hour]["n"] if hour in by_hour else 0 for hour in range(24)],
        customers=LookupTable(customer_stats),
        shop_choices=shop_counts,
        customer_choices=customer_counts,
    )


def score_records(
    records: DataFrame, profile: BuyingProfile, review_threshold: float = 9.0
) -> DataFrame:
    """Return each record's four surprisals, their sum ``anomaly_score`` and the top component ``main_reason``.

    Null values contribute zero. ``needs_review`` flags scores of at least ``review_threshold``.
    """
    enriched = profile.customers.join(
        records, ["customer_id"], "left", salt="arrival_seq"
    ).fillna(0, ["history_count", "offsets", "squared_offsets"])
    for component, feature in _CATEGORICAL_FEATURES.items():
        for counts, join_keys in (
            (profile.customer_choices, ["customer_id", feature]),
            (profile.shop_choices, [feature]),
        ):
            enriched = counts[feature].join(
                enriched, join_keys, "left", salt="arrival_seq", like=records
            )
        enriched = enriched.withColumn(
            f"{component}_surprise", _categorical_surprisal(profile, feature)
        ).drop("own_count", "shop_count")
    enriched = enriched.withColumns(
        {
            "amount_surprise": _amount_surprisal(profile),
            "hour_surprise": _hour_surprisal(profile),
        }
    )
    surprisals = {
        component: F.coalesce(f"{component}_surprise", F.lit(0.0))
        for component in _SCORE_COMPONENTS
    }
    component_scores = [
        F.struct(value.alias("surprise"), F.lit(component).alias("part"))
        for component, value in surprisals.items()
    ]
    score = sum(surprisals.values())
    return enriched.select(
        "arrival_seq",
        "transaction_id",
        "customer_id",
        "total_sales",
        "history_count",
        *[
            value.alias(f"{component}_surprise")
            for component, value in surprisals.items()
        ],
        score.alias("anomaly_score"),
        F.greatest(*component_scores)["part"].alias("main_reason"),
        (score >= review_threshold).alias("needs_review"),
    )


def _log_amount() -> Column:
    """Return log1p of the absolute amount, so refunds score the same as purchases of equal size."""
    return F.log1p(F.abs("total_sales"))


def _amount_surprisal(profile: BuyingProfile) -> Column:
    """Return the surprisal under a Student's t centred on the customer's mean, relative to its mode."""
    if profile.transaction_count == 0:
        return F.lit(0.0)
    weight = F.col("history_count") + _PRIOR_WEIGHT
    customer_offset = F.col("offsets") / weight
    variance = (
        F.col("squared_offsets") + _PRIOR_WEIGHT * profile.variance
    ) / weight - customer_offset**2
    squared_distance = (_log_amount() - profile.mean - customer_offset) ** 2 / (
        variance + _MIN_VARIANCE
    )
    return (
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(squared_distance / _DEGREES_OF_FREEDOM)
    )


def _hour_surprisal(profile: BuyingProfile) -> Column:
    """Return the surprisal of the transaction hour, relative to the shop's busiest hour."""
    count = F.get(F.lit(profile.per_hour), F.hour("transaction_date"))
    return F.log((max(profile.per_hour) + 1.0) / (count + 1.0))


def _categorical_surprisal(profile: BuyingProfile, feature: str) -> Column:
    """Return the surprisal of the feature value, relative to a value the customer always uses."""
    prior = (F.zeroifnull("shop_count") + 1) / (profile.transaction_count + 1)
    probability = (F.zeroifnull("own_count") + _PRIOR_WEIGHT * prior) / (
        F.col("history_count") + _PRIOR_WEIGHT
    )
    return F.when(F.isnotnull(feature), F.log(1 / probability))
