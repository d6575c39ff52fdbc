"""Top-N product recommendations for each customer.

The model is a set of *candidate lists* that rank products by customer count: one global list, one per
category, and one per product containing the products bought immediately before or after it. A customer's
affinity for a list is derived from their purchases. A product's score is the maximum, over all lists, of the
customer's affinity times the product's share of the list.

Each list is in score order for every customer, so a customer's top ``n`` unpurchased products are within the
first ``n + owned`` entries of their lists, and score at least as high as the entry at that depth in any one
list. Only these candidates are shuffled, and the result is identical to scoring every customer-product pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.affinity import (
    count_consecutive_purchase_pairs,
    filter_purchases,
)
from tillbook.operators.lookups import LookupTable
from tillbook.operators.ordered import GroupSum, RowNumber, over_groups
from tillbook.operators.ranking import top_n_per_group
from tillbook.storage import materialize

BEST_SELLER = "best_seller"
SAME_CATEGORY = "same_category"
BOUGHT_WITH = "bought_with"
_CANDIDATE_LIST_KEYS = ["reason", "because_of"]
# Pseudo-count added to each candidate list's total to down-weight lists with few purchases.
_SMOOTHING_COUNT = 50
_PRODUCTS_PER_PAGE = 8


def recommend_products(transactions: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products, with a ``score`` and its ``reason``.

    ``because_of`` identifies the purchased product or the category behind the recommendation.
    """
    purchase_groups = filter_purchases(transactions).groupBy(
        "customer_id", "product_id"
    )
    purchased = materialize(
        purchase_groups.agg(F.min("product_category").alias("product_category"))
    )
    candidate_lists = _build_candidate_lists(
        purchased, count_consecutive_purchase_pairs(transactions)
    )
    offers = _reachable_offers(
        materialize(_compute_affinities(purchased)), candidate_lists, count
    )

    # Exclude purchased products within the aggregation to avoid the shuffle of an anti join.
    exclusions = purchased.select("customer_id", "product_id")
    best_offer = F.max(F.struct("score", *_CANDIDATE_LIST_KEYS)).alias("offer")
    unpurchased = (
        offers.unionByName(exclusions, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(best_offer, F.every(F.isnotnull("score")).alias("is_unowned"))
        .where("is_unowned")
    )
    top_offers = top_n_per_group(
        unpurchased,
        ["customer_id"],
        [F.desc("offer.score"), "product_id"],
        count,
        "offer_rank",
    )
    return top_offers.select("customer_id", "offer_rank", "product_id", "offer.*")


def _candidate_list_key(reason: str, because_of: Column) -> Column:
    return F.struct(F.lit(reason).alias("reason"), because_of.alias("because_of"))


def _popularity_list_keys() -> list[Column]:
    return [
        _candidate_list_key(BEST_SELLER, F.lit("")),
        _candidate_list_key(SAME_CATEGORY, F.col("product_category")),
    ]


def _build_candidate_lists(purchased: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Return each list's products with their 1-based rank (``place``) and smoothed ``share`` of its total count."""
    popular = (
        purchased.select(F.inline(F.array(*_popularity_list_keys())), "product_id")
        .dropna()
        .groupBy(*_CANDIDATE_LIST_KEYS, "product_id")
        .agg(F.count("*").alias("customer_count"))
    )
    symmetric_pairs = F.stack(
        F.lit(2), "product_a", "product_b", "product_b", "product_a"
    )
    co_purchased = pair_counts.where("customer_count > 1").select(
        F.lit(BOUGHT_WITH).alias("reason"),
        symmetric_pairs.alias("because_of", "product_id"),
        "customer_count",
    )
    candidates = materialize(popular.unionByName(co_purchased)).withColumn(
        "rarity", -F.col("customer_count")
    )
    ranked = over_groups(
        candidates,
        _CANDIDATE_LIST_KEYS,
        ["rarity", "product_id"],
        place=RowNumber(),
        choices=GroupSum("customer_count"),
    )
    share = F.col("customer_count") / (F.col("choices") + _SMOOTHING_COUNT)
    return ranked.select(
        *_CANDIDATE_LIST_KEYS, "product_id", "place", share.alias("share")
    )


def _compute_affinities(purchased: DataFrame) -> DataFrame:
    """Compute the fraction of each customer's products linked to each list; the global list counts as one extra product."""
    list_keys = F.array(
        *_popularity_list_keys(), _candidate_list_key(BOUGHT_WITH, F.col("product_id"))
    )
    list_counts = (
        purchased.select("customer_id", F.inline(list_keys))
        .dropna()
        .groupBy("customer_id", *_CANDIDATE_LIST_KEYS)
        .count()
    )
    customer_totals = LookupTable(
        purchased.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )
    weight = F.when(F.col("reason") == BEST_SELLER, 1).otherwise(F.col("count"))
    with_totals = customer_totals.join(
        list_counts, ["customer_id"], salt="because_of", like=purchased
    )
    return with_totals.withColumn("interest", weight / (F.col("owned") + 1))


def _reachable_offers(
    affinities: DataFrame, candidate_lists: DataFrame, count: int
) -> DataFrame:
    """Score candidates that could reach the top ``count``, joining by page to avoid scanning whole lists per customer."""

    def to_page(rank: Column) -> Column:
        return F.ceil(rank / _PRODUCTS_PER_PAGE)

    score = F.col("interest") * F.col("share")
    depth = F.col("owned") + count
    paged_lists = LookupTable(
        candidate_lists.withColumn("page", to_page(F.col("place")))
    )
    cutoff_entries = paged_lists.join(
        affinities.withColumn("place", depth),
        [*_CANDIDATE_LIST_KEYS, "place"],
        salt="customer_id",
    )
    score_thresholds = LookupTable(
        cutoff_entries.groupBy("customer_id").agg(F.max(score).alias("floor"))
    )
    list_lengths = LookupTable(
        paged_lists.rows.groupBy(*_CANDIDATE_LIST_KEYS).agg(
            F.max("place").alias("length")
        )
    )
    with_thresholds = score_thresholds.join(
        affinities, ["customer_id"], "left", salt="because_of"
    )
    customer_pages = (
        list_lengths.join(
            with_thresholds, _CANDIDATE_LIST_KEYS, salt="customer_id", like=affinities
        )
        .withColumn("depth", F.least("length", depth))
        .withColumn("page", F.explode(F.sequence(F.lit(1), to_page(F.col("depth")))))
    )
    return (
        paged_lists.join(
            customer_pages, [*_CANDIDATE_LIST_KEYS, "page"], salt="customer_id"
        )
        .where("place <= depth")
        .where(score >= F.coalesce("floor", F.lit(0.0)))
        .select(
            "customer_id", "product_id", score.alias("score"), *_CANDIDATE_LIST_KEYS
        )
    )
