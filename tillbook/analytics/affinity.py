"""Product affinity (market basket) analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.wallclock import (
    MICROS_PER_MINUTE,
    truncate_to_day,
    to_epoch_micros,
)
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import LookupTable, SaltPlan
from tillbook.operators.ordered import with_previous
from tillbook.operators.pairs import find_cooccurring_pairs
from tillbook.storage import materialize


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Return purchases with non-null customer and product ids, excluding refunds."""
    return transactions.dropna(subset=["customer_id", "product_id"]).where(
        "product_quantity > 0"
    )


def find_co_purchased_products(transactions: DataFrame) -> DataFrame:
    """Return product pairs that appear in the same-day baskets of at least two customers.

    Each share is the pair's customer count divided by that product's total number of buyers.
    """
    items = filter_purchases(transactions).select(
        "customer_id", truncate_to_day(), "product_id"
    )
    items = materialize(items.toDF("owner", "basket", "item").distinct())
    buyer_counts = materialize(
        items.groupBy("item").agg(F.count_distinct("owner").alias("buyers"))
    )
    pairs = find_cooccurring_pairs(items).toDF(
        "product_a", "product_b", "customer_count"
    )
    for side, other in (("a", "b"), ("b", "a")):
        salt_plan = SaltPlan.of(items.select(F.col("item").alias(f"product_{side}")))
        pairs = salt_plan.join(
            pairs,
            buyer_counts.toDF(f"product_{side}", f"buyers_{side}"),
            salt=f"product_{other}",
        )
    return pairs.select(
        "product_a",
        "product_b",
        "customer_count",
        (F.col("customer_count") / F.col("buyers_a")).alias("share_of_a"),
        (F.col("customer_count") / F.col("buyers_b")).alias("share_of_b"),
    )


def count_consecutive_purchase_pairs(
    transactions: DataFrame, within_minutes: int = 30
) -> DataFrame:
    """Count the distinct customers who bought each product pair consecutively, with ``product_a < product_b``."""
    events = filter_purchases(transactions).select(
        "customer_id", to_epoch_micros().alias("time"), "transaction_id", "product_id"
    )
    lagged = with_previous(
        events, ["customer_id"], ["time", "transaction_id"], "time", "product_id"
    )
    pair_cols = ("product_id", "before.product_id")
    return (
        lagged.where(
            F.col("time") - F.col("before.time") <= within_minutes * MICROS_PER_MINUTE
        )
        .where("product_id != before.product_id")
        .groupBy(
            F.least(*pair_cols).alias("product_a"),
            F.greatest(*pair_cols).alias("product_b"),
        )
        .agg(F.count_distinct("customer_id").alias("customer_count"))
    )


def find_product_components(
    transactions: DataFrame, min_customers: int = 3
) -> DataFrame:
    """Group products into connected components, linking pairs bought consecutively by at least ``min_customers``.

    The group id is the component's smallest product id. A product without edges forms a singleton group.
    """
    edges = count_consecutive_purchase_pairs(transactions).where(
        F.col("customer_count") >= min_customers
    )
    components = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    group_sizes = LookupTable(
        components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    products = filter_purchases(transactions).select("product_id").distinct()
    return products.join(
        group_sizes.join(components, ["group_id"], salt="product_id"),
        "product_id",
        "left",
    ).select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
