"""Exact support counts for item pairs when some baskets are too large to enumerate their pairs.

A shared account's daily basket can contain most of the catalogue. However, a pair supported by two owners can be
found through either one. Candidate generation therefore skips each item's *bulk owner*: the owner whose large
baskets containing that item have the greatest total size. Candidates from the other owners are then looked up in the
bulk owner's baskets. Any other large basket is split into hash buckets (tiles), so no row or task holds all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import LookupTable, SaltPlan
from tillbook.operators.ranking import latest_per_key
from tillbook.storage import materialize

ITEMS_PER_TILE = 32
_BASKET_KEYS = ["owner", "basket"]


def find_cooccurring_pairs(
    items: DataFrame, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in a basket for at least two owners, with ``owner_count``.

    ``items`` must have distinct rows of ``owner``, ``basket`` and ``item``, and is scanned several times. Each
    owner must have few baskets, such as one per calendar day.
    """
    large_baskets = (
        items.groupBy(*_BASKET_KEYS)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > items_per_tile)
    )
    sized = LookupTable(large_baskets).join(items, _BASKET_KEYS, "left", salt="item")
    basket_size_totals = (
        sized.where("size IS NOT NULL")
        .groupBy("item", "owner")
        .agg(F.sum("size").alias("company"))
    )
    bulk_owners = materialize(
        latest_per_key(basket_size_totals, ["item"], ["company", "owner"]).drop(
            "company"
        )
    )

    candidate_pairs = _listed_pairs(sized, bulk_owners, items_per_tile)
    return _with_bulk_support(candidate_pairs, items, bulk_owners).where(
        F.col("owner_count") >= 2
    )


def _listed_pairs(
    sized: DataFrame, bulk_owners: DataFrame, items_per_tile: int
) -> DataFrame:
    """Generate candidate pairs and count their distinct owners, excluding the bulk owner of ``item_a``."""
    tile_count = F.coalesce(F.ceil(F.col("size") / items_per_tile), F.lit(1))
    tiles = sized.groupBy(
        *_BASKET_KEYS, F.pmod(F.xxhash64("item"), tile_count).alias("tile")
    ).agg(F.collect_list("item").alias("partners"))
    left_items = sized.join(bulk_owners, ["item", "owner"], "left_anti").select(
        *_BASKET_KEYS,
        F.col("item").alias("item_a"),
        F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("tile"),
    )
    return (
        left_items.join(tiles, [*_BASKET_KEYS, "tile"])
        .select("owner", "item_a", F.explode("partners").alias("item_b"))
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count_distinct("owner").alias("owner_count"))
    )


def _with_bulk_support(
    pairs: DataFrame, items: DataFrame, bulk_owners: DataFrame
) -> DataFrame:
    bulk_items = LookupTable(bulk_owners.select("owner").distinct()).join(
        items, ["owner"], "left_semi", salt="item"
    )
    baskets = materialize(
        bulk_items.groupBy("owner", "item").agg(
            F.collect_list("basket").alias("baskets")
        )
    )
    baskets_a = baskets.join(bulk_owners, ["owner", "item"], "left_semi").toDF(
        "owner", "item_a", "baskets_a"
    )
    baskets_b = baskets.toDF("owner", "item_b", "baskets_b")
    bulk_support = F.when(F.arrays_overlap("baskets_a", "baskets_b"), 1).otherwise(0)
    # Salt both joins: a popular item appears in many pairs and can skew either side.
    salt_plan_a, salt_plan_b = (
        SaltPlan.of(items.select(F.col("item").alias(join_key)))
        for join_key in ("item_a", "item_b")
    )
    pairs_with_baskets_a = salt_plan_a.join(pairs, baskets_a, "left", salt="item_b")
    joined_df = salt_plan_b.join(
        pairs_with_baskets_a, baskets_b, "left", salt="item_a", also_on=["owner"]
    )
    return joined_df.select(
        "item_a", "item_b", (F.col("owner_count") + bulk_support).alias("owner_count")
    )
