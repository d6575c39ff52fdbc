"""Tests comparing co-occurring pairs and connected components with brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from tests.support import collect_sorted_tuples
from tillbook.operators import pairs
from tillbook.operators.components import connected_components
from tillbook.operators.pairs import find_cooccurring_pairs

ITEMS_SCHEMA = "owner string, basket int, item string"


def brute_force_pairs(items):
    baskets = defaultdict(set)
    owners_by_pair = defaultdict(set)
    for owner, basket, item in items:
        baskets[owner, basket].add(item)
    for (owner, _), basket in baskets.items():
        for pair in combinations(sorted(basket), 2):
            owners_by_pair[pair].add(owner)
    return sorted(
        (*pair, len(owners))
        for pair, owners in owners_by_pair.items()
        if len(owners) > 1
    )


@pytest.mark.parametrize("items_per_tile", [1, 4, 100])
def test_pairs_match_brute_force_with_multiple_bulk_owners(spark, items_per_tile):
    rng = random.Random(6)
    max_basket_sizes = {"bulk-1": 30, "bulk-2": 20, "bulk-3": 20} | {
        f"owner-{i}": 3 for i in range(40)
    }
    items = [
        (owner, basket, f"item-{item}")
        for owner, max_size in max_basket_sizes.items()
        for basket in range(3)
        for item in rng.sample(range(70), rng.randint(1, max_size))
    ]
    assert collect_sorted_tuples(
        find_cooccurring_pairs(
            spark.createDataFrame(items, ITEMS_SCHEMA), items_per_tile
        )
    ) == brute_force_pairs(items)


def test_large_basket_uses_lookup_instead_of_enumerating_pairs(spark, monkeypatch):
    large_df = spark.range(50_000).selectExpr(
        "'shared' AS owner, 1 AS basket, 'item-' || id AS item".split(", ")
    )
    small_df = spark.createDataFrame(
        [("ann", 7, "item-1"), ("ann", 7, "item-2"), ("ann", 7, "other")], ITEMS_SCHEMA
    )
    captured_dfs = []
    original_fn = pairs._listed_pairs
    monkeypatch.setattr(
        pairs,
        "_listed_pairs",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    assert collect_sorted_tuples(find_cooccurring_pairs(large_df.union(small_df))) == [
        ("item-1", "item-2", 2)
    ]
    assert captured_dfs[0].count() == 3


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(10_000), 1500)
    chain_nodes = nodes[:500]
    star_nodes = nodes[500:1000]
    sparse_nodes = nodes[1000:]
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], node) for node in star_nodes),
        *(rng.sample(sparse_nodes, 2) for _ in range(250)),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    result_df = connected_components(
        spark.createDataFrame(edges + edges[:9], "a int, b int"), "a", "b"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )
