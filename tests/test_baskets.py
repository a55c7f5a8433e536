"""Tests for basket operators against brute-force results at several large-basket thresholds."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import create_df_from_tuples
from tillstar.operators.baskets import Baskets
from tillstar.operators.centrality import basket_page_rank
from tillstar.operators.itemsets import find_frequent_pairs, find_frequent_itemsets

_RNG = random.Random(3)
_BASKET_SIZES = [1, 2, 2, 3, 4, 8]
BASKET_ITEMS = [
    sorted(_RNG.sample(range(-5, 25), _RNG.choice(_BASKET_SIZES))) for _ in range(70)
]
# Add an itemset found only in large baskets, pairs just below min support, and an isolated item.
BASKET_ITEMS += [[30, 31, 32, 33, extra] for extra in (40, 40, 41)] + [[99]]


@pytest.fixture(scope="module", params=[100, 4, 1])
def baskets(request, spark):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(BASKET_ITEMS)
        for item in items
    ]
    return Baskets(
        create_df_from_tuples(spark, rows * 2, basket="string", item="bigint"),
        request.param,
    )


def brute_force_frequent_itemsets(sizes, min_baskets):
    counts = Counter(
        s for items in BASKET_ITEMS for size in sizes for s in combinations(items, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs(baskets, min_baskets):
    actual = {
        (a, b): count
        for a, b, count in find_frequent_pairs(baskets, min_baskets).collect()
    }
    assert actual == brute_force_frequent_itemsets([2], min_baskets)


def test_frequent_itemsets(baskets):
    actual = sorted(
        (tuple(items), count)
        for items, count in find_frequent_itemsets(baskets, 3, 3).collect()
    )
    assert actual == sorted(brute_force_frequent_itemsets(range(3, 9), 3).items())


def assert_ranks_match_brute_force(baskets, basket_items):
    weights = Counter(pair for items in basket_items for pair in permutations(items, 2))
    degrees = Counter(a for a, _ in weights)
    weighted_degrees = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(6):
        previous_scores = scores
        scores = dict.fromkeys(degrees, 0.15 / len(degrees))
        for (a, b), weight in weights.items():
            scores[b] += 0.85 * previous_scores[a] * weight / weighted_degrees[a]

    ranks = basket_page_rank(baskets, iterations=6, damping=0.85).collect()
    assert sorted(row[:2] for row in ranks) == sorted(degrees.items())
    assert {row.item: row.score for row in ranks} == pytest.approx(scores, rel=1e-12)


def test_page_rank(baskets):
    assert_ranks_match_brute_force(baskets, BASKET_ITEMS)


def test_many_overlapping_large_baskets(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr("tillstar.operators.centrality._LIST_LENGTH", 8)
    monkeypatch.setattr("tillstar.operators.centrality._MEMBERS_PER_PART", 100)
    basket_items = [
        [0, *sorted(_RNG.sample(range(1, 200), _RNG.randint(2, 30)))] for _ in range(60)
    ]
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    baskets = Baskets(
        create_df_from_tuples(spark, rows, basket="string", item="bigint"),
        small_basket=4,
    )
    assert_ranks_match_brute_force(baskets, basket_items)

    intersections = {
        frozenset(a).intersection(b, c) for a, b, c in combinations(basket_items, 3)
    }
    itemsets = {
        s
        for items in intersections
        for n in range(2, 9)
        for s in combinations(sorted(items), n)
    }
    actual = sorted(
        (tuple(items), count)
        for items, count in find_frequent_itemsets(baskets, 3).collect()
    )
    assert actual == sorted(
        (s, sum(set(s) <= set(items) for items in basket_items)) for s in itemsets
    )


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    baskets = Baskets(spark.range(1000).selectExpr("'only' AS basket", "id AS item"))
    partition_counts_df = (
        baskets.pairs(baskets.large, ["basket"]).groupBy(F.spark_partition_id()).count()
    )
    pair_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(pair_counts) == 1000**2 and max(pair_counts) < sum(pair_counts) / 3


def test_very_large_baskets_are_not_expanded_into_pairs(spark):
    """Materializing all item pairs for these baskets would produce five billion rows."""
    num_items = 50_000
    large_df = spark.range(2 * num_items).selectExpr(
        "string(id % 2) AS basket", "id DIV 2 AS item"
    )
    small_df = create_df_from_tuples(
        spark, [("small", 1), ("small", 2)], basket="string", item="bigint"
    )
    baskets = Baskets(large_df.unionByName(small_df))

    assert find_frequent_pairs(baskets, 3).collect() == [(1, 2, 3)]
    ranks_df = basket_page_rank(baskets, iterations=1, damping=0.85)
    assert ranks_df.groupBy("neighbours").sum("score").collect() == [
        (num_items - 1, pytest.approx(1))
    ]
