"""Tests for the generic operators, run across many tasks and compared with plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_row_counts, create_df_from_tuples
from tillstar.functions.keys import fingerprint, surrogate_key
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_join
from tillstar.operators.ranking import (
    rank_within_groups,
    top_n_per_group,
    add_exclusive_running_totals,
)
from tillstar.operators.rows import first_per_key, repeat_rows
from tillstar.session import session_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def scores():
    """Return (team, player, points) rows skewed toward one team and one tied score."""
    rng = random.Random(1)
    teams = ["big"] * 4 + ["small", None]
    return [
        (rng.choice(teams), player, rng.choice([0, rng.randrange(-9, 99)]))
        for player in range(500)
    ]


@pytest.fixture
def score_table(spark, scores):
    return create_df_from_tuples(
        spark, scores, team="string", player="bigint", points="int"
    )


def test_skew_join_splits_hot_key_when_lookup_is_an_unmaterialized_aggregate(spark):
    range_df = spark.range(0, 90_000, numPartitions=8)
    skewed_df = range_df.selectExpr("IF(id % 3 = 0, 0, id % 999) AS key", "id")
    lookup_df = skewed_df.groupBy("key").agg(F.max("id").alias("last"))
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, small_partition_conf):
        result_df = (
            skew_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.expr("sum(last - id)"))
        )
        assert "skew=true" in get_executed_plan(result_df)


def test_exclusive_running_totals_accumulate_across_partitions(scores, score_table):
    order_by = [F.desc("points"), F.asc("player")]
    result_df = add_exclusive_running_totals(
        score_table, ["team"], order_by, {"before": F.col("points")}
    )
    expected, running_totals = Counter(), Counter()
    for team, player, points in sorted(scores, key=lambda row: (-row[2], row[1])):
        expected[team, player, points, running_totals[team]] += 1
        running_totals[team] += points
    assert collect_row_counts(result_df) == expected


def test_ties_share_a_rank_across_partitions(scores, score_table):
    assert collect_row_counts(
        rank_within_groups(score_table, ["team"], "points", "player", "rank")
    ) == Counter(
        (
            team,
            player,
            points,
            1 + sum(row[0] == team and row[2] > points for row in scores),
        )
        for team, player, points in scores
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(score_table):
    top_df = top_n_per_group(
        score_table, ["team"], [F.desc("points"), F.asc("player")], 2, "place"
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_first_per_key_sorts_nulls_last_and_keeps_rows_intact(spark):
    rows = [(1, None, 1), (1, "b", None), (1, "b", 9), (1, "c", 0), (2, None, None)]
    deduplicated_df = first_per_key(
        create_df_from_tuples(spark, rows, key="int", name="string", age="int"), ["key"]
    )
    assert collect_row_counts(deduplicated_df) == Counter(
        [(1, "b", 9), (2, None, None)]
    )


def test_repeat_rows_numbers_every_copy(spark):
    counts = [1, 10_000, 10_001, 25_000]
    repeated_df = repeat_rows(
        create_df_from_tuples(spark, zip(counts), times="int"), F.col("times"), "copy"
    )
    assert collect_row_counts(repeated_df) == Counter(
        (n, copy) for n in counts for copy in range(1, n + 1)
    )


@pytest.mark.parametrize("digest", [fingerprint, surrogate_key])
def test_digests_avoid_concatenation_collisions(spark, digest):
    values = [None, "", "a", "aa", "-", "\x00", "\xff", "\xfe", "�"]
    pairs = [(first, second) for first in values for second in values]
    digests_df = create_df_from_tuples(spark, pairs * 2, a="string", b="string").select(
        digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(pairs)


def test_connected_components_handles_long_chains_and_high_degree_links(spark):
    rng = random.Random(2)
    chain_edges = [
        (node + step, f"chain {node}") for node in range(300) for step in (0, 1)
    ]
    hub_edges = [(node, "crowd") for node in range(1_000, 2_000)]
    random_edges = [
        (rng.randrange(3_000, 3_300), f"tangle {rng.randrange(300)}")
        for _ in range(350)
    ]
    memberships = chain_edges + hub_edges + random_edges + random_edges[:50]

    nodes_by_link, expected = defaultdict(set), set()
    for node, link in memberships:
        nodes_by_link[link].add(node)
    for nodes in nodes_by_link.values():
        overlapping = {group for group in expected if group & nodes}
        expected = expected - overlapping | {frozenset(nodes.union(*overlapping))}

    actual = defaultdict(list)
    memberships_df = create_df_from_tuples(
        spark, memberships, node="bigint", link="string"
    )
    for node, component in connected_components(memberships_df).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(g) for g in expected if len(g) > 1
    )
