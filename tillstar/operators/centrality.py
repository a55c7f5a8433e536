"""Weighted PageRank over items, where an edge's weight is the number of baskets its items share.

Small baskets become ordinary edges. A large basket is never expanded into pairs: it acts as a hub
node that sums its members' contributions and sends each member the total minus its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import skew_join
from tillstar.operators.rows import union_all
from tillstar.sources.scratch import ScratchDir

# Checkpoint the scores after this many joins to limit recomputation if an executor is lost.
_JOINS_PER_CHECKPOINT = 10
_LIST_LENGTH = 1_000
_MEMBERS_PER_PART = 1_000_000


def basket_page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Score each item that shares a basket with another: ``item``, ``neighbours``, ``score``."""
    materialize = baskets.scratch.keep
    edges = materialize(
        baskets.pairs(baskets.small, ["basket"])
        .where("item <> partner")
        .groupBy("item", "partner")
        .agg(F.count("*").alias("weight"))
    )
    nodes = materialize(_build_nodes(baskets, edges))
    hops = [
        _PartitionedHop(hop, baskets.scratch)
        for hop in _build_hops(baskets, edges, nodes)
    ]
    uniform_score = 1 / max(nodes.count(), 1)

    scores = nodes.select(
        F.col("item").alias("source"), F.lit(uniform_score).alias("score")
    )
    damped_score = (1 - damping) * uniform_score + damping * F.col("score")
    try:
        for iteration in range(1, iterations + 1):
            for hop in hops:
                scores = hop.pass_on(scores)
            scores = scores.withColumn("score", damped_score)
            if (
                iteration * len(hops) % _JOINS_PER_CHECKPOINT == 0
                or iteration == iterations
            ):
                scores = materialize(scores)
    finally:
        for hop in hops:
            hop.lists.unpersist()
    return nodes.join(scores.withColumnRenamed("source", "item"), "item").drop(
        "strength"
    )


class _PartitionedHop:
    """A hop stored as pre-partitioned adjacency lists, so that iterations shuffle only scores.

    A high-degree source is split into several bounded lists, each partitioned independently.
    The lists are cached from a materialized table, from which they are rebuilt on executor loss.
    """

    def __init__(self, hop: DataFrame, scratch: ScratchDir):
        counts = hop.groupBy("source").agg(
            F.expr(f"ceil(count(*) / {_LIST_LENGTH}) AS lists")
        )
        self.wide = scratch.keep(counts.where("lists > 1"))
        adjacency_lists = (
            skew_join(hop, self.wide, ["source"], "left")
            .groupBy(
                "source", F.expr("ifnull(pmod(xxhash64(target), lists), 0) AS list")
            )
            .agg(F.expr("collect_list(struct(target, share)) AS targets"))
        )
        self.lists = (
            scratch.keep(adjacency_lists).repartition("source", "list").persist()
        )

    def pass_on(self, scores: DataFrame) -> DataFrame:
        """Propagate scores one hop: sum ``share * score`` per target, returned as ``source``."""
        replicated_scores = scores.join(self.wide, "source", "left").selectExpr(
            "source", "score", "explode(sequence(0L, ifnull(lists, 1) - 1)) AS list"
        )
        return (
            self.lists.join(replicated_scores.hint("shuffle_hash"), ["source", "list"])
            .selectExpr("inline(targets) AS (source, share)", "score")
            .groupBy("source")
            .agg(F.expr("sum(share * score) AS score"))
        )


def _build_nodes(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Compute each item's degree (``neighbours``) and total edge weight (``strength``)."""
    if baskets.large is None:
        parts = [edges.selectExpr("item", "1 AS neighbours", "weight")]
    else:
        parts = [
            edges.select("item", "weight"),
            baskets.large.selectExpr("item", "size - 1 AS weight"),
            _count_neighbours(baskets, edges),
        ]
    by_item = union_all(parts, fill_missing=True).groupBy("item")
    return by_item.agg(
        F.sum("neighbours").alias("neighbours"), F.sum("weight").alias("strength")
    )


def _count_neighbours(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Return partial ``neighbours`` counts that sum to each ``item``'s exact degree.

    Large-basket neighbours are counted once per representative (``delegate``), as a union of member
    lists. An edge counts only if its partner is not in that union. Very large unions are
    hash-partitioned by partner to bound the size of each part.
    """
    representatives = baskets.scratch.keep(_assign_representatives(baskets.large))
    list_id = F.expr(f"pmod(xxhash64(item), ceil(size / {_LIST_LENGTH})) AS list")
    members = F.collect_list("item").alias("members")
    member_lists = baskets.large.groupBy("basket", list_id).agg(members)
    memberships = skew_join(
        baskets.large, representatives.where("item = delegate"), ["item"]
    )
    large_neighbours = baskets.join_in_blocks(
        memberships, "delegate", member_lists, ["basket"]
    ).selectExpr(
        "delegate",
        """inline(IF(parts = 1, array(struct(0L AS part, members)), transform(members, partner ->
            struct(pmod(xxhash64(partner), parts) AS part, array(partner) AS members))))""",
    )
    edges = skew_join(edges, representatives, ["item"], "left")
    small_neighbours = edges.where("delegate IS NOT NULL").selectExpr(
        "delegate", "pmod(xxhash64(partner), parts) AS part", "partner"
    )

    distinct_members = F.array_distinct(F.flatten(F.collect_list("members")))
    part_stats = baskets.scratch.keep(
        union_all([large_neighbours, small_neighbours], fill_missing=True)
        .groupBy("delegate", "part")
        .agg(
            F.size(distinct_members).alias("reached"),
            F.array_intersect(distinct_members, F.collect_set("partner")).alias(
                "met_twice"
            ),
        )
    )
    # Subtract one because an item is a member of its own baskets.
    large_counts = part_stats.groupBy("delegate").agg(
        (F.sum("reached") - 1).alias("neighbours")
    )
    overlap = part_stats.select("delegate", F.explode("met_twice").alias("partner"))
    small_only_edges = skew_join(edges, overlap, overlap.columns, "left_anti")
    return union_all(
        [
            skew_join(representatives, large_counts, ["delegate"]).select(
                "item", "neighbours"
            ),
            small_only_edges.selectExpr("item", "1 AS neighbours"),
        ]
    )


def _assign_representatives(members: DataFrame) -> DataFrame:
    """Map each ``item`` to a ``delegate``: the smallest item with exactly the same baskets.

    A set of baskets is fingerprinted by two sums of 64-bit hashes. The number of ``parts`` is
    derived from the total size of those baskets.
    """
    signature = {
        f"sum_{seed}": F.sum(F.xxhash64(F.lit(seed), "basket").cast("decimal(20)"))
        for seed in (1, 2)
    }
    num_parts = F.ceil(F.sum("size") / _MEMBERS_PER_PART).alias("parts")
    hash_sums = (value.alias(name) for name, value in signature.items())
    item_signatures = members.groupBy("item").agg(num_parts, *hash_sums)
    representatives = item_signatures.groupBy(*signature).agg(
        F.min("item").alias("delegate")
    )
    return skew_join(item_signatures, representatives, list(signature)).select(
        "item", "delegate", "parts"
    )


def _build_hops(
    baskets: Baskets, edges: DataFrame, nodes: DataFrame
) -> list[DataFrame]:
    """Build the transition tables (``source``, ``target``, ``share``) for one iteration."""
    if baskets.large is None:
        direct_edges = skew_join(edges, nodes, ["item"])
        return [_build_hop(direct_edges, "item", "partner", "weight / strength")]

    item_node = "struct(item AS item, NULL AS basket)"
    hub_node = "struct(NULL AS item, basket AS basket)"
    outgoing = [
        _build_hop(nodes, "item", item_node, "1 / strength"),
        _build_hop(
            skew_join(baskets.large, nodes, ["item"]), "item", hub_node, "1 / strength"
        ),
    ]
    incoming = [
        _build_hop(edges, item_node, "partner", "weight"),
        _build_hop(baskets.large, hub_node, "item", "1"),
        _build_hop(baskets.large.groupBy("item").count(), item_node, "item", "-count"),
    ]
    return [union_all(outgoing), union_all(incoming)]


def _build_hop(df: DataFrame, source: str, target: str, share: str) -> DataFrame:
    return df.selectExpr(source, target, f"double({share})").toDF(
        "source", "target", "share"
    )
