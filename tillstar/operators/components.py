"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import ScratchDir


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected through shared links.

    ``memberships`` holds (``node``, ``link``) pairs. Every node that shares a link is assigned a
    ``component``, which is the id of an arbitrary node in that component.

    Each link connects its nodes to its smallest node rather than pairwise, so the cost stays linear
    even when millions of nodes share a link.
    """
    scratch = ScratchDir(memberships.sparkSession, "components")
    merges, empty_edges = contract_graph(
        scratch.keep(_build_edges_to_min_node(memberships)), scratch
    )
    return (
        resolve_components(merges) if merges else empty_edges.toDF("node", "component")
    )


def contract_graph(
    edges: DataFrame, scratch: ScratchDir, leaving: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Contract materialized ``edges`` (``low``, ``high``) until at most ``leaving`` edges remain.

    Each pass re-ranks the nodes and merges every node into its best-ranked neighbour. A star takes
    one pass, a chain shrinks by about half per pass, and fully contracted components drop out.
    Returns each pass's ``node`` to ``component`` mapping, and the remaining edges.
    """
    merges = []
    while edges.count() > leaving:
        merges.append(
            scratch.keep(_find_best_ranked_neighbours(edges, seed=len(merges)))
        )
        edges = scratch.keep(_contract_edges(edges, merges[-1]))
    return merges, edges


def resolve_components(merges: Sequence[DataFrame]) -> DataFrame:
    """Compose successive merges to map each ``node`` in the first to its final ``component``."""
    components = merges[-1]
    for earlier in reversed(merges[:-1]):
        later = components.toDF("component", "final")
        components = skew_join(earlier, later, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _build_edges_to_min_node(memberships: DataFrame) -> DataFrame:
    links = memberships.groupBy("link").agg(
        F.min("node").alias("low"), F.max("node").alias("last")
    )
    shared = skew_join(memberships, links.where("low < last"), ["link"])
    return shared.where("low < node").selectExpr("low", "node AS high")


def _find_best_ranked_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the best-ranked among itself and its neighbours.

    Hubs rank highest; otherwise, leaves that outrank their hub would need extra passes. Degrees are
    bucketed by power of two, so that a hash breaks ties between similar nodes and splits up chains.
    """
    endpoint = F.explode(F.array("low", "high"))
    endpoints = edges.withColumn("end", endpoint)
    degree_bucket = F.length(F.bin(F.count("*"))).cast("long")
    tiebreaker = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "end"), 8)
    ranks = endpoints.groupBy("end").agg(
        (F.shiftleft(degree_bucket, 56) + tiebreaker).alias("rank")
    )
    candidates = skew_join(endpoints, ranks, ["end"]).withColumn("node", endpoint)
    return candidates.groupBy("node").agg(F.max_by("end", "rank").alias("component"))


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their components, then drop self-loops and duplicates."""
    for endpoint in ("low", "high"):
        edges = skew_join(
            edges, components.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    endpoints = ("new_low", "new_high")
    relabelled = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return relabelled.where("low < high").distinct()
