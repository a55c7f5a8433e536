"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

With shingles sorted by ascending frequency, two similar sets share one shingle within short
prefixes, and two within prefixes that are one element longer. A *small* set (one with a short
prefix) enumerates the two-element subsets of its extended prefix and uses them as join keys against
other small sets, however frequent the individual shingles are. A *large* set probes the inverted
lists of its prefix, which index all sets. The size boundary minimises the estimated total cost.
Candidate pairs are then verified.

A text's set contains all its distinct n-grams of ``width`` words (see ``words``), without
truncation. A shorter text has one shingle, and a null text or one without words matches nothing.
Two sets match if their intersection is at least ``percent`` percent of their union. Every row is a
document, even if its id is null or duplicated. Other columns are ignored, and empty input produces
empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import link_components
from tillstar.llm.shingle_sets import MARGIN_PERCENT, build_shingle_sets
from tillstar.llm.workspace import Workspace
from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize

# Approximate cost of writing and shuffling one subset entry, relative to reading one list entry.
_SUBSET_COST = 32
_ENTRIES_PER_BLOCK = 256
# Bit flags for an entry's role. In a candidate pair, each flag must be set on at least one side.
_PROBES, _REACHES_OWN_SIZE = 1, 2
_PROBES_AND_REACHES_OWN_SIZE = _PROBES | _REACHES_OWN_SIZE


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard self-join configuration.

    ``boundary`` is the maximum prefix length of a small set. It is best left unset, so that the
    cost model chooses it.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self):
        if self.width < 1 or not MARGIN_PERCENT <= self.percent <= 100:
            raise ValueError(
                f"width must be positive, and percent from {MARGIN_PERCENT} to 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the minimum id in the document's connected component. Cost is roughly
        linear in the size of a near-duplicate cluster: entries are first compared with the centre
        of their inverted list. After that, only entries in different components are compared, since
        no other edge could change the result.
        """
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            sets = build_shingle_sets(docs, self.width, self.percent, workspace)
            entries = workspace.keep(self._entries(sets.contenders))
            edges = workspace.keep(
                self._verified(_pair_with_centres(entries), sets.contenders)
            )
            components = link_components(edges, workspace)
            members = _with_component(sets.members, components)

            remaining_pairs = _find_cross_component_pairs(
                _with_component(entries, components), workspace
            )
            component_edges = workspace.keep(
                self._bridges(remaining_pairs, sets.contenders)
            )
            if not component_edges.isEmpty():
                contracted = members.selectExpr("doc_id", "size", "component AS node")
                members = _with_component(
                    contracted, link_components(component_edges, workspace)
                )

            return materialize(
                _label_groups_by_min_id(members, "component", "component_id"), "groups"
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the document-to-set mapping.

        Pairs have ``set_id``, ``other_set_id`` and ``jaccard``, with the smaller id first. The
        mapping has ``doc_id``, ``n_shingles`` and ``set_id``, the minimum id among documents with
        the same set. Unlike ``groups``, the output is quadratic in near-duplicate cluster size.
        """
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            sets = build_shingle_sets(docs, self.width, self.percent, workspace)
            entries = self._entries(sets.contenders).withColumn(
                "component", F.col("node")
            )
            edges = self._verified(
                _find_cross_component_pairs(entries, workspace), sets.contenders
            )
            set_ids = sets.members.groupBy("node").agg(F.min("doc_id"))
            for side in ("low", "high"):
                edges = skew_join(edges, set_ids.toDF(side, f"{side}_id"), [side])
            ids = F.sort_array(F.array("low_id", "high_id"))
            edges = edges.select(
                ids[0].alias("set_id"), ids[1].alias("other_set_id"), "jaccard"
            )
            members = _label_groups_by_min_id(sets.members, "node", "set_id")
            return materialize(edges, "links"), materialize(members, "members")

    def cheapest_boundary(self, candidate_sets: DataFrame) -> int:
        """Return the boundary in 0, 1, 3, 7, ... that minimises subset write and list read cost."""
        prefix_length = self._prefix_length()
        frequencies = F.slice("holders", 1, prefix_length)
        scan_cost = F.aggregate(
            frequencies, F.lit(0.0), lambda acc, count: acc + count - 1
        )
        saving = scan_cost - _SUBSET_COST * (prefix_length + 1.0) * prefix_length / 2
        buckets = candidate_sets.groupBy(F.length(F.bin(prefix_length))).agg(
            F.sum(saving)
        )
        total_saving, saving_by_boundary = 0.0, {0: 0.0}
        for bits, bucket_saving in sorted(buckets.collect()):
            total_saving += bucket_saving
            saving_by_boundary[2**bits - 1] = total_saving
        return max(saving_by_boundary, key=saving_by_boundary.get)

    def _prefix_length(self) -> Column:
        """Return the prefix length after which too few shared shingles remain for a match."""
        return (F.size("shared") - self._least_overlap() + 1).cast("int")

    def _least_overlap(self) -> Column:
        return F.expr(f"({self.percent}L * size + 99) DIV 100")

    def _entries(self, candidate_sets: DataFrame) -> DataFrame:
        """Build inverted index entries: one per prefix shingle, plus one per subset for small sets.

        If a ``list`` is the first that two sets share, their overlap is bounded by the shingles
        from that position on. ``reach`` is the largest set size that can match given that bound.
        """
        boundary = (
            self.cheapest_boundary(candidate_sets)
            if self.boundary is None
            else self.boundary
        )
        is_small = (F.col("prefix") <= boundary) & (self._least_overlap() >= 2)
        sets = candidate_sets.withColumn("prefix", self._prefix_length()).withColumn(
            "small", is_small
        )
        shingles_sql = """transform(slice(shared, 1, prefix), (shingle, i) ->
            struct(shingle AS list, size(shared) - i AS overlap, NOT small AS probes))"""
        subsets_sql = """flatten(transform(slice(shared, 2, IF(small, prefix, 0)), (second, i) ->
            transform(slice(shared, 1, i + 1), first -> struct(
                xxhash64(first, second) AS list, size(shared) - i AS overlap, true AS probes))))"""
        entries = sets.select(
            "node",
            "size",
            F.inline(F.concat(F.expr(shingles_sql), F.expr(subsets_sql))),
        )
        max_match_size = F.expr(
            f"({100 + self.percent}L * overlap) DIV {self.percent} - size"
        )
        role_sql = f"IF(probes, {_PROBES}, 0) + IF(reach >= size, {_REACHES_OWN_SIZE}, 0) AS role"
        return entries.withColumn("reach", max_match_size).selectExpr(
            "list", "node", "size", "reach", role_sql
        )

    def _bridges(self, pairs: DataFrame, candidate_sets: DataFrame) -> DataFrame:
        """Return verified pairs as edges between components, to avoid contracting them again."""
        pairs = pairs.withColumn(
            "joins", F.sort_array(F.array("component", "other_component"))
        )
        edges = self._verified(pairs, candidate_sets, "joins")
        return edges.selectExpr("joins[0] AS low", "joins[1] AS high")

    def _verified(
        self, pairs: DataFrame, candidate_sets: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Return the (``node``, ``other``) pairs meeting the threshold, as ``low`` and ``high``."""
        endpoints = ("least(node, other) AS low", "greatest(node, other) AS high")
        pairs = pairs.selectExpr(*endpoints, *extra_cols).distinct()
        # Use hash joins: a sort-merge join would sort the pairs along with their shingle arrays.
        sets = candidate_sets.select("node", "size", "shared").hint("shuffle_hash")
        for side in ("low", "high"):
            pairs = skew_join(
                pairs, sets.toDF(side, f"{side}_size", f"{side}_shared"), [side]
            )
        overlap = F.size(F.array_intersect("low_shared", "high_shared")).cast("long")
        # Use a generator so that predicate pushdown does not copy the intersection into the filter.
        with_overlap = pairs.withColumn("overlap", F.explode(F.array(overlap)))
        union_size = F.col("low_size") - F.col("overlap") + F.col("high_size")
        matches = with_overlap.where(
            100 * F.col("overlap") >= self.percent * union_size
        )
        return matches.select(
            "low", "high", *extra_cols, (F.col("overlap") / union_size).alias("jaccard")
        )


def _pair_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each entry with its list's centre, the probing entry that maximises ``reach - size``."""
    centre = F.expr(
        "struct(reach - size, node AS other, size AS other_size, reach AS other_reach)"
    )
    centres = (
        entries.where(f"role = {_PROBES_AND_REACHES_OWN_SIZE}")
        .groupBy("list")
        .agg(F.max(centre).alias("centre"))
    )
    paired = skew_join(entries, centres.select("list", "centre.*"), ["list"])
    return paired.where("node != other AND size <= other_reach AND other_size <= reach")


def _find_cross_component_pairs(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Return candidate pairs that share an inverted list but belong to different components.

    Only entries outside a list's largest component are on the left of the join, and they match only
    complementary roles. Long lists are salted into blocks to spread the work across tasks.
    """
    component_stats = entries.groupBy("list", "component").agg(
        F.count("*").alias("entries"), F.bit_or("role").alias("roles")
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max(F.struct("entries", "component"))["component"].alias("largest"),
        F.ceil(F.sum("entries") / _ENTRIES_PER_BLOCK).alias("blocks"),
        (
            (F.count("*") > 1) & (F.bit_or("roles") == _PROBES_AND_REACHES_OWN_SIZE)
        ).alias("is_open"),
    )
    active_entries = workspace.keep(
        skew_join(entries, list_stats.where("is_open"), ["list"])
    )

    left = (
        active_entries.where("component != largest")
        .withColumn(
            "other_role",
            F.explode(F.sequence(F.lit(0), F.lit(_PROBES_AND_REACHES_OWN_SIZE))),
        )
        .where(f"role | other_role = {_PROBES_AND_REACHES_OWN_SIZE}")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    right = active_entries.selectExpr(
        "list",
        "pmod(xxhash64(node), blocks) AS block",
        "node AS other",
        *(f"{name} AS other_{name}" for name in ("role", "size", "reach", "component")),
    )
    return (
        left.join(right, ["list", "block", "other_role"])
        .where("other_component = largest OR component < other_component")
        .where("size <= other_reach AND other_size <= reach")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(rows, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _label_groups_by_min_id(members: DataFrame, group_col: str, name: str) -> DataFrame:
    labels = members.groupBy(group_col).agg(F.min("doc_id").alias(name))
    return skew_join(members, labels, [group_col]).selectExpr(
        "doc_id", "size AS n_shingles", name
    )
