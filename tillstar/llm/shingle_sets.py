"""Reduce documents to the distinct shingle sets that are candidates for a similarity join.

There are no false negatives: each step prunes only what provably cannot reach the threshold.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_selected_texts,
    select_keyed_texts,
)
from tillstar.llm.tasks import Columns, map_slices
from tillstar.llm.words import WordBatch
from tillstar.llm.workspace import Workspace
from tillstar.operators.joins import skew_join

# The prefix filter samples a set's smallest hashes: the fraction a match may lack, plus this
# margin. The samples of two similar sets then overlap by at least this percentage of either set.
MARGIN_PERCENT = 5


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus. Documents with identical sets share one ``node``.

    ``members`` has ``doc_id``, ``size`` and ``node`` for every document; a document with no words
    gets its own node. ``contenders`` has the candidate nodes that may be similar to another, with
    their ``size``, the shingles they share with other candidates (``shared``, rarest first), and
    the number of candidates containing each of those shingles (``holders``).
    """

    members: DataFrame
    contenders: DataFrame


def build_shingle_sets(
    docs: DataFrame, width: int, threshold_pct: int, workspace: Workspace
) -> ShingleSets:
    """Find the ``width``-word shingle sets that may reach ``threshold_pct`` Jaccard similarity."""
    texts = select_keyed_texts(docs)
    profiles = workspace.keep(_build_shingle_profiles(texts, width, threshold_pct))
    nodes = profiles.where("size > 0").groupBy("digest").agg(F.min("row").alias("node"))
    candidates = (
        profiles.join(nodes.selectExpr("node AS row"), "row", "semi")
        .join(_count_unshared_sample_shingles(profiles), "row", "left")
        .where(f"100 * (sampled - zeroifnull(unshared)) >= {MARGIN_PERCENT} * size")
        .selectExpr(*KEY_COLUMNS, "row AS node")
    )
    shingle_sets = workspace.keep(
        _compute_full_shingle_sets(texts, workspace.keep(candidates), width)
    )
    members = skew_join(profiles, nodes, ["digest"], "left")
    return ShingleSets(
        members.select("doc_id", "size", F.coalesce("node", "row").alias("node")),
        workspace.keep(_select_shared_shingles(shingle_sets, threshold_pct)),
    )


def _build_shingle_profiles(
    texts: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return each document's unique ``row`` id and its shingle set's size, digest and sample."""

    def compute_profiles(batch: pa.RecordBatch) -> Columns:
        sets = WordBatch(batch["text"]).shingles(width).distinct()
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets.rows()]
        sample = sets.heads(
            sets.lengths * (100 - threshold_pct + MARGIN_PERCENT) // 100 + 1
        )
        return (
            *batch.select(KEY_COLUMNS).columns,
            sets.lengths,
            digests,
            sample.lengths,
            sample.to_lists(),
        )

    schema = f"{KEY_SCHEMA}, size long, digest binary, sampled long, sample array<long>"
    return map_slices(texts, compute_profiles, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _count_unshared_sample_shingles(profiles: DataFrame) -> DataFrame:
    """Count the shingles unique to each row's sample, without joining back to the samples."""
    sampled = profiles.select("row", F.explode("sample").alias("shingle"))
    counts = sampled.groupBy("shingle").agg(
        F.count("*").alias("rows"), F.min("row").alias("row")
    )
    return counts.where("rows = 1").groupBy("row").agg(F.count("*").alias("unshared"))


def _compute_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return (
            batch["node"],
            WordBatch(batch["text"]).shingles(width).distinct().to_lists(),
        )

    candidate_texts = (
        join_selected_texts(texts, candidates).select("node", "text").distinct()
    )
    return map_slices(
        candidate_texts, compute_shingles, "node long, shingles array<long>"
    )


def _select_shared_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    exploded = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS hash"
    )
    counts = (
        exploded.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "hash"))).alias(
        "ordered"
    )
    return (
        skew_join(exploded, counts, ["hash"])
        .repartition("node")
        .groupBy("node", "size")
        .agg(rarest_first)
        .where(f"100L * size(ordered) >= {threshold_pct}L * size")
        .selectExpr(
            "node", "size", "ordered.hash AS shared", "ordered.holders AS holders"
        )
    )
