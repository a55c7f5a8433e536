"""Exact frequent itemset mining, extending itemsets one item at a time (Zaki, 2000).

An *occurrence* is a row recording that a ``basket`` contains the itemset ``stem`` + ``item``, where
``stem`` is the prefix: a sorted array of items less than ``item``. Two frequent itemsets with the
same prefix in the same basket produce an occurrence of an itemset that is one item larger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import skew_join
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.rows import union_all

_ITEMSET_KEYS = ["stem", "item"]


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Find the pairs in at least ``min_support`` baskets: ``item`` < ``partner``, ``baskets``."""
    pairs = _find_cooccurrences(
        baskets, _find_frequent_items(baskets, min_support), min_support
    )
    return _filter_by_min_support(pairs, ["item", "partner"], min_support)


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, min_size: int = 2
) -> DataFrame:
    """Find itemsets of ``min_size`` or more items that occur in at least ``min_support`` baskets.

    Returns ``items``, a sorted array of at least two items, and the support count ``baskets``.
    """
    materialize = baskets.scratch.keep
    occurrences = _find_frequent_items(baskets, min_support)
    levels = []
    while True:
        candidates = materialize(
            _find_cooccurrences(baskets, occurrences, min_support)
            .withColumns(
                {"stem": F.expr("concat(stem, array(item))"), "item": F.col("partner")}
            )
            .drop("partner")
        )
        frequent = materialize(
            _filter_by_min_support(candidates, _ITEMSET_KEYS, min_support)
        )
        levels.append(
            frequent.selectExpr("concat(stem, array(item)) AS items", "baskets")
        )
        # An itemset can be extended only if another frequent itemset shares its prefix.
        shared_prefixes = frequent.groupBy("stem").count().where("count > 1")
        if shared_prefixes.isEmpty():
            return union_all(levels).where(F.size("items") >= min_size)
        extendable = skew_join(frequent, shared_prefixes, ["stem"], "left_semi")
        occurrences = materialize(
            skew_join(candidates, extendable, _ITEMSET_KEYS, "left_semi")
        )


def _find_frequent_items(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the occurrences of single items that meet the minimum support."""
    members = union_all(filter(None, [baskets.small, baskets.large]), fill_missing=True)
    frequent = _filter_by_min_support(baskets.members, ["item"], min_support)
    members = baskets.scratch.keep(skew_join(members, frequent, ["item"], "left_semi"))
    item_type = members.schema["item"].dataType.simpleString()
    return members.withColumn("stem", F.array().cast(f"array<{item_type}>"))


def _filter_by_min_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    support_counts = occurrences.groupBy(keys).agg(F.count("*").alias("baskets"))
    return support_counts.where(F.col("baskets") >= min_support)


def _find_cooccurrences(
    baskets: Baskets, occurrences: DataFrame, min_support: int
) -> DataFrame:
    """Pair each occurrence with every greater ``partner`` that has the same basket and prefix.

    Completeness is guaranteed only for frequent pairs. Prefix filtering (Chaudhuri, Ganti and
    Kaushik, 2006) limits the cost of large baskets: each itemset defers its ``min_support - 1``
    largest. Neither side defers the smallest basket of a frequent pair, so the pair is still
    found, and only the resulting candidates are then looked up in the deferred baskets.
    """

    def generate_pairs(df: DataFrame) -> DataFrame:
        return baskets.pairs(df, ["basket", "stem"]).where("item < partner")

    if baskets.large is None:
        return generate_pairs(occurrences)

    large_occurrences = occurrences.where("size IS NOT NULL")
    largest_first = [F.desc("size"), F.asc("basket")]
    deferred = top_n_per_group(
        large_occurrences, _ITEMSET_KEYS, largest_first, min_support - 1, "place"
    ).drop("place")
    deferred = baskets.scratch.keep(deferred)
    candidates = baskets.scratch.keep(
        generate_pairs(
            occurrences.join(deferred, ["basket", *_ITEMSET_KEYS], "left_anti")
        )
    )

    def recover_pairs(side: str, other_side: str) -> DataFrame:
        """Find baskets deferred by one side of a candidate pair that also contain the other."""
        pairs = candidates.select(*_ITEMSET_KEYS, "partner").distinct()
        deferred_pairs = skew_join(
            pairs, deferred.withColumnRenamed("item", side), ["stem", side]
        )
        members = large_occurrences.selectExpr(
            "basket", "stem", f"item AS {other_side}"
        )
        return skew_join(deferred_pairs, members, members.columns, "left_semi")

    recovered = (
        recover_pairs("item", "partner")
        .unionByName(recover_pairs("partner", "item"))
        .distinct()
    )
    return candidates.unionByName(baskets.scratch.keep(recovered))
