"""Bottom-k fingerprints: the smallest hashes of a text's distinct word shingles (Broder, 1997).

A fingerprint is an ascending ``array<long>``. With fewer than ``size`` shingles it holds them all
and every metric is exact. Otherwise the standard error of resemblance (Jaccard similarity) is at
most ``0.5 / sqrt(size)``, and the relative standard error of the shingle count is about
``1 / sqrt(size)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tasks import make_text_udf
from tillstar.llm.words import HASH_RANGE, WordBatch
from tillstar.operators.ranking import top_n_per_group


@dataclass(frozen=True)
class BottomKSketch:
    """Builds, merges and compares fingerprints of ``size`` hashes of ``width``-word shingles.

    The column methods are row-wise, so duplicate rows, extra columns and empty tables need no
    special handling. They return null for a null fingerprint.
    """

    size: int = 128
    width: int = 5

    def of(self, text: Column | str) -> Column:
        """Fingerprint a full text. The result is empty if the text is null or has no words."""

        def sketch(texts: pa.Array) -> pa.Array:
            return (
                WordBatch(texts)
                .shingles(self.width)
                .distinct()
                .heads(self.size)
                .to_lists()
            )

        return make_text_udf(sketch, "array<long>")(text)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Return the exact fingerprint of the union of both inputs' shingles.

        Chunks of a text merge into that text's fingerprint if they overlap by ``width - 1`` words.
        """
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.size)

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], fingerprint_col: str
    ) -> DataFrame:
        """Merge the fingerprints in ``fingerprint_col`` within each group, treating null as empty.

        Each task emits only its smallest hashes, so groups can be arbitrarily large.
        """
        hashes = df.select(
            F.struct(*group_cols).alias("group"),
            F.explode_outer(fingerprint_col).alias("hash"),
        )
        order = [F.asc_nulls_last("hash")]
        bottom_k = top_n_per_group(
            hashes.distinct(), ["group"], order, self.size, "place"
        )
        merged = bottom_k.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("merged")
        )
        return merged.select("group.*", F.col("merged").alias(fingerprint_col))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        sample = self.merge(left, right)
        shared = F.array_intersect(F.array_intersect(left, right), sample)
        return _ratio_or_default(F.array_size(shared), F.array_size(sample), F.lit(1.0))

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; 1 for an empty query.

        If ``reference`` is full, only hashes up to its maximum can be compared. If ``query`` is so
        much smaller that it has no hashes in that range, the result is null (unknown).
        """
        max_hash = F.coalesce(F.get(reference, self.size - 1), F.lit(HASH_RANGE - 1))
        sample = F.filter(query, lambda value: value <= max_hash)
        num_shared = F.array_size(F.array_intersect(query, reference))
        return _ratio_or_default(
            num_shared,
            F.array_size(sample),
            F.when(F.array_size(query) == num_shared, 1.0),
        )

    def distinct_shingles(self, fingerprint: Column | str) -> Column:
        """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
        kth_hash = F.get(fingerprint, self.size - 1)
        estimate = F.lit((self.size - 1) * float(HASH_RANGE)) / (kth_hash + 1.0)
        return F.coalesce(estimate, F.array_size(fingerprint).cast("double"))


def to_hex_string(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated hexadecimal values."""
    return F.array_join(F.transform(fingerprint, lambda value: F.hex(value)), ",")


def _ratio_or_default(
    numerator: Column, denominator: Column, default: Column
) -> Column:
    return F.when(denominator == 0, default).otherwise(numerator / denominator)
