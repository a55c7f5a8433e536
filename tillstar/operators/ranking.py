"""Top-N, ranking and running total operators that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize


def top_n(df: DataFrame, measure: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``measure`` descending, nulls last.

    Ties are broken by the other columns in ascending order, so the result is deterministic.
    """
    tiebreak_cols = [name for name in df.columns if name != measure]
    return df.orderBy(F.desc(measure), *tiebreak_cols).limit(n)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order``, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups stay distributed.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def add_exclusive_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a total over the group's preceding rows for each entry of ``sums`` (0 for the first row).

    ``order`` must be unique within a group. The rows are range-partitioned, and each partition
    computes local running totals, then adds the group's offset from the preceding partitions.
    """
    # Range boundaries are sampled; materializing keeps them stable across both passes and retries.
    partitioned = df.repartitionByRange(*group_cols, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "slices")

    preceding = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(*preceding)
    )
    local_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(*preceding)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .withColumns(
            {f"_carried_{name}": F.sum(name).over(offset_window) for name in sums}
        )
        .drop(*sums)
        .dropna("all", subset=[f"_carried_{name}" for name in sums])
    )
    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    joined = skew_join(
        partitioned, F.broadcast(offsets), [*group_cols, "_slice"], "left"
    )
    running_totals = [
        (
            F.zeroifnull(f"_carried_{name}")
            + F.zeroifnull(F.sum(value).over(local_window))
        ).alias(name)
        for name, value in sums.items()
    ]
    return joined.select(*df.columns, *running_totals)


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], measure: str, key: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, each row's rank in its group by ``measure`` descending; ties share a rank.

    ``key`` must be unique within a group, which lets tied rows be split across tasks.
    """
    numbered = add_exclusive_running_totals(
        df, group_cols, [F.desc(measure), F.asc(key)], {"_ahead": F.lit(1)}
    )
    ranks = numbered.groupBy(*group_cols, measure).agg(
        (F.min("_ahead") + 1).cast("int").alias(rank_col)
    )
    return skew_join(numbered.drop("_ahead"), ranks, [*group_cols, measure])
