"""Operators to union, count, replicate and deduplicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import min_struct
from tillstar.schemas import Columns

_COPIES_PER_CHUNK = 10_000


def union_all(tables: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates; ``fill_missing`` fills absent columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), tables)


def union_with_table_name(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union tables, allowing missing columns, and prepend the source table name as ``column``."""
    tagged = (df.select(F.lit(name).alias(column), "*") for name, df in tables.items())
    return union_all(tagged, fill_missing=True)


def create_empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame of literal labels, used to give empty groups a row."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of several tables in one job, returning ``table_name`` and ``row_count``."""
    spark = next(iter(tables.values())).sparkSession
    zeros = labels(spark, "table_name", tables).withColumn("rows", F.lit(0))
    ones = [
        table.select(F.lit(name).alias("table_name"), F.lit(1).alias("rows"))
        for name, table in tables.items()
    ]
    return (
        union_all([zeros, *ones])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def first_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by the other columns ascending, nulls last."""
    value_cols = [name for name in rows.columns if name not in keys]
    deduped = rows.groupBy(*keys).agg(min_struct(value_cols).alias("_first"))
    return deduped.select(*keys, *(f"_first.{name}" for name in value_cols))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``; nulls sort lowest.

    Columns named in ``aggs`` take the given aggregate over all rows for the key instead.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggs
    ]
    latest = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _latest"
    )
    deduped = rows.groupBy(*keys).agg(
        latest, *(aggs[name].alias(name) for name in aggs)
    )
    return deduped.selectExpr(
        *(f"_latest.{name}" if name in value_cols else name for name in rows.columns)
    )


def repeat_rows(rows: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Replicate each row ``times`` times (at least once), with a 1-based index in ``index_col``.

    Copies are generated in bounded chunks, and all but a row's first chunk are repartitioned
    across the cluster, so a large count causes neither an oversized array nor a straggler task.
    """
    with_times = rows.withColumn("_times", times.cast("bigint"))
    first_chunks = with_times.withColumn("_start", F.lit(1))
    extra_starts = (
        f"explode(sequence({_COPIES_PER_CHUNK + 1}, _times, {_COPIES_PER_CHUNK}))"
    )
    extra_chunks = (
        with_times.where(F.col("_times") > _COPIES_PER_CHUNK)
        .withColumn("_start", F.expr(extra_starts))
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_start"
        )
    )
    index = F.expr(
        f"explode(sequence(_start, least(_times, _start + {_COPIES_PER_CHUNK - 1})))"
    )
    return (
        first_chunks.unionByName(extra_chunks)
        .withColumn(index_col, index)
        .drop("_times", "_start")
    )
