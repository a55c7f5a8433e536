"""Data quality checks for sales that the star schema drops, duplicates or alters.

Every check aggregates the fact table by id first and never joins individual sales to dimension
versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import total, sum_or_zero
from tillstar.operators.joins import skew_join
from tillstar.operators.rows import labels, union_all, union_with_table_name
from tillstar.schemas import TOTAL_TYPE
from tillstar.warehouse.star import DIMENSIONS, FACT_KEYS, PRODUCT, Star, has_fact_keys


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return the ids with multiple rows in their dimension, which cause join fan-out."""
    keys_by_table = {
        dimension.table: star[dimension.table].select(
            F.col(dimension.key).alias("key_id")
        )
        for dimension in DIMENSIONS
    }
    return (
        union_with_table_name(keys_by_table, "dimension")
        .groupBy("dimension", "key_id")
        .agg(F.count("*").alias("versions"))
        .where("versions > 1")
    )


def summarize_id_usage(star: Star, entities: Sequence[str]) -> DataFrame:
    """Return ``fact_rows``, ``revenue`` and ``versions`` for each id of the given entities.

    The fact table is scanned once for all entities and combined with the dimensions through a
    union and a single aggregation instead of a join.
    """
    key_columns = [F.col(f"{entity}_id").alias(entity) for entity in entities]
    fact_references = star["fact_sales"].unpivot(
        ["total_price"], key_columns, "dimension", "key_id"
    )
    versions = {
        entity: star[f"dim_{entity}"].selectExpr(
            f"{entity}_id AS key_id", "true AS is_version"
        )
        for entity in entities
    }
    return (
        union_all(
            [fact_references, union_with_table_name(versions, "dimension")],
            fill_missing=True,
        )
        .groupBy("dimension", "key_id")
        .agg(
            F.count_if(F.isnull("is_version")).alias("fact_rows"),
            total("total_price").alias("revenue"),
            F.count("is_version").alias("versions"),
        )
    )


def orphans(star: Star) -> DataFrame:
    """Return orphaned foreign keys, with the fact rows and revenue an inner join would drop."""
    orphaned_keys = summarize_id_usage(
        star, [dimension.entity for dimension in DIMENSIONS]
    ).where("versions = 0")
    return orphaned_keys.selectExpr(
        "dimension", "key_id", "fact_rows", "revenue AS lost_revenue"
    )


def reconcile(raw: DataFrame, star: Star) -> DataFrame:
    """Return row count and revenue for the raw table, the fact table and the three report joins."""
    joined_entities = ("product", "customer", "date")
    sale_lines = {
        "raw": raw.selectExpr("1 AS rows", "sale_total_price AS revenue"),
        "fact": star["fact_sales"].selectExpr("1 AS rows", "total_price AS revenue"),
    }
    join_totals = (
        summarize_id_usage(star, joined_entities)
        .where("versions > 0")
        .selectExpr(
            "concat('fact_', dimension) AS population",
            "fact_rows * versions AS rows",
            "revenue * versions AS revenue",
        )
    )
    populations = [*sale_lines, *(f"fact_{entity}" for entity in joined_entities)]
    dfs = [
        labels(raw.sparkSession, "population", populations),
        union_with_table_name(sale_lines, "population"),
        join_totals,
    ]
    return (
        union_all(dfs, fill_missing=True)
        .groupBy("population")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            total("revenue").alias("total_revenue"),
        )
        .orderBy(F.array_position(F.lit(populations), F.col("population")))
    )


def find_rows_with_missing_keys(raw: DataFrame) -> DataFrame:
    """Return rows excluded from the fact table, with their null keys listed in ``missing``."""
    missing_keys_sql = ", ".join(
        f"IF({column} IS NULL, '{key}', NULL)" for key, column in FACT_KEYS.items()
    )
    return raw.where(~has_fact_keys()).withColumn(
        "missing", F.expr(f"concat_ws(',', {missing_keys_sql})")
    )


def find_fact_rejects(raw: DataFrame) -> DataFrame:
    """Return rows excluded from the fact table, with only the columns needed to trace them."""
    output_columns = [
        "id",
        *FACT_KEYS.values(),
        "sale_total_price",
        "store_name",
        "missing",
    ]
    return find_rows_with_missing_keys(raw).select(output_columns)


def measure_category_revenue_inflation(star: Star) -> DataFrame:
    """Compare each category's reported revenue with its revenue when every sale is counted once.

    ``clean_revenue`` attributes each sale to the category of its deduplicated product row.
    """
    products = star["dim_product"]
    deduplicated = PRODUCT.one_per_id(products, up_to="category")
    products_by_basis = union_with_table_name(
        {"reported": products, "clean": deduplicated}, "basis"
    )
    revenue = (
        star["fact_sales"]
        .groupBy(PRODUCT.key)
        .agg(total("total_price").alias("revenue"))
    )
    reported, clean = (
        sum_or_zero(F.when(F.col("basis") == basis, F.col("revenue")))
        for basis in ("reported", "clean")
    )
    return (
        skew_join(products_by_basis, revenue, [PRODUCT.key])
        .groupBy("category")
        .agg(
            reported.alias("reported_revenue"),
            clean.alias("clean_revenue"),
            (reported - clean).cast(TOTAL_TYPE).alias("excess_revenue"),
        )
    )


def diff_dimension(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the ids whose rows differ between two dimension snapshots, ignoring duplicates."""
    versions = (
        union_with_table_name({"old": old, "new": new}, "state")
        .groupBy(old.columns)
        .agg(
            F.expr("bool_or(state = 'old') AS in_old"),
            F.expr("bool_or(state = 'new') AS in_new"),
        )
    )
    change_type = """CASE WHEN NOT bool_or(in_old) THEN 'added'
                          WHEN NOT bool_or(in_new) THEN 'removed'
                          ELSE 'changed' END"""
    return (
        versions.groupBy(key)
        .agg(
            F.expr(change_type).alias("change_type"),
            F.expr("count_if(NOT in_old) AS rows_added"),
            F.expr("count_if(NOT in_new) AS rows_removed"),
            F.expr("count_if(in_old AND in_new) AS rows_kept"),
        )
        .where("rows_added + rows_removed > 0")
    )
