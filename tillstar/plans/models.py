"""Build and backfill dimensional models from the raw table.

These jobs are idempotent and safe to rerun, including after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.operators.joins import skew_join
from tillstar.operators.rows import count_table_rows, union_all, union_with_table_name
from tillstar.quality.star_checks import orphans
from tillstar.session import run_concurrently
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import TableStore
from tillstar.warehouse.snowflake import (
    find_foreign_key_violations,
    denormalize,
    build_snowflake_tables,
)
from tillstar.warehouse.star import DIMENSIONS, Dimension, Star


class BrokenLinkError(RuntimeError):
    """Raised when a foreign key in the written snowflake schema does not match exactly one row."""


def build_star(raw: DataFrame, target: TableStore) -> DataFrame:
    """Write the five star schema tables. Returns their row counts, plus the input's as "raw"."""
    written = target.replace_all(Star.derived_from(raw).tables())
    return count_table_rows({"raw": raw, **written})


def backfill_dimensions(warehouse: TableStore, raw: DataFrame) -> DataFrame:
    """Append dimension rows for the orphaned foreign keys in the stored fact table.

    Each id gets its versions from the raw table. An id not found there gets one placeholder row
    with null attributes, so joins do not drop its sales. Returns, per ``dimension``, the number of
    ``missing_ids``, how many of them became ``placeholders``, and the ``rows_added``.
    """
    scratch = ScratchDir(warehouse.spark, "backfill")
    orphan_keys = scratch.keep(orphans(Star.stored_in(warehouse)))

    def backfill(dimension: Dimension) -> DataFrame:
        key = dimension.key
        missing_ids = orphan_keys.where(
            F.col("dimension") == dimension.entity
        ).selectExpr(f"key_id AS {key}")
        matched = skew_join(dimension.versions(raw), missing_ids, [key], "left_semi")
        new_rows = scratch.keep(
            skew_join(
                missing_ids, matched.withColumn("known", F.lit(True)), [key], "left"
            )
        )
        warehouse.append(dimension.table, new_rows.drop("known"))
        return new_rows.agg(
            F.count_distinct(key).alias("missing_ids"),
            F.count_if(F.isnull("known")).alias("placeholders"),
            F.count("*").alias("rows_added"),
        )

    stats = run_concurrently(warehouse.spark, backfill, DIMENSIONS)
    return union_with_table_name(
        {dimension.entity: stats[dimension] for dimension in stats}, "dimension"
    )


def build_snowflake(raw: DataFrame, target: TableStore) -> DataFrame:
    """Write the eleven snowflake schema tables and validate their referential integrity.

    Returns each table's row count. "sale" also includes its revenue, and "rejoined" reports both
    metrics after denormalizing, which must leave them unchanged.
    """
    written = target.replace_all(build_snowflake_tables(raw))
    violations = (
        find_foreign_key_violations(written).groupBy("table_name").count().collect()
    )
    if violations:
        raise BrokenLinkError(
            f"keys without exactly one row, per table: {dict(violations)}"
        )

    sales_totals = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total("total_price").alias("total_revenue"),
        )
        for name, df in {
            "sale": written["sale"],
            "rejoined": denormalize(written),
        }.items()
    ]
    dimension_counts = count_table_rows(
        {name: df for name, df in written.items() if name != "sale"}
    )
    return union_all([dimension_counts, *sales_totals], fill_missing=True)
