"""Incremental merges for the monthly sales report and corrected sale lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.incremental.merge import FeedMerge
from tillstar.operators.rows import latest_per_key
from tillstar.reports.standard import average_check
from tillstar.reports.totals import (
    SALES_AGG_COLUMNS,
    rollup_sales_aggregates,
    aggregate_sales_by_month,
)
from tillstar.schemas import SALES_FEED
from tillstar.sources.batch_tables import INITIAL, Batch, KeyedTable
from tillstar.warehouse.star import Star, fact_sales


class MonthlySales(FeedMerge):
    """Maintain the monthly report as sums and counts, so a batch can update the affected months
    without rescanning earlier sales.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = {
            "year": "int",
            "month": "int",
            **SALES_AGG_COLUMNS,
            "refreshed": "boolean",
        }
        keys = ["year", "month"]
        self.table = KeyedTable(
            spark, f"{folder}/monthly_sales", schema, keys, _aggregate_monthly_totals
        )

    def start_from(self, star: Star) -> None:
        """Initialize the monthly totals from an existing fact table."""
        monthly_df = aggregate_sales_by_month(star["fact_sales"])
        self.table.upsert(monthly_df.withColumn("refreshed", F.lit(False)), INITIAL)

    def apply(self, df: DataFrame, *batches: Batch) -> None:
        updates_df = aggregate_sales_by_month(fact_sales(df))
        self.table.upsert(updates_df.withColumn("refreshed", F.lit(True)), *batches)

    def result(self) -> DataFrame:
        avg_order_value = average_check("avg_order_value")
        return self.table.read().select(
            "year",
            "month",
            "total_revenue",
            "total_orders",
            avg_order_value,
            "refreshed",
        )


def _aggregate_monthly_totals(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_refreshed = F.bool_or("refreshed").alias("refreshed")
    return monthly_df.groupBy(*keys).agg(*rollup_sales_aggregates(), is_refreshed)


class CorrectedSales(FeedMerge):
    """Maintain the latest full record for each sale line and how many times it was received."""

    def __init__(self, spark: SparkSession, folder: str):
        # Each row with a null line ID is a separate sale line, so its feed ID is part of the key.
        schema = {**SALES_FEED, "lone_feed_id": "bigint", "deliveries": "bigint"}
        keys = ["id", "lone_feed_id"]
        deduplicate = partial(
            latest_per_key,
            order=["received_at", "feed_id"],
            deliveries=F.sum("deliveries"),
        )
        self.table = KeyedTable(
            spark, f"{folder}/sale_lines", schema, keys, deduplicate
        )

    def apply(self, df: DataFrame, *batches: Batch) -> None:
        updates_df = df.selectExpr(
            *SALES_FEED,
            "IF(id IS NULL, feed_id, NULL) AS lone_feed_id",
            "1L AS deliveries",
        )
        self.table.upsert(updates_df, *batches)

    def result(self) -> DataFrame:
        return self.table.read().drop("lone_feed_id")
