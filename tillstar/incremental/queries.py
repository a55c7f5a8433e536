"""Queries that run the merges on a folder of Parquet tables and write to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.incremental.dimensions import CurrentCustomers, ProductHistory
from tillstar.incremental.sales import CorrectedSales, MonthlySales
from tillstar.incremental.star import IncrementalStar
from tillstar.incremental.warehouse import GrowingWarehouse
from tillstar.reports.totals import SalesTotals
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import read_input, create_scratch_store
from tillstar.warehouse.star import Star


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a copy of the star schema; return table row counts before and after."""
    star = IncrementalStar(spark, ScratchDir(spark, "star").path)
    star.start_from(Star.of_earlier_load(spark, data_dir))
    return star.apply_feed(read_input(spark, data_dir, "sales_feed"))


def merge_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the warehouse; return the refreshed reports in long format."""
    warehouse = GrowingWarehouse(spark, ScratchDir(spark, "warehouse").path)
    warehouse.start_from_sales(SalesTotals.of(read_input(spark, data_dir, "raw_sales")))
    warehouse.apply_feed(read_input(spark, data_dir, "sales_feed"))
    return warehouse.refresh_reports(create_scratch_store(spark, "reports"))


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the stored customers; return the latest row per customer."""
    customers = CurrentCustomers(spark, ScratchDir(spark, "customers").path)
    customers.start_from(Star.of_earlier_load(spark, data_dir))
    return customers.apply_feed(read_input(spark, data_dir, "sales_feed"))


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product history from the raw sales table, then merge in the feed."""
    history = ProductHistory(spark, ScratchDir(spark, "products").path)
    history.start_from(read_input(spark, data_dir, "raw_sales"))
    history.apply(read_input(spark, data_dir, "sales_feed"), "feed")
    return history.result()


def monthly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report from the fact table and refresh the months affected by the feed."""
    report = MonthlySales(spark, ScratchDir(spark, "monthly-sales").path)
    report.start_from(Star.of_earlier_load(spark, data_dir))
    return report.apply_feed(read_input(spark, data_dir, "sales_feed"))


def sale_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's sale lines with corrections applied and resent lines deduplicated."""
    sale_lines = CorrectedSales(spark, ScratchDir(spark, "sale-lines").path)
    return sale_lines.apply_feed(read_input(spark, data_dir, "sales_feed")).select(
        "feed_id",
        "id",
        "sale_date",
        "sale_customer_id",
        "sale_product_id",
        "sale_quantity",
        "sale_total_price",
        "deliveries",
    )
