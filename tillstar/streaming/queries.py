"""One-off streaming runs that process a ``sales_feed`` table and write to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.incremental.star import IncrementalStar
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import FileStore, read_input
from tillstar.streaming import ingest, live_reports
from tillstar.streaming.job import read_feed
from tillstar.warehouse.star import Star


def _read_input_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, FileStore(spark, data_dir).path("sales_feed"))


def _create_stream_dir(spark: SparkSession) -> str:
    return ScratchDir(spark, "stream").path


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the feed, excluding rows with missing keys."""
    return ingest.FactStream(spark, _create_stream_dir(spark)).catch_up(
        _read_input_feed(spark, data_dir)
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the stored fact and dimensions; report rows added per table."""
    folder = _create_stream_dir(spark)
    star = IncrementalStar(spark, folder)
    star.start_from(Star.of_earlier_load(spark, data_dir))
    return ingest.MergeStream(spark, folder, star).catch_up(
        _read_input_feed(spark, data_dir)
    )


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sale lines from the feed."""
    job = ingest.DistinctDeliveryStream(spark, _create_stream_dir(spark))
    return job.catch_up(_read_input_feed(spark, data_dir)).select(
        "id",
        "sale_date",
        "sale_customer_id",
        "sale_seller_id",
        "sale_product_id",
        "sale_quantity",
        "sale_total_price",
        "store_name",
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's monthly revenue per category, using the stored product dimension."""
    job = live_reports.CategoryRevenueStream(
        spark,
        _create_stream_dir(spark),
        lambda: read_input(spark, data_dir, "stored_product"),
    )
    return job.catch_up(_read_input_feed(spark, data_dir))


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily revenue per store, with separate totals for rows over a week late."""
    job = live_reports.DailyStoreRevenueStream(spark, _create_stream_dir(spark))
    return job.catch_up(_read_input_feed(spark, data_dir))


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's ten best-selling products for each seven-day sliding window."""
    job = live_reports.TrendingProductsStream(spark, _create_stream_dir(spark))
    return job.catch_up(_read_input_feed(spark, data_dir))


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend, average order value and latest country."""
    job = live_reports.CustomerTotalsStream(spark, _create_stream_dir(spark))
    return job.catch_up(_read_input_feed(spark, data_dir))
