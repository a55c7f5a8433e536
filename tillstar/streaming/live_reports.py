"""Streaming jobs that update reports incrementally. Each micro-batch upserts only affected rows.

Late-arriving data is never dropped, so none of these jobs uses a watermark.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import sum_or_zero
from tillstar.operators.joins import skew_join
from tillstar.operators.ranking import top_n_per_group
from tillstar.reports.standard import average_check
from tillstar.reports.totals import SALES_AGG_COLUMNS, sales_aggregates
from tillstar.schemas import SALES_FEED, TOTAL_TYPE
from tillstar.sources.batch_tables import AppendTable, KeyedTable, add_up
from tillstar.streaming.job import StreamJob, advance_state
from tillstar.warehouse.star import fact_sales


class CategoryRevenueStream(StreamJob):
    """Maintain monthly revenue per category by joining the feed to the product dimension.

    As in the standard report, a sale is counted once per product version. Sales with no matching
    product are counted once and reported separately. ``read_products`` is called for every
    micro-batch, so the stream picks up dimension rebuilds while it runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_products: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.read_products = read_products
        keys = {
            "year": "int",
            "month": "int",
            "known_product": "boolean",
            "category": "string",
        }
        schema = {**keys, "total_revenue": TOTAL_TYPE, "total_orders": "bigint"}
        self.report = KeyedTable(
            spark, f"{folder}/category_revenue", schema, keys, add_up
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return fact_sales(stream_df).selectExpr(
            "year(full_date) AS year",
            "month(full_date) AS month",
            "product_id",
            "total_price",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = batch_df.groupBy("year", "month", "product_id").agg(
            *sales_aggregates()
        )
        # Semi-join first: the full dimension is scanned, but only the batch's products shuffle.
        sold_products_df = skew_join(
            self.read_products(), sales_df, ["product_id"], "left_semi"
        )
        version_counts_df = sold_products_df.groupBy("product_id", "category").count()
        joined_df = skew_join(
            sales_df, version_counts_df, ["product_id"], "left"
        ).selectExpr(
            "year",
            "month",
            "count IS NOT NULL AS known_product",
            "category",
            "total_revenue * ifnull(count, 1) AS total_revenue",
            "total_orders * ifnull(count, 1) AS total_orders",
        )
        self.report.upsert(joined_df, batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class DailyStoreRevenueStream(StreamJob):
    """Maintain daily revenue per store, with separate totals for late rows.

    A row is late if it is received more than ``open_days`` days after its sale date. Lateness is
    based on the row's ``received_at`` rather than stream progress, so the report does not depend
    on micro-batch boundaries. Late rows are also appended to a side table.
    """

    def __init__(self, spark: SparkSession, folder: str, open_days: int = 7):
        super().__init__(spark, folder)
        self.open_days = open_days
        keys = {"store_name": "string", "sale_date": "date"}
        schema = {
            **keys,
            "total_orders": "bigint",
            "total_revenue": TOTAL_TYPE,
            "late_orders": "bigint",
            "late_revenue": TOTAL_TYPE,
        }
        self.report = KeyedTable(
            spark, f"{folder}/daily_store_revenue", schema, keys, add_up
        )
        self.late_rows = AppendTable(spark, f"{folder}/late_rows", SALES_FEED)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay = F.datediff(F.col("received_at").cast("date"), "sale_date")
        return stream_df.where("sale_date IS NOT NULL").withColumn(
            "is_late", delay > self.open_days
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_aggs(prefix: str, condition: Column) -> list[Column]:
            amount = F.when(condition, F.col("sale_total_price"))
            return [
                F.count_if(condition).alias(f"{prefix}_orders"),
                sum_or_zero(amount).alias(f"{prefix}_revenue"),
            ]

        is_late = F.col("is_late")
        grouped = batch_df.groupBy(self.report.keys)
        self.late_rows.append(batch_df.where(is_late), batch_id)
        self.report.upsert(
            grouped.agg(*build_aggs("total", ~is_late), *build_aggs("late", is_late)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.report.read()


class TrendingProductsStream(StreamJob):
    """Maintain the best-selling products per sliding window, based on the date received.

    A refund can push a product out of the top N, so daily unit totals are stored for all products.
    Only windows that overlap the micro-batch's date range are read and re-ranked.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = 7, count: int = 10
    ):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.count = count
        unit_cols = {"product_id": "bigint", "total_sold": "bigint"}
        rank_keys = {"window_start": "date", "sales_rank": "int"}
        self.daily_units = KeyedTable(
            spark,
            f"{folder}/daily_units",
            {"day": "date", **unit_cols},
            ["day", "product_id"],
            add_up,
        )
        self.ranking = KeyedTable(
            spark, f"{folder}/trending_products", {**rank_keys, **unit_cols}, rank_keys
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return fact_sales(stream_df, keep=["received_at"]).selectExpr(
            "date(received_at) AS day",
            "product_id",
            "ifnull(quantity, 0) AS total_sold",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.daily_units.upsert(batch_df, batch_id)
        first_day, last_day = batch_df.agg(F.min("day"), F.max("day")).first()
        if first_day is None:
            return

        offset_days = self.window_days - 1
        first_window_start = F.date_sub(F.lit(first_day), offset_days)
        in_range = F.col("day").between(
            first_window_start, F.date_add(F.lit(last_day), offset_days)
        )
        window_starts = F.sequence(F.date_sub("day", offset_days), "day")
        units_df = (
            self.daily_units.read(only=lambda df: df.where(in_range))
            .withColumn("window_start", F.explode(window_starts))
            .where(F.col("window_start").between(first_window_start, last_day))
            .groupBy("window_start", "product_id")
            .agg(F.sum("total_sold").alias("total_sold"))
        )
        order_by = [F.desc("total_sold"), F.asc("product_id")]
        ranked_df = top_n_per_group(
            units_df, ["window_start"], order_by, self.count, "sales_rank"
        )
        self.ranking.upsert(ranked_df, batch_id)

    def result(self) -> DataFrame:
        return self.ranking.read()


class CustomerTotalsStream(StreamJob):
    """Maintain each customer's total spend, average order value and country of their latest sale.

    Running totals live in Spark's state store, and each micro-batch emits only the updated
    customers, so the stream writes to the output table without reading it back.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {
            "customer_id": "bigint",
            **SALES_AGG_COLUMNS,
            "first_sale": "date",
            "last_sale": "date",
            "country": "string",
        }
        self.totals = KeyedTable(
            spark, f"{folder}/customer_totals", schema, ["customer_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_customer = fact_sales(
            stream_df, keep=["feed_id", "customer_country"]
        ).groupBy("customer_id")
        return by_customer.agg(
            *sales_aggregates(),
            F.min("full_date").alias("first_sale"),
            F.max("full_date").alias("last_sale"),
            F.max_by("customer_country", F.struct("full_date", "feed_id")).alias(
                "country"
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            advance_state(batch_df)
        else:
            self.totals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            "customer_id",
            "total_orders",
            F.col("total_revenue").alias("total_spent"),
            average_check(),
            "first_sale",
            "last_sale",
            "country",
        )
