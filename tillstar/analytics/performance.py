"""Performance metrics for stores, sellers and suppliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import safe_divide, total, sum_or_zero
from tillstar.operators.ranking import rank_within_groups
from tillstar.schemas import TOTAL_TYPE
from tillstar.warehouse.star import SELLER, Star


def compute_store_daily_trend(raw: DataFrame) -> DataFrame:
    """Compute each store's daily revenue with rolling 7-day, 28-day and year-to-date totals.

    Sales are pre-aggregated by day, so even the busiest store's window has one row per day.
    """
    daily_revenue = (
        raw.where("sale_date IS NOT NULL")
        .groupBy("store_name", "sale_date")
        .agg(sum_or_zero("sale_total_price").alias("day_revenue"))
    )
    store_window = Window.partitionBy("store_name").orderBy(F.unix_date("sale_date"))
    ytd_window = Window.partitionBy("store_name", F.year("sale_date")).orderBy(
        "sale_date"
    )
    windows = {
        "revenue_7d": store_window.rangeBetween(-6, 0),
        "revenue_28d": store_window.rangeBetween(-27, 0),
        "revenue_ytd": ytd_window,
    }
    return daily_revenue.withColumns(
        {
            name: F.sum("day_revenue").over(window).cast(TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def compute_store_yearly_growth(raw: DataFrame) -> DataFrame:
    """Compare each store's yearly revenue and rank with the previous calendar year."""
    yearly_revenue = (
        raw.where("sale_date IS NOT NULL")
        .groupBy("store_name", F.year("sale_date").alias("year"))
        .agg(sum_or_zero("sale_total_price").alias("total_revenue"))
    )
    ranked = rank_within_groups(
        yearly_revenue, ["year"], "total_revenue", "store_name", "revenue_rank"
    )
    prev_year_window = (
        Window.partitionBy("store_name").orderBy("year").rangeBetween(-1, -1)
    )
    year_over_year = ranked.withColumns(
        {
            "prev_revenue": F.max("total_revenue").over(prev_year_window),
            "prev_rank": F.max("revenue_rank").over(prev_year_window),
        }
    )
    growth = safe_divide(F.expr("100 * (total_revenue - prev_revenue)"), "prev_revenue")
    return year_over_year.withColumn("growth_pct", growth)


def compute_seller_performance(star: Star) -> DataFrame:
    """Compute each seller's revenue, orders, distinct customers and rank within their country.

    Name and country come from the dimension deduplicated by seller id, so each sale counts once.
    """
    sellers = SELLER.one_per_id(star["dim_seller"], up_to="country").drop("email")
    sales = (
        star["fact_sales"]
        .groupBy("seller_id")
        .agg(
            sum_or_zero("total_price").alias("total_revenue"),
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    seller_metrics = sellers.join(sales, "seller_id")
    return rank_within_groups(
        seller_metrics, ["country"], "total_revenue", "seller_id", "country_rank"
    )


def compute_supplier_concentration(raw: DataFrame) -> DataFrame:
    """Compute supplier concentration per category, over suppliers with positive revenue.

    ``concentration`` is the Herfindahl index, the sum of the suppliers' squared shares.
    """
    suppliers = (
        raw.where("supplier_name IS NOT NULL")
        .groupBy(F.col("product_category").alias("category"), "supplier_name")
        .agg(total("sale_total_price").alias("revenue"))
        .where("revenue > 0")
    )
    herfindahl = F.sum(F.pow("revenue", 2)) / F.pow(F.sum("revenue"), 2)
    return suppliers.groupBy("category").agg(
        F.count("*").alias("suppliers"),
        total("revenue").alias("total_revenue"),
        F.expr(
            "min_by(supplier_name, struct(-revenue, supplier_name)) AS top_supplier"
        ),
        safe_divide(F.max("revenue"), F.sum("revenue")).alias("top_share"),
        F.least(herfindahl, F.lit(1.0)).alias("concentration"),
    )


def compute_supplier_refund_rates(
    raw: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Compute each supplier's refund rate and flag high outliers.

    A refund is a line with a negative quantity. ``stands_out`` is true if refunds exceed the count
    expected at the chain-wide rate by more than ``z_threshold`` standard deviations.
    """
    is_refund = F.col("sale_quantity") < 0
    suppliers = (
        raw.where("sale_quantity IS NOT NULL")
        .groupBy("supplier_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_refund).alias("refunds"),
            sum_or_zero(F.when(is_refund, -F.col("sale_total_price"))).alias(
                "refunded"
            ),
        )
    )
    chain_rate = raw.agg(F.avg(is_refund.cast("int"))).scalar()
    expected_refunds = F.col("lines") * F.col("chain_rate")
    margin = z_threshold * F.sqrt(expected_refunds * (1 - F.col("chain_rate")))
    refund_rates = suppliers.withColumns(
        {"refund_rate": safe_divide("refunds", "lines"), "chain_rate": chain_rate}
    )
    return refund_rates.withColumn(
        "stands_out", F.col("refunds") > expected_refunds + margin
    )
