"""Product analytics: seasonality, rankings, as-of prices, revenue bridge and stock cover."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.keys import min_struct
from tillstar.functions.measures import safe_divide, total, sum_or_zero
from tillstar.operators.joins import skew_join
from tillstar.operators.ranking import top_n_per_group, add_exclusive_running_totals
from tillstar.schemas import TOTAL_TYPE
from tillstar.warehouse.star import fact_sales

_MONTHS = range(1, 13)


def get_sales_with_category(raw: DataFrame) -> DataFrame:
    """Return the fact rows, each with the ``category`` from its source row."""
    return fact_sales(raw, keep=["product_category AS category"])


def compute_category_seasonality(raw: DataFrame) -> DataFrame:
    """Compute each category's revenue and seasonal index for all 12 months, pooled across years."""
    monthly_revenue = (
        get_sales_with_category(raw)
        .groupBy("category", F.month("full_date").alias("month"))
        .agg(sum_or_zero("total_price").alias("revenue"))
    )
    categories = monthly_revenue.groupBy("category").agg(
        F.expr("map_from_entries(collect_list(struct(month, revenue))) AS by_month"),
        F.sum("revenue").alias("all_months"),
    )
    revenue = F.zeroifnull(F.col("by_month")[F.col("month")]).cast(TOTAL_TYPE)
    return categories.withColumn("month", F.explode(F.lit(list(_MONTHS)))).select(
        "category",
        "month",
        revenue.alias("total_revenue"),
        safe_divide(revenue * len(_MONTHS), "all_months").alias("seasonal_index"),
    )


def get_top_products_per_category_quarter(raw: DataFrame, count: int = 3) -> DataFrame:
    """Return the top products by units sold per category and quarter; ties go to the lower id."""
    group_cols = ["year", "quarter", "category"]
    products = (
        get_sales_with_category(raw)
        .withColumns({"year": F.year("full_date"), "quarter": F.quarter("full_date")})
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("quantity").alias("total_sold"),
            total("total_price").alias("total_revenue"),
        )
    )
    order_by = [F.desc("total_sold"), F.asc("product_id")]
    return top_n_per_group(products, group_cols, order_by, count, "sales_rank").select(
        *group_cols, "sales_rank", "product_id", "total_sold", "total_revenue"
    )


def assign_abc_classes(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    A product is "A" if the cumulative revenue of higher-ranked products is below ``a_percent`` of
    all positive revenue, "B" if it is below ``b_percent``, and "C" otherwise.
    """
    products = fact.groupBy("product_id").agg(
        sum_or_zero("total_price").alias("total_revenue")
    )
    positive_revenue = F.greatest("total_revenue", F.lit(0))
    order_by = [F.desc("total_revenue"), F.asc("product_id")]
    ranked = add_exclusive_running_totals(
        products, [], order_by, {"ahead": F.lit(1), "earned_before": positive_revenue}
    )
    return ranked.withColumn(
        "all_earned", ranked.agg(total(positive_revenue)).scalar()
    ).selectExpr(
        "product_id",
        "total_revenue",
        "ahead + 1 AS revenue_rank",
        f"CAST(earned_before AS {TOTAL_TYPE}) AS revenue_before",
        f"""CASE WHEN 100 * earned_before < {a_percent} * all_earned THEN 'A'
                 WHEN 100 * earned_before < {b_percent} * all_earned THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def join_price_as_of(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Join each sale to the latest list price on or before its date, and compute the discount.

    Prices are forward-filled over one row per product and day, then attached with an equi-join.
    A range join would compare every sale of a popular product with all of its prices.
    """
    join_keys = ["product_id", "full_date"]
    observed_prices = raw.selectExpr(
        "sale_product_id AS product_id",
        "sale_date AS full_date",
        "product_price AS price",
    ).dropna()
    daily_prices = (
        observed_prices.unionByName(fact.select(join_keys), allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(
            F.max("price").alias("price"),
            F.bool_or(F.isnull("price")).alias("is_in_fact"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("full_date")
    price_date = F.when(F.col("price").isNotNull(), F.col("full_date"))
    filled_prices = daily_prices.select(
        *join_keys,
        "is_in_fact",
        F.max(price_date).over(product_window).alias("price_date"),
        F.last("price", ignorenulls=True).over(product_window).alias("list_price"),
    )
    return skew_join(
        fact, filled_prices.where("is_in_fact"), join_keys, "left"
    ).selectExpr(
        "customer_id",
        "product_id",
        "seller_id",
        "full_date",
        "quantity",
        "total_price",
        "price_date",
        "list_price",
        "list_price * quantity - total_price AS discount",
    )


def compute_revenue_bridge(raw: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and range.

    For a product with positive units in both years, ``volume_effect`` is the change in units
    times the prior year's average price, and ``price_effect`` is the remaining change.
    ``range_effect`` covers all other products, such as new or discontinued ones. The three sum to
    ``total_revenue - prev_revenue``. A year is included only if the chain had sales in both it and
    the prior year; a category missing from either year has a revenue of 0 for that year.
    """
    product_keys = ["category", "product_id"]
    yearly_sales = (
        get_sales_with_category(raw)
        .groupBy(*product_keys, F.year("full_date").alias("sold_in"))
        .agg(
            F.sum("quantity").alias("units"),
            sum_or_zero("total_price").alias("revenue"),
        )
    )
    is_current = F.col("year") == F.col("sold_in")
    year_over_year = (
        yearly_sales.withColumn(
            "year", F.explode(F.array("sold_in", F.col("sold_in") + 1))
        )
        .groupBy(*product_keys, "year")
        .agg(
            *(
                F.max(F.when(condition, F.col(name))).alias(prefix + name)
                for prefix, condition in (("", is_current), ("prev_", ~is_current))
                for name in ("units", "revenue")
            )
        )
    )

    sold_in_both_years = F.expr("units > 0 AND prev_units > 0")
    revenue_change = F.zeroifnull("revenue") - F.zeroifnull("prev_revenue")
    product_volume_effect = safe_divide("prev_revenue", "prev_units") * (
        F.col("units") - F.col("prev_units")
    )
    volume_effect = F.sum(
        F.when(sold_in_both_years, product_volume_effect).otherwise(0)
    )
    like_for_like_change = sum_or_zero(F.when(sold_in_both_years, revenue_change))
    year_window = Window.partitionBy("year")
    product_counts = (
        F.sum(F.count(name)).over(year_window) for name in ("prev_revenue", "revenue")
    )
    return (
        year_over_year.groupBy("category", "year")
        .agg(
            sum_or_zero("prev_revenue").alias("prev_revenue"),
            volume_effect.alias("volume_effect"),
            (like_for_like_change - volume_effect).alias("price_effect"),
            (total(revenue_change) - like_for_like_change)
            .cast(TOTAL_TYPE)
            .alias("range_effect"),
            sum_or_zero("revenue").alias("total_revenue"),
            (F.least(*product_counts) > 0).alias("chain_traded"),
        )
        .where("chain_traded")
        .drop("chain_traded")
    )


def compute_stock_cover(raw: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Estimate each product's days of cover from its sales rate in the ``days`` before ``as_of``.

    Stock and expiry date come from the product's latest sale line with a non-null stock. Same-day
    ties are broken by the lowest stock, then the earliest non-null expiry date.
    ``days_of_cover`` is null for a product that has stopped selling. ``units_at_risk`` is the
    stock projected to remain unsold at expiry.
    """
    age_days = F.datediff(F.lit(as_of), "sale_date")
    sales = raw.where(
        F.isnotnull("sale_product_id") & (F.col("sale_date") < as_of)
    ).select(
        F.col("sale_product_id").alias("product_id"),
        F.when(F.isnotnull("product_quantity"), age_days).alias("count_age"),
        F.col("product_quantity").alias("stock"),
        F.col("product_expiry_date").alias("expiry_date"),
        F.when(age_days <= days, F.col("sale_quantity")).alias("recent_units"),
    )
    products = sales.groupBy("product_id").agg(
        min_struct(["count_age", "stock", "expiry_date"]).alias("latest"),
        (F.greatest(F.sum("recent_units"), F.lit(0)) / days).alias("units_per_day"),
    )
    inventory = products.select(
        "product_id", "latest.stock", "latest.expiry_date", "units_per_day"
    )

    days_to_expiry = F.greatest(F.datediff("expiry_date", F.lit(as_of)), F.lit(0))
    unsold_units = F.greatest(
        F.col("stock") - F.col("units_per_day") * days_to_expiry, F.lit(0.0)
    )
    return inventory.where("stock IS NOT NULL").withColumns(
        {
            "days_of_cover": safe_divide("stock", "units_per_day"),
            "units_at_risk": F.when(F.isnotnull("expiry_date"), unsold_units),
        }
    )
