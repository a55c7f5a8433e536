"""Detailed reports: full lists with no top-N limit, revenue shares and period comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import min_struct
from tillstar.functions.measures import (
    correlation,
    mean_amount,
    mean_rating,
    safe_divide,
    total,
)
from tillstar.reports.standard import average_check, sales_city
from tillstar.reports.totals import SalesTotals, sales_aggregates
from tillstar.schemas import TOTAL_TYPE
from tillstar.warehouse.star import PRODUCT


def period_comparison(sales: SalesTotals) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year changes.

    Each month is exploded to offsets of 0, 1 and 12 months, then grouped by target month. Unlike a
    lag window, this never skips a month without sales, and unlike a self-join it scans sales once.
    """
    month_offsets = {"month": 1, "year": 12}
    exploded = sales.by_month.withColumn(
        "distance", F.explode(F.lit([0, *month_offsets.values()]))
    )

    def get_lagged_value(offset: int, column: str = "total_revenue") -> Column:
        return F.max(F.when(F.col("distance") == offset, F.col(column)))

    columns = [
        get_lagged_value(0, name).alias(name)
        for name in ("year", "month", "total_revenue")
    ]
    for period, offset in month_offsets.items():
        previous = get_lagged_value(offset)
        change = (get_lagged_value(0) - previous).cast(TOTAL_TYPE)
        columns += [
            previous.alias(f"prev_{period}_revenue"),
            change.alias(f"{period}_change"),
            safe_divide(change * 100, previous).alias(f"{period}_change_pct"),
        ]
    months = exploded.groupBy(F.expr("year * 12 + month + distance AS receiver")).agg(
        *columns
    )
    return months.where("year IS NOT NULL").drop("receiver")


def rating_volume_correlation(sales: SalesTotals) -> DataFrame:
    """Return the correlation between rating and units sold, with one data point per product id."""
    products = PRODUCT.one_per_id(sales.star["dim_product"], up_to="rating")
    return products.join(sales.by_product, "product_id", "left").agg(
        F.count("*").alias("products"),
        correlation("rating", "total_sold").alias("correlation_coefficient"),
    )


def avg_check_each_customer(sales: SalesTotals) -> DataFrame:
    """Return the order count and average order value per customer id."""
    customers = sales.star["fact_sales"].groupBy("customer_id").agg(*sales_aggregates())
    return customers.select("customer_id", "total_orders", average_check())


def avg_check_each_store(sales: SalesTotals) -> DataFrame:
    """Return the order count and average order value per store name."""
    return sales.by_store.select("store_name", "total_orders", average_check())


def avg_price_each_supplier(sales: SalesTotals) -> DataFrame:
    """Return each supplier's mean price over its offers: distinct (product, list price) pairs."""
    offer_columns = ["sale_product_id", "product_price"]
    offers = (
        sales.raw.select("supplier_name", *offer_columns)
        .dropna(subset=offer_columns)
        .distinct()
    )
    return offers.groupBy("supplier_name").agg(
        F.count_distinct("sale_product_id").alias("products"),
        F.count("*").alias("offers"),
        mean_amount("product_price").alias("avg_price"),
    )


def sales_by_geo(sales: SalesTotals) -> DataFrame:
    """Return revenue and its share of the total, per city and per country.

    ``level`` distinguishes a country subtotal from a city that is null in the data.
    """
    cities = sales_city(sales)
    geo_columns = ["store_country", "store_city"]
    geo_totals = cities.groupingSets(
        [geo_columns, ["store_country"]], *geo_columns
    ).agg(
        F.expr("IF(grouping(store_city) = 1, 'country', 'city') AS level"),
        total("total_revenue").alias("total_revenue"),
    )
    share = safe_divide("total_revenue", cities.agg(F.sum("total_revenue")).scalar())
    return geo_totals.select(
        "level", *geo_columns, "total_revenue", share.alias("revenue_share")
    )


def rating_each_product(sales: SalesTotals) -> DataFrame:
    """Return each product id's canonical rating and reviews, and its mean rating over versions."""
    products = (
        sales.star["dim_product"]
        .groupBy("product_id")
        .agg(
            min_struct(PRODUCT.attributes).alias("chosen"),
            F.count("*").alias("versions"),
            mean_rating("rating").alias("avg_rating"),
        )
    )
    return products.select(
        "product_id",
        "chosen.name",
        "chosen.rating",
        "chosen.reviews",
        "versions",
        "avg_rating",
    )
