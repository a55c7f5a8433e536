"""The eighteen standard reports.

Reports group by name, so entities with the same name are merged and nulls form their own group.
An "order" or "check" is one sale line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import mean_from_totals, correlation, total
from tillstar.operators.ranking import top_n
from tillstar.reports.totals import SalesTotals


def average_check(alias: str = "avg_check") -> Column:
    """Compute the average order value from a row of sales aggregates."""
    return mean_from_totals("total_revenue", "priced_orders").alias(alias)


def top_products(sales: SalesTotals, count: int = 10) -> DataFrame:
    """Return the top product names by units sold."""
    units = (
        sales.by_product_version()
        .groupBy("name")
        .agg(F.sum("total_sold").alias("total_sold"))
    )
    return top_n(units, "total_sold", count)


def revenue_by_category(sales: SalesTotals) -> DataFrame:
    """Return revenue per product category."""
    categories = sales.by_product_version().groupBy("category")
    return categories.agg(total("total_revenue").alias("total_revenue"))


def product_rating(sales: SalesTotals) -> DataFrame:
    """Return the mean rating and total reviews per product name."""
    return sales.by_product_name


def top_customers(sales: SalesTotals, count: int = 10) -> DataFrame:
    """Return the top customer names by total spend."""
    total_spent = F.col("total_revenue").alias("total_spent")
    customers = sales.by_customer_name.select("first_name", "last_name", total_spent)
    return top_n(customers, "total_spent", count)


def customers_country(sales: SalesTotals) -> DataFrame:
    """Return the number of customer versions per country."""
    return (
        sales.star["dim_customer"]
        .groupBy("country")
        .agg(F.count("*").alias("customer_count"))
    )


def avg_check_cust(sales: SalesTotals, count: int = 50) -> DataFrame:
    """Return the top customer names by average order value."""
    customer_averages = sales.by_customer_name.select(
        "first_name", "last_name", average_check()
    )
    return top_n(customer_averages, "avg_check", count)


def monthly_sales(sales: SalesTotals) -> DataFrame:
    """Return revenue and order count per calendar month."""
    return sales.by_month.select("year", "month", "total_revenue", "total_orders")


def yearly_sales(sales: SalesTotals) -> DataFrame:
    """Return revenue and order count per calendar year."""
    return sales.by_month.groupBy("year").agg(
        total("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
    )


def avg_monthly(sales: SalesTotals) -> DataFrame:
    """Return the average order value per calendar month."""
    return sales.by_month.select("year", "month", average_check("avg_order_value"))


def top_stores(sales: SalesTotals, count: int = 5) -> DataFrame:
    """Return the top store names by revenue."""
    return top_n(
        sales.by_store.select("store_name", "total_revenue"), "total_revenue", count
    )


def sales_city(sales: SalesTotals) -> DataFrame:
    """Return revenue per store city and country."""
    return sales.revenue_by("store_city", "store_country")


def avg_check_store(sales: SalesTotals, count: int = 20) -> DataFrame:
    """Return the top store names by average order value."""
    return top_n(
        sales.by_store.select("store_name", average_check()), "avg_check", count
    )


def top_suppliers(sales: SalesTotals, count: int = 5) -> DataFrame:
    """Return the top supplier names by revenue."""
    return top_n(
        sales.by_supplier.select("supplier_name", "total_revenue"),
        "total_revenue",
        count,
    )


def avg_price_supp(sales: SalesTotals, count: int = 20) -> DataFrame:
    """Return the top supplier names by mean list price over their sale lines."""
    return top_n(
        sales.by_supplier.select("supplier_name", "avg_price"), "avg_price", count
    )


def supplier_country(sales: SalesTotals) -> DataFrame:
    """Return revenue per supplier country."""
    return sales.revenue_by("supplier_country")


def high_low_rating(sales: SalesTotals) -> DataFrame:
    """Return every product version with the highest or lowest rating.

    If the two ratings are equal, all returned rows are labeled "highest".
    """
    products = sales.star["dim_product"]
    extremes = products.selectExpr(
        "struct(min(rating) AS lowest, max(rating) AS highest)"
    )
    return (
        products.select("name", "rating", extremes.scalar().alias("extremes"))
        .where("rating IN (extremes.lowest, extremes.highest)")
        .selectExpr(
            "name",
            "rating",
            "IF(rating = extremes.highest, 'highest', 'lowest') AS rating_type",
        )
    )


def rating_correlation(sales: SalesTotals) -> DataFrame:
    """Return the correlation between rating and review count over all product versions."""
    coefficient = correlation("rating", "reviews").alias("correlation_coefficient")
    return sales.star["dim_product"].agg(coefficient)


def most_reviewed(sales: SalesTotals, count: int = 20) -> DataFrame:
    """Return the top product names by review count."""
    return top_n(
        sales.by_product_name.select("name", "total_reviews"), "total_reviews", count
    )
