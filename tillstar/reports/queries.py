"""Standalone report queries that read ``raw_sales`` from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import detailed, standard
from tillstar.reports.totals import SalesTotals
from tillstar.sources.stores import read_input


def _load_sales_totals(spark: SparkSession, data_dir: str) -> SalesTotals:
    return SalesTotals.of(read_input(spark, data_dir, "raw_sales"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product names by units sold."""
    return standard.top_products(_load_sales_totals(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category."""
    return standard.revenue_by_category(_load_sales_totals(spark, data_dir))


def product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and total reviews per product name."""
    return standard.product_rating(_load_sales_totals(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customer names by total spend."""
    return standard.top_customers(_load_sales_totals(spark, data_dir))


def customers_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customer versions per country."""
    return standard.customers_country(_load_sales_totals(spark, data_dir))


def avg_check_cust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customer names by average order value."""
    return standard.avg_check_cust(_load_sales_totals(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per month."""
    return standard.monthly_sales(_load_sales_totals(spark, data_dir))


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per year."""
    return standard.yearly_sales(_load_sales_totals(spark, data_dir))


def avg_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per month."""
    return standard.avg_monthly(_load_sales_totals(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 store names by revenue."""
    return standard.top_stores(_load_sales_totals(spark, data_dir))


def sales_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store city and country."""
    return standard.sales_city(_load_sales_totals(spark, data_dir))


def avg_check_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 store names by average order value."""
    return standard.avg_check_store(_load_sales_totals(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 supplier names by revenue."""
    return standard.top_suppliers(_load_sales_totals(spark, data_dir))


def avg_price_supp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 supplier names by mean price per sale line."""
    return standard.avg_price_supp(_load_sales_totals(spark, data_dir))


def supplier_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per supplier country."""
    return standard.supplier_country(_load_sales_totals(spark, data_dir))


def high_low_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the highest and the lowest rating."""
    return standard.high_low_rating(_load_sales_totals(spark, data_dir))


def rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between rating and review count."""
    return standard.rating_correlation(_load_sales_totals(spark, data_dir))


def most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product names by review count."""
    return standard.most_reviewed(_load_sales_totals(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year changes."""
    return detailed.period_comparison(_load_sales_totals(spark, data_dir))


def rating_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between rating and units sold."""
    return detailed.rating_volume_correlation(_load_sales_totals(spark, data_dir))


def avg_check_each_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer id."""
    return detailed.avg_check_each_customer(_load_sales_totals(spark, data_dir))


def avg_check_each_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per store name."""
    return detailed.avg_check_each_store(_load_sales_totals(spark, data_dir))


def avg_price_each_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's mean price, unweighted by sales."""
    return detailed.avg_price_each_supplier(_load_sales_totals(spark, data_dir))


def sales_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and its share of the total, per city and per country."""
    return detailed.sales_by_geo(_load_sales_totals(spark, data_dir))


def rating_each_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and review count per product id."""
    return detailed.rating_each_product(_load_sales_totals(spark, data_dir))
