"""Entry points that run each analysis on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import (
    cube,
    customers,
    market_baskets,
    performance,
    products,
    sketches,
)
from tillstar.sources.stores import read_input, create_scratch_store
from tillstar.warehouse.star import Star, fact_sales


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_sales")


def _load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_sales(_raw(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, scoring_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.compute_rfm_scores(_load_fact_sales(spark, data_dir), scoring_date)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase cohort."""
    return customers.compute_cohort_retention(_load_fact_sales(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its resolved person id and that person's total spend."""
    return customers.resolve_customer_identities(_raw(spark, data_dir))


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue by calendar month, relative to its monthly average."""
    return products.compute_category_seasonality(_raw(spark, data_dir))


def top_products_per_category_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per category and quarter."""
    return products.get_top_products_per_category_quarter(_raw(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class: the first 80% of revenue, the next 15% or the rest."""
    return products.assign_abc_classes(_load_fact_sales(spark, data_dir))


def fact_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sale with the list price as of its date, and its discount."""
    return products.join_price_as_of(
        read_input(spark, data_dir, "stored_fact"), _raw(spark, data_dir)
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's year-over-year revenue change as volume, price and range effects."""
    return products.compute_revenue_bridge(_raw(spark, data_dir))


def product_stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 1)
) -> DataFrame:
    """Return each product's days of stock cover and the units projected to expire unsold."""
    return products.compute_stock_cover(_raw(spark, data_dir), as_of)


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with rolling and year-to-date totals."""
    return performance.compute_store_daily_trend(_raw(spark, data_dir))


def store_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's yearly revenue, growth and rank."""
    return performance.compute_store_yearly_growth(_raw(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's revenue, orders, customers and rank within their country."""
    return performance.compute_seller_performance(
        Star.derived_from(_raw(spark, data_dir))
    )


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier concentration metrics for each category."""
    return performance.compute_supplier_concentration(_raw(spark, data_dir))


def supplier_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier refund rates, flagging those significantly above the chain-wide rate."""
    return performance.compute_supplier_refund_rates(_raw(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales cube over year, category, customer country and supplier country."""
    return cube.build_sales_cube(_raw(spark, data_dir))


def product_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs and their lift."""
    return market_baskets.compute_pair_lift(_load_fact_sales(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three or more products."""
    return market_baskets.find_frequent_product_sets(_load_fact_sales(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return market_baskets.compute_copurchase_rank(_load_fact_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per store country and period from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_buyer_sketches(_raw(spark, data_dir))
    stored_sketches = create_scratch_store(spark, "summaries").replace(
        "buyer_summaries", monthly_sketches
    )
    return sketches.estimate_distinct_buyers(stored_sketches)


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's p50, p90 and p99 order value."""
    return sketches.estimate_order_value_quantiles(_raw(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 0.5% of sale lines."""
    return sketches.find_frequent_products(_raw(spark, data_dir))
