"""Queries that build the star schema tables from ``raw_sales`` in a Parquet data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.stores import read_input
from tillstar.warehouse import star


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct versions of each customer."""
    return star.CUSTOMER.versions(read_input(spark, data_dir, "raw_sales"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct versions of each product."""
    return star.PRODUCT.versions(read_input(spark, data_dir, "raw_sales"))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct versions of each seller."""
    return star.SELLER.versions(read_input(spark, data_dir, "raw_sales"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with one row per distinct sale date."""
    return star.dim_date(read_input(spark, data_dir, "raw_sales"))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale lines with non-null customer, product, seller and date keys."""
    return star.fact_sales(read_input(spark, data_dir, "raw_sales"))


def dedup_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products deterministically, keeping one entire version per product ID."""
    return star.PRODUCT.one_per_id(
        star.PRODUCT.sightings(read_input(spark, data_dir, "raw_sales"))
    )
