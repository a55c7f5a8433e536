"""Queries that train the models on the ``raw_sales`` table in a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.learning import forecast, ratings, recommendations, returning, segments
from tillstar.sources.stores import read_input
from tillstar.warehouse.queries import dedup_dim_product, fact_sales


def customer_segments(
    spark: SparkSession, data_dir: str, scoring_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Cluster customers into five segments by buying behaviour."""
    return segments.segment_customers(fact_sales(spark, data_dir), scoring_date)


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 10, 1)
) -> DataFrame:
    """Return three months of forecast and actual revenue for each category."""
    return forecast.category_revenue_forecast(
        read_input(spark, data_dir, "raw_sales"), start
    )


def customer_return_model(
    spark: SparkSession, data_dir: str, scoring_date: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the probability that each customer buys again within six months."""
    return returning.predict_repurchase_probabilities(
        fact_sales(spark, data_dir), scoring_date
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2023, 7, 1)
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet bought."""
    return recommendations.recommend_products(fact_sales(spark, data_dir), cutoff_date)


def product_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's rating from its attributes."""
    return ratings.estimate_ratings(dedup_dim_product(spark, data_dir))
