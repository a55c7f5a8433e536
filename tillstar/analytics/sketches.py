"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.warehouse.star import fact_sales

# 2**13 HyperLogLog registers: about 4 KB per sketch and a standard error near 1.1%.
_HLL_LG_CONFIG_K = 13

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most about 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# With this many counters, a product's count error is below 0.03% of all lines.
_MAX_TRACKED_PRODUCTS = 10_000
_NUM_MERGE_TASKS = 256


def build_monthly_buyer_sketches(raw: DataFrame) -> DataFrame:
    """Build an HLL sketch of buyers and an exact order count per store country and month."""
    monthly_sales = fact_sales(raw, keep=["store_country"]).groupBy(
        "store_country",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
    )
    return monthly_sales.agg(
        F.count("*").alias("total_orders"),
        F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyer_sketch"),
    )


def estimate_distinct_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each country's monthly, yearly and all-time distinct buyers from monthly sketches.

    Sketches for the same month are merged too, so incremental loads only need to append new ones.
    """
    group_cols = ["store_country", "year", "month"]
    periods = monthly_sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.expr(
            "elt(1 + grouping(year) + grouping(month), 'month', 'year', 'all') AS level"
        ),
        F.sum("total_orders").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
    )
    return periods.select("level", *group_cols, "total_orders", "buyers")


def estimate_order_value_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate each store's p50, p90 and p99 order value. Every estimate is an observed amount."""
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    stores = (
        raw.where("sale_total_price IS NOT NULL")
        .groupBy("store_name")
        .agg(
            F.count("*").alias("checks"),
            F.percentile_approx(
                "sale_total_price", probabilities, _QUANTILE_ACCURACY
            ).alias("amounts"),
        )
    )
    quantile_exprs = (
        f"amounts[{index}] AS {name}"
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    )
    return stores.selectExpr("store_name", "checks", *quantile_exprs)


def find_frequent_products(
    raw: DataFrame, min_support: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Find heavy hitters in one pass: products on at least ``min_support`` of the sale lines.

    The reporting threshold is ``min_support - margin``. The margin exceeds the sketch's error, so
    there are no false negatives. Sketches are merged in two stages so that the final task does not
    receive one per input file.
    """
    threshold = min_support - margin
    partial_sketches = (
        raw.where("sale_product_id IS NOT NULL")
        .groupBy(F.spark_partition_id() % _NUM_MERGE_TASKS)
        .agg(
            F.count("*").alias("lines"),
            F.expr(
                f"approx_top_k_accumulate(sale_product_id, {_MAX_TRACKED_PRODUCTS}) AS sketch"
            ),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS})"
    # Spark cannot combine an empty set of sketches. Group by a constant so empty input has no rows.
    top_k = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("total_lines"),
        F.expr(f"approx_top_k_estimate({merge_expr}, {int(2 / threshold)}) AS leaders"),
    )
    candidates = top_k.selectExpr(
        "inline(leaders) AS (product_id, estimated_lines)", "total_lines"
    )
    return candidates.where(
        F.col("estimated_lines") >= threshold * F.col("total_lines")
    )
