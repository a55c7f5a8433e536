"""Product recommendations for each customer, based on popularity and association rules.

    score = the product's share of all purchases
            + RULE_WEIGHT x its rule confidence, averaged over the customer's purchased products

Association rules (A -> B) are mined from baskets that contain both products.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.market_baskets import build_baskets
from tillstar.operators.itemsets import find_frequent_pairs
from tillstar.operators.joins import skew_join
from tillstar.operators.ranking import top_n_per_group, add_exclusive_running_totals
from tillstar.operators.rows import repeat_rows, union_all
from tillstar.sources.scratch import materialize

RULE_WEIGHT = 0.5
MIN_SHARED_BASKETS = 2
MIN_CONFIDENCE = 0.02

# Smoothing term added to a product's basket count, so that chance co-occurrences with a rare
# product yield only low-confidence rules.
PRIOR_BASKETS = 10


def mine_association_rules(fact_df: DataFrame) -> DataFrame:
    """Mine rules from ``product_id`` to ``suggests``, each with a smoothed ``confidence``."""
    baskets = build_baskets(fact_df)
    directed_pairs_df = find_frequent_pairs(baskets, MIN_SHARED_BASKETS).selectExpr(
        "stack(2, item, partner, partner, item) AS (item, suggests)",
        "baskets AS shared",
    )
    rules_df = skew_join(
        directed_pairs_df, baskets.baskets_per_item(), ["item"]
    ).selectExpr(
        "item AS product_id",
        "suggests",
        f"shared / (baskets + {PRIOR_BASKETS}) AS confidence",
    )
    return rules_df.where(F.col("confidence") >= MIN_CONFIDENCE)


def recommend_products(
    fact_df: DataFrame, cutoff_date: date, count: int = 10
) -> DataFrame:
    """Return each customer's top ``count`` products that they had not bought before the cutoff.

    The result is exact without scoring the whole catalogue: a product that no rule suggests is
    ranked on popularity alone, so for a customer who has purchased n products it is enough to
    add the n + ``count`` most popular ones as candidates.
    """
    key_cols = ["customer_id", "product_id"]
    history_df = fact_df.where(F.col("full_date") < cutoff_date)
    owned_df = materialize(history_df.select(key_cols).distinct(), "owned-products")
    customers_df = owned_df.groupBy("customer_id").agg(
        F.count("*").alias("products_owned")
    )
    products_df = owned_df.groupBy("product_id").agg(F.count("*").alias("buyers"))

    popularity_order = [F.desc("buyers"), F.asc("product_id")]
    ranked_df = add_exclusive_running_totals(
        products_df, [], popularity_order, {"ahead": F.lit(1)}
    )
    rank_slots_df = repeat_rows(customers_df, F.col("products_owned") + count, "place")
    popular_df = skew_join(
        rank_slots_df,
        ranked_df.selectExpr("product_id", "ahead + 1 AS place"),
        ["place"],
    )
    rule_matches_df = skew_join(
        owned_df, mine_association_rules(history_df), ["product_id"]
    )

    candidate_inputs = [
        popular_df.select(key_cols),
        rule_matches_df.selectExpr(
            "customer_id", "suggests AS product_id", "confidence"
        ),
        owned_df.withColumn("is_owned", F.lit(True)),
    ]
    candidates_df = (
        union_all(candidate_inputs, fill_missing=True)
        .groupBy(key_cols)
        .agg(
            F.zeroifnull(F.sum("confidence")).alias("support"),
            F.count("is_owned").alias("owned"),
        )
        .where("owned = 0")
    )
    with_buyers_df = skew_join(candidates_df, products_df, ["product_id"])
    features_df = skew_join(with_buyers_df, customers_df, ["customer_id"])
    score = F.expr(
        f"buyers / {max(owned_df.count(), 1)} + {RULE_WEIGHT} * support / products_owned"
    )
    score_order = [F.desc("score"), F.asc("product_id")]
    recommendations_df = top_n_per_group(
        features_df.withColumn("score", score),
        ["customer_id"],
        score_order,
        count,
        "choice",
    )
    return recommendations_df.select("customer_id", "choice", "product_id", "score")
