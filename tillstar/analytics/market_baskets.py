"""Market basket analysis. A basket is one customer's purchases from one seller on one day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.baskets import Baskets
from tillstar.operators.centrality import basket_page_rank
from tillstar.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillstar.operators.joins import skew_join


def build_baskets(fact: DataFrame) -> Baskets:
    """Group the fact table's products into baskets by customer, seller and date."""
    basket_key = (
        "concat_ws('/', customer_id, seller_id, unix_date(full_date)) AS basket"
    )
    return Baskets(fact.selectExpr(basket_key, "product_id AS item"))


def compute_pair_lift(fact: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least ``min_baskets`` baskets."""
    baskets = build_baskets(fact)
    pairs = find_frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    for side in "ab":
        counts = baskets.baskets_per_item().toDF(f"product_{side}", f"baskets_{side}")
        pairs = skew_join(pairs, counts, [f"product_{side}"])
    lift = f"double(pair_baskets) * {baskets.sizes.count()} / (double(baskets_a) * baskets_b)"
    return pairs.withColumn("lift", F.expr(lift))


def find_frequent_product_sets(
    fact: DataFrame, min_baskets: int = 3, min_size: int = 3
) -> DataFrame:
    """Find itemsets of ``min_size`` or more products in at least ``min_baskets`` baskets."""
    return find_frequent_itemsets(
        build_baskets(fact), min_baskets, min_size
    ).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "baskets",
    )


def compute_copurchase_rank(
    fact: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    ranks = basket_page_rank(build_baskets(fact), iterations, damping)
    return ranks.withColumnRenamed("item", "product_id")
