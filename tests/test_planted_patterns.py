"""Tests that each model recovers a known pattern from synthetic sales mixed with edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import pytest

from tests.support import sale, table
from tillstar.learning import recommendations
from tillstar.learning.ratings import estimate_ratings
from tillstar.learning.returning import predict_repurchase_probabilities
from tillstar.learning.segments import segment_customers
from tillstar.warehouse.star import PRODUCT, fact_sales

TODAY = date(2024, 1, 1)
EDGE_CASE_SALES = [
    sale(customer=None),
    sale(customer=0, day=None),
    sale(customer=0, day="2033-01-01", total="99999.00"),
]


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


def test_segmentation_recovers_five_customer_profiles(spark):
    # (recency in days, visit count, amount per visit), in ascending order of total spend.
    profiles = [
        (900, 1, None),
        (2, 1, "9.00"),
        (400, 30, "5.00"),
        (40, 1, "5000"),
        (2, 30, "900"),
    ]
    sales = [
        sale(
            10 * segment + member,
            day=days_ago(recency + member % 2 + visit),
            total=amount,
        )
        for segment, (recency, frequency, amount) in enumerate(profiles)
        for member in range(10)
        for visit in range(frequency)
    ]
    refund = sale(customer=1, day=days_ago(901), total="-5.00")
    fact_df = fact_sales(table(spark, [*sales, refund, *EDGE_CASE_SALES]))
    actual = {
        row.customer_id: row.segment
        for row in segment_customers(fact_df, TODAY).collect()
    }
    assert actual == {customer: customer // 10 for customer in range(50)}


def test_repurchase_model_separates_repeat_and_one_time_buyers(spark):
    repeat_sales = [
        sale(customer, day=days_ago(days), total=None)
        for customer in range(20)
        for days in range(customer - 60, 700, 45)
    ]
    one_time_sales = [
        sale(customer, day=days_ago(customer * 10)) for customer in range(20, 60)
    ]
    fact_df = fact_sales(table(spark, repeat_sales + one_time_sales + EDGE_CASE_SALES))
    predictions = predict_repurchase_probabilities(fact_df, TODAY).collect()
    assert {
        row.customer_id: (row.returned, row.probability > 0.5) for row in predictions
    } == {customer: (customer < 20, customer < 20) for customer in range(60)}


def test_predicts_brand_rating_for_held_out_and_unrated_products(spark):
    rating_by_brand = {"Good": "4.5", " good ": "4.5", "Poor": "1.5"}
    brand_by_product = dict(enumerate(list(rating_by_brand) * 40))
    sales = [
        sale(
            product=product, product_brand=brand, product_rating=rating_by_brand[brand]
        )
        for product, brand in brand_by_product.items()
    ]
    sales.append(sale(product=201, product_brand="POOR", product_price="-1.00"))
    sales.append(sale(product=202, product_brand="Unseen"))
    estimates = estimate_ratings(PRODUCT.versions(table(spark, sales))).collect()
    predicted = {row.product_id: row.predicted_rating for row in estimates}

    assert 1.5 < predicted.pop(202) < 4.5
    expected = {
        product: float(rating_by_brand[brand])
        for product, brand in brand_by_product.items()
    }
    assert predicted == pytest.approx(expected | {201: 1.5}, abs=0.2)


def test_recommendations_match_brute_force_scoring(spark, like_a_cluster):
    rng = random.Random(5)
    baskets = {
        (rng.randrange(25), day): {
            anchor_product,
            anchor_product ^ 1,
            rng.randrange(40),
        }
        for day in range(1, 90)
        for anchor_product in [int(40 * rng.random() ** 2)]
    }
    sales = [
        sale(customer, product, day=days_ago(day))
        for (customer, day), products in baskets.items()
        for product in products
    ]
    fact_df = fact_sales(table(spark, sales * 2 + EDGE_CASE_SALES))
    actual = defaultdict(list)
    for row in (
        recommendations.recommend_products(fact_df, TODAY, count=3)
        .orderBy("choice")
        .collect()
    ):
        actual[row.customer_id].append((row.product_id, row.score))

    expected_scores = score_unpurchased_products(baskets)
    assert actual.keys() == expected_scores.keys()
    for customer, recommended in actual.items():
        top_scores = pytest.approx(
            sorted(expected_scores[customer].values(), reverse=True)[:3]
        )
        assert [score for _, score in recommended] == top_scores
        assert [
            expected_scores[customer][product] for product, _ in recommended
        ] == top_scores


def score_unpurchased_products(baskets) -> dict[int, dict[int, float]]:
    products_by_customer = defaultdict(set)
    for (customer, _), products in baskets.items():
        products_by_customer[customer] |= products
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    basket_counts = Counter(
        product for products in baskets.values() for product in products
    )
    pair_counts = Counter(
        pair for products in baskets.values() for pair in permutations(products, 2)
    )

    def get_rule_confidence(antecedent: int, consequent: int) -> float:
        confidence = pair_counts[antecedent, consequent] / (
            basket_counts[antecedent] + recommendations.PRIOR_BASKETS
        )
        has_min_support = (
            pair_counts[antecedent, consequent] >= recommendations.MIN_SHARED_BASKETS
        )
        return (
            confidence
            if has_min_support and confidence >= recommendations.MIN_CONFIDENCE
            else 0.0
        )

    def score_product(purchased: set[int], product: int) -> float:
        mean_confidence = sum(
            get_rule_confidence(antecedent, product) for antecedent in purchased
        ) / len(purchased)
        return (
            buyer_counts[product] / buyer_counts.total()
            + recommendations.RULE_WEIGHT * mean_confidence
        )

    return {
        customer: {
            product: score_product(purchased, product)
            for product in buyer_counts.keys() - purchased
        }
        for customer, purchased in products_by_customer.items()
    }
