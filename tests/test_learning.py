"""Tests that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, run_sql, sale, write_tables
from tillstar import sql
from tillstar.learning import queries
from tillstar.learning.forecast import category_revenue_forecast
from tillstar.queries import discover_queries
from tillstar.sources.stores import FileStore, read_input

MODELS = discover_queries("learning")


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_segments_are_compact_and_ordered_by_spend(spark, large_dir):
    segments_df = queries.customer_segments(spark, large_dir)
    assert_matches_sql(
        segments_df.drop("segment"), large_dir, sql.load_statement("buying_profiles")
    )

    customers = segments_df.toPandas()
    rfm_features = customers[["recency_days", "frequency", "monetary"]].astype(float)
    log_features = np.log1p(rfm_features.clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == list(range(5))
        and centroids.monetary.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.9
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.4 * (scaled_features**2).sum().sum()
    )


def test_forecast_actuals_and_baseline_match_sql(spark, large_dir):
    basis_df = queries.category_revenue_forecast(spark, large_dir).drop(
        "forecast_revenue"
    )
    assert_matches_sql(basis_df, large_dir, sql.load_statement("forecast_basis"))


@pytest.mark.parametrize(
    "lost",
    [
        "false",
        "trunc(sale_date, 'month') = '2023-02-01'",
        "trunc(sale_date, 'month') = '2022-11-01' AND day(sale_date) > 1",
        "month(sale_date) = 2",
    ],
    ids=["whole", "a month missing", "a thin month", "closed every February"],
)
def test_forecast_beats_monthly_mean_baseline(spark, large_dir, lost):
    raw_df = read_input(spark, large_dir, "raw_sales").where(f"NOT ({lost})")
    forecasts = category_revenue_forecast(raw_df, date(2023, 10, 1)).toPandas()
    errors = forecasts[["forecast_revenue", "baseline_revenue"]].sub(
        forecasts.actual_revenue.astype(float), axis=0
    )
    assert (
        errors.forecast_revenue.abs().sum() <= 0.8 * errors.baseline_revenue.abs().sum()
    )


def test_forecast_recovers_exact_trend_and_seasonality(spark, tmp_path):
    sales = [
        sale(day=date(year, month, 1), total=month * 2 ** (year - 2021))
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path, raw_sales=[*sales, sale(day="2012-01-01", total=999)]
    )
    forecast_df = queries.category_revenue_forecast(
        spark, data_dir, start=date(2024, 1, 1)
    )
    predicted = {row.month: row.forecast_revenue for row in forecast_df.collect()}
    assert predicted == pytest.approx({1: 8, 2: 16, 3: 24})


def test_repurchase_probabilities_meet_auc_threshold(spark, large_dir):
    scored_df = queries.customer_return_model(spark, large_dir)
    assert_matches_sql(
        scored_df.drop("probability"), large_dir, sql.load_statement("return_outcomes")
    )
    customers = scored_df.toPandas()
    num_returned = customers.returned.sum()
    num_churned = (~customers.returned).sum()
    rank_sum = customers.probability.rank()[customers.returned].sum()
    roc_auc = (rank_sum - num_returned * (num_returned + 1) / 2) / (
        num_returned * num_churned
    )
    assert customers.probability.between(0, 1).all() and roc_auc >= 0.68


def get_purchases(data_dir, condition) -> set[tuple[int, int]]:
    statement = sql.expand_subqueries(
        "SELECT customer_id, product_id FROM {{fact_sales}} WHERE " + condition
    )
    return set(run_sql(data_dir, statement).fetchall())


def get_validated_recommendations(spark, data_dir) -> set[tuple[int, int]]:
    history = get_purchases(data_dir, "full_date < '2023-07-01'")
    catalog = {product for _, product in history}
    purchase_counts = Counter(c for c, _ in history)
    rows_by_customer = defaultdict(list)
    for row in (
        queries.product_recommendations(spark, data_dir).orderBy("choice").collect()
    ):
        rows_by_customer[row.customer_id].append(row)

    assert rows_by_customer.keys() <= purchase_counts.keys()
    for customer, count in purchase_counts.items():
        rows = rows_by_customer[customer]
        assert [row.choice for row in rows] == list(
            range(1, min(10, len(catalog) - count) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert len({row.product_id for row in rows} & catalog) == len(rows)
    recommended = {
        (customer, row.product_id)
        for customer in rows_by_customer
        for row in rows_by_customer[customer]
    }
    assert not recommended & history
    return recommended


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    history = get_purchases(large_dir, "full_date < '2023-07-01'")
    buyer_counts = Counter(product for _, product in history)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in history}
        for product in islice(
            (p for p in ranked_products if (customer, p) not in history), 10
        )
    }
    held_out = get_purchases(large_dir, "full_date >= '2023-07-01'")
    assert len(get_validated_recommendations(spark, large_dir) & held_out) >= 1.2 * len(
        baseline & held_out
    )


def test_recommends_all_unpurchased_products_when_few_remain(spark, tmp_path):
    purchases = {1: range(40), 2: range(37), 3: [0]}
    sales = [
        sale(customer, product)
        for customer in purchases
        for product in purchases[customer]
    ]
    recommended = get_validated_recommendations(
        spark, write_tables(tmp_path, raw_sales=sales)
    )
    assert {product for customer, product in recommended if customer == 2} == {
        37,
        38,
        39,
    }


def test_rating_predictions_beat_mean_baseline(spark, large_dir):
    predictions_df = queries.product_rating_model(spark, large_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_rating"),
        large_dir,
        sql.load_statement("rating_roles"),
    )
    products = predictions_df.toPandas().astype({"rating": float})
    train, test = (products[products.role == role] for role in ("train", "test"))

    assert products.predicted_rating.between(
        train.rating.min(), train.rating.max()
    ).all()
    error = np.linalg.norm(test.predicted_rating - test.rating)
    assert error <= 0.9 * np.linalg.norm(train.rating.mean() - test.rating)


@pytest.mark.parametrize(
    ("name", "held_out", "keys"),
    [
        (
            "category_revenue_forecast",
            "sale_date >= '2023-10-01'",
            ["category", "month"],
        ),
        ("customer_return_model", "sale_date >= '2023-07-01'", ["customer_id"]),
        (
            "product_recommendations",
            "sale_date >= '2023-07-01'",
            ["customer_id", "product_id"],
        ),
        ("product_rating_model", "sale_product_id % 5 = 0", ["product_id"]),
    ],
)
def test_held_out_rows_do_not_affect_predictions(
    spark, data_root, tmp_path, name, held_out, keys
):
    def collect_predictions(data_dir):
        result_df = MODELS[name](spark, str(data_dir))
        if name == "product_rating_model":
            result_df = result_df.where("product_id % 5 <> 0")
        return {tuple(row[key] for key in keys): row[-1] for row in result_df.collect()}

    raw_df = read_input(spark, str(data_root / "sf0.01"), "raw_sales")
    FileStore(spark, str(tmp_path)).replace(
        "raw_sales", raw_df.where(~F.expr(held_out))
    )
    assert collect_predictions(tmp_path) == pytest.approx(
        collect_predictions(data_root / "sf0.01"), rel=1e-9
    )


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("data", ["awkward", "one line", "empty"])
def test_predictions_are_finite(spark, awkward_dir, tmp_path, name, data):
    sales = [sale(product_rating="4.0")] if data == "one line" else []
    data_dir = (
        awkward_dir if data == "awkward" else write_tables(tmp_path, raw_sales=sales)
    )
    predictions = [row[-1] for row in MODELS[name](spark, data_dir).collect()]
    all_products_purchased = (name, data) == ("product_recommendations", "one line")
    assert bool(predictions) == (data != "empty" and not all_products_purchased)
    assert all(map(math.isfinite, predictions))


def test_rating_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_sales=[sale(product=5, product_rating="4.0"), sale()]
    )
    predictions = queries.product_rating_model(spark, data_dir).collect()
    assert {row.role: row.predicted_rating for row in predictions} == {
        "test": None,
        "unrated": None,
    }
