"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import table
from tillstar.analytics import sketches
from tillstar.sources.stores import read_input
from tillstar.warehouse.star import fact_sales


@pytest.fixture(scope="module", params=["crowded", "awkward", "empty"])
def raw(request, spark, awkward_dir):
    if request.param == "empty":
        return table(spark, [])
    if request.param == "awkward":
        return read_input(spark, awkward_dir, "raw_sales")
    # Cardinality far exceeds sketch capacity. Product -1 is in exactly 0.5% of rows, -2 in 0.39%.
    return spark.range(0, 200_000, numPartitions=8).selectExpr(
        "pmod(xxhash64(id), 60000) AS sale_customer_id",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 ELSE id END AS sale_product_id",
        "1L AS sale_seller_id",
        "1 AS sale_quantity",
        "date_add(DATE '2021-10-01', int(id % 181)) AS sale_date",
        "CAST(pmod(hash(id), 9999999) / 100 - 50 AS decimal(10,2)) AS sale_total_price",
        "IF(id % 3 = 0, NULL, 'north') AS store_country",
        "IF(id % 7 = 0, NULL, 'main') AS store_name",
    )


def test_estimates_distinct_buyers_from_merged_sketches(raw):
    order_counts, buyers = Counter(), defaultdict(set)
    sales_df = fact_sales(raw, ["store_country"]).select(
        "store_country", "full_date", "customer_id"
    )
    for country, day, customer in sales_df.collect():
        periods = {
            "month": (day.year, day.month),
            "year": (day.year, None),
            "all": (None, None),
        }
        for level, period in periods.items():
            order_counts[level, country, *period] += 1
            buyers[level, country, *period].add(customer)

    even_days_df, odd_days_df = (
        sketches.build_monthly_buyer_sketches(
            raw.where(f"day(sale_date) % 2 = {parity}")
        )
        for parity in (0, 1)
    )
    estimates = sketches.estimate_distinct_buyers(
        even_days_df.union(odd_days_df)
    ).collect()
    assert {row[:4]: row.total_orders for row in estimates} == order_counts
    for row in estimates:
        assert row.buyers == pytest.approx(len(buyers[row[:4]]), rel=0.05, abs=2)


def test_order_value_quantiles_are_within_rank_tolerance(raw):
    amounts_by_store = defaultdict(list)
    priced_df = raw.select("store_name", "sale_total_price").dropna(
        subset="sale_total_price"
    )
    for store, amount in priced_df.orderBy("sale_total_price").collect():
        amounts_by_store[store].append(amount)

    estimates = sketches.estimate_order_value_quantiles(raw).collect()
    order_counts = {store: len(amounts) for store, amounts in amounts_by_store.items()}
    assert {row.store_name: row.checks for row in estimates} == order_counts
    for row in estimates:
        for name, quantile in sketches.ORDER_VALUE_QUANTILES.items():
            min_rank = bisect_left(amounts_by_store[row.store_name], row[name]) + 1
            max_rank = bisect_right(amounts_by_store[row.store_name], row[name])
            tolerance = 0.002 * row.checks + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.checks
                <= max_rank + tolerance
            )


def test_frequent_products_are_within_error_bounds(raw):
    exact_counts = Counter(
        product for (product,) in raw.select("sale_product_id").dropna().collect()
    )
    total = exact_counts.total()
    estimates = sketches.find_frequent_products(raw).collect()

    assert {row.product_id for row in estimates} >= {
        p for p in exact_counts if exact_counts[p] >= 0.005 * total
    }
    for product, estimate, total_lines in estimates:
        assert total_lines == total and exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total
