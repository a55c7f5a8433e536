"""Tests for sales analytics against hand-calculated expected values."""

import re
from collections import Counter
from datetime import date

from tests.support import planned, collect_row_counts, sale, table
from tillstar.analytics.cube import build_sales_cube
from tillstar.analytics.performance import compute_supplier_refund_rates
from tillstar.analytics.products import compute_revenue_bridge, compute_stock_cover


def test_revenue_bridge_reconciles_year_over_year_change(spark):
    sales = [
        (1, "2021-05-01", 10, "100.00"),
        (1, "2022-05-01", 12, "150.00"),
        (2, "2021-05-01", 1, "7.00"),
        (3, "2022-05-01", 1, "9.00"),
        (3, "2024-05-01", 1, "9.00"),
    ]
    records = [
        sale(product=product, day=day, sale_quantity=units, total=amount)
        for product, day, units, amount in sales
    ]
    bridge_df = compute_revenue_bridge(table(spark, records))
    assert collect_row_counts(bridge_df) == {
        (None, 2022, "107.00", 20.0, 30.0, "2.00", "159.00"): 1
    }


def test_revenue_bridge_includes_new_and_discontinued_categories(spark):
    sales = [("old", 2021, "100.00"), ("new", 2022, "50.00"), ("far off", 2030, "1.00")]
    records = [
        sale(product_category=name, day=f"{year}-05-01", total=total)
        for name, year, total in sales
    ]
    bridge_df = compute_revenue_bridge(table(spark, records))
    assert collect_row_counts(bridge_df) == Counter(
        [
            ("old", 2022, "100.00", 0.0, 0.0, "-100.00", "0.00"),
            ("new", 2022, "0.00", 0.0, 0.0, "50.00", "50.00"),
        ]
    )
    assert (
        bridge_df.selectExpr(
            "sum(volume_effect + price_effect + range_effect)"
        ).first()[0]
        == -50
    )


def test_stock_cover_uses_recent_sales_velocity(spark):
    rows = [
        (1, "2023-01-01", 500, 99, None),
        (1, "2023-12-22", 15, 30, "2024-01-11"),
        (1, "2023-12-31", 5, None, None),
        (1, "2024-01-01", 500, 0, None),
        (2, "2023-01-01", 1, 8, None),
        (3, "2023-12-31", 1, None, None),
    ]
    columns = (
        "product",
        "day",
        "sale_quantity",
        "product_quantity",
        "product_expiry_date",
    )
    raw_df = table(spark, [sale(**dict(zip(columns, row))) for row in rows])
    assert collect_row_counts(
        compute_stock_cover(raw_df, date(2024, 1, 1), days=10)
    ) == Counter(
        [(1, 30, "2024-01-11", 2.0, 15.0, 10.0), (2, 8, None, 0.0, None, None)]
    )


def test_high_refund_rate_is_flagged_only_with_sufficient_sample_size(spark):
    sales_and_refunds = {"sound": (190, 10), "faulty": (20, 20), "small": (1, 1)}
    records = [
        sale(supplier_name=name, sale_quantity=units)
        for name, (sales, refunds) in sales_and_refunds.items()
        for units in [1] * sales + [-1] * refunds
    ]
    rates_df = compute_supplier_refund_rates(table(spark, records))
    assert collect_row_counts(
        rates_df.select("supplier_name", "refund_rate", "stands_out")
    ) == Counter([("sound", 0.05, False), ("faulty", 0.5, True), ("small", 0.5, False)])


def test_cube_partition_count_scales_with_customer_count(spark):
    def build_cube(num_customers):
        sale_df = table(spark, [sale()]).drop("sale_customer_id")
        return build_sales_cube(
            spark.range(num_customers).toDF("sale_customer_id").crossJoin(sale_df)
        )

    for num_customers in (1_000_000, 10_000_000):
        plan = planned(build_cube(num_customers))
        num_partitions = int(
            re.search(r"hashpartitioning\(customer_id#\w+, (\d+)\)", plan)[1]
        )
        assert num_customers / num_partitions <= 50_000
    actual = (
        build_cube(120_000).select("rolled_up", "total_orders", "customers").collect()
    )
    assert sorted(actual) == [(level, 120_000, 120_000) for level in range(16)]
