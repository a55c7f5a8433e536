"""Tests for data quality checks, using small datasets with synthetic errors."""

from collections import Counter

import pytest

from tests.support import collect_row_counts, sale, table
from tillstar.quality.cleansing import cleanse
from tillstar.quality.plausibility import (
    REPORT_LABELS,
    count_rule_violations,
    find_spelling_variants,
)
from tillstar.quality.profiling import profile_columns
from tillstar.quality.star_checks import reconcile
from tillstar.reports.catalog import REPORTS, get_label_columns
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import RAW_SALES
from tillstar.sources.stores import read_input
from tillstar.warehouse.star import Star


def test_rules_skip_rows_with_null_inputs(spark):
    ages = {1: 30, 2: None, 7: 999, 5: -1}
    raw_df = table(
        spark,
        [
            sale(id=sale_id, customer_age=ages[sale_id], total="2.50")
            for sale_id in ages
        ],
    )
    rules = {"age": "customer_age BETWEEN 0 AND 120", "price": "product_price > 0"}
    assert collect_row_counts(count_rule_violations(raw_df, rules)) == Counter(
        [("age", 3, 2, "5.00", 5), ("price", 0, 0, "0.00", None)]
    )


def test_variants_map_to_most_frequent_spelling_per_column(spark, like_a_cluster):
    store_names = [
        "Café",
        "Café",
        "CAFÉ",
        " café ",
        "Cafe\u0301",
        "Cafe",
        "Кот",
        "кот",
        "",
        " ",
        None,
    ]
    sales = [sale(store_name=name) for name in store_names] + [
        sale(supplier_name="CAFÉ")
    ] * 3
    assert collect_row_counts(find_spelling_variants(table(spark, sales))) == Counter(
        ("store_name", variant, canonical, 1, "1.00")
        for variant, canonical in [
            ("CAFÉ", "Café"),
            (" café ", "Café"),
            ("Cafe\u0301", "Café"),
            ("кот", "Кот"),
            (" ", ""),
        ]
    )


def test_profiling_supports_arbitrary_schemas(spark):
    df = spark.range(3).selectExpr(
        "id > 0 AS flag", "nullif(id, 1) / 4 AS share", "'ab' AS word"
    )
    assert collect_row_counts(profile_columns(df)) == Counter(
        [
            ("flag", 3, 0, 2, "false", "true", None),
            ("share", 3, 1, 2, "0.0", "0.5", None),
            ("word", 3, 0, 1, None, None, 2),
        ]
    )


def test_reconciliation_detects_sales_dropped_by_stale_dimension(spark):
    raw_df = table(
        spark, [sale(product=1, total="3.00"), sale(product=2, total="4.00")]
    )
    stale_dim_df = Star.derived_from(table(spark, [sale(product=1), sale(product=9)]))[
        "dim_product"
    ]
    star = Star.derived_from(raw_df).with_tables({"dim_product": stale_dim_df})
    assert collect_row_counts(reconcile(raw_df, star)) >= Counter(
        [("fact", 2, "7.00"), ("fact_product", 1, "3.00")]
    )


def test_spelling_check_covers_all_report_label_columns(spark):
    column_markers = {
        name: name for name, dtype in RAW_SALES.items() if dtype == "string"
    }
    sales = SalesTotals.of(table(spark, [sale(product_rating="4.0", **column_markers)]))
    report_dfs = (report.build(sales) for report in REPORTS.values())
    labels = {
        label for df in report_dfs for label in df.select(get_label_columns(df)).first()
    }
    assert labels & column_markers.keys() == set(REPORT_LABELS)


def test_cleansing_applies_only_unambiguous_repairs(spark, like_a_cluster, store):
    unique_name = {"customer_first_name": "Ann"}
    ambiguous_name = {"customer_first_name": "Twin"}
    unchanged_rows = [
        sale(id=1, customer=7, **unique_name),
        sale(id=2, customer=8, **ambiguous_name),
        sale(id=3, customer=9, **ambiguous_name),
        sale(id=4, customer=None, **ambiguous_name),
        sale(id=5, seller=None, customer_age=120, customer_email="jo@example.com"),
        sale(),
        sale(),
    ]
    invalid_rows = [
        sale(id=6, customer=None, **unique_name),
        sale(id=7, customer=None, customer_first_name=" ANN"),
        sale(id=8, customer_age=999, customer_email="n/a", product_rating="0.0"),
    ]
    repaired_rows = [
        sale(id=6, customer=7, **unique_name),
        sale(id=7, customer=None, **unique_name),
        sale(id=8),
    ]

    cleansed_df = cleanse(
        table(spark, [*unchanged_rows, unchanged_rows[0], *invalid_rows]), store
    )
    assert collect_row_counts(store.read("raw_sales", RAW_SALES)) == collect_row_counts(
        table(spark, unchanged_rows + repaired_rows)
    )
    audit_df = cleansed_df.where("copies > 1 OR repaired > ''").select(
        "id", "copies", "repaired"
    )
    assert set(audit_df.collect()) == {
        (1, 2, ""),
        (6, 1, "sale_customer_id"),
        (7, 1, "customer_first_name"),
        (8, 1, "customer_age,customer_email,product_rating"),
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_cleansing_accounts_for_all_rows_and_removes_spelling_variants(
    spark, store, request, folder
):
    raw_df = read_input(spark, request.getfixturevalue(folder), "raw_sales")
    cleansed_df = cleanse(raw_df, store)
    assert sum(row.copies for row in cleansed_df.collect()) == raw_df.count()
    assert find_spelling_variants(cleansed_df).isEmpty()
