"""Test the star schema and standard reports against hand-computed results for seven sales rows."""

from collections import Counter

import pytest

from tests.support import collect_row_counts, sale, table
from tillstar.quality.star_checks import find_duplicate_keys, reconcile
from tillstar.reports import detailed, standard
from tillstar.reports.catalog import REPORTS
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import STAR_TABLES
from tillstar.warehouse.star import Star, dim_date

COLUMNS = (
    "sale_customer_id customer_first_name customer_last_name customer_country sale_product_id "
    "product_name product_category product_price product_rating product_reviews sale_seller_id "
    "sale_date sale_quantity sale_total_price store_name store_city store_country supplier_name "
    "supplier_country"
).split()

# Product 10 has two prices and customer 1 two countries; customers 1 and 3 share a name.
LINES = """
1 Ann Lee France 10 Ball Toy  5.00 4.5 100 7 2021-01-01 2 10.00 S1 Paris France Acme China
1 Ann Lee France 11 Bone Food 3.00 3.0 50  7 2021-01-31 1 3.01  S1 Paris France Acme China
2 Bob Ray Peru   10 Ball Toy  6.00 4.5 100 8 2021-02-01 3 18.00 S2 Lima  Peru   Bolt Peru
3 Ann Lee Chad   12 Ball Toy  4.00 1.0 -   8 2020-12-31 4 16.00 S2 Lima  Peru   Bolt Peru
- -   -   -      11 Bone Food 3.00 3.0 50  7 2021-02-02 5 15.00 S3 Oslo  Norway -    -
2 Bob Ray Peru   13 Cage Home 9.00 -   20  8 -          1 9.00  S1 Paris France Acme China
1 Ann Lee Spain  11 Bone Food 3.00 3.0 50  7 2021-01-31 1 3.00  -  -     -      Acme China
"""

EXPECTED = {
    "top_products": "Ball 14; Bone 2",
    "revenue_by_category": "Toy 72.00; Food 6.01",
    "product_rating": "Ball 3.33333 200; Bone 3.00000 50; Cage - 20",
    "top_customers": "Ann Lee 48.02; Bob Ray 18.00",
    "customers_country": "Chad 1; France 1; Peru 1; Spain 1",
    "avg_check_cust": "Bob Ray 18.00; Ann Lee 6.86",
    "monthly_sales": "2020 12 16.00 1; 2021 1 16.01 3; 2021 2 18.00 1",
    "yearly_sales": "2020 16.00 1; 2021 34.01 4",
    "avg_monthly": "2020 12 16.00; 2021 1 5.34; 2021 2 18.00",
    "top_stores": "S2 34.00; S1 22.01; S3 15.00; - 3.00",
    "sales_city": "Lima Peru 34.00; Paris France 22.01; Oslo Norway 15.00; - - 3.00",
    "avg_check_store": "S2 17.00; S3 15.00; S1 7.34; - 3.00",
    "top_suppliers": "Bolt 34.00; Acme 25.01; - 15.00",
    "avg_price_supp": "Acme 5.00; Bolt 5.00; - 3.00",
    "supplier_country": "Peru 34.00; China 25.01; - 15.00",
    "high_low_rating": "Ball 4.5 highest; Ball 4.5 highest; Ball 1.0 lowest",
    "rating_correlation": "0.933597",
    "most_reviewed": "Ball 200; Bone 50; Cage 20",
}


def format_result(df) -> str:
    def format_value(value):
        return (
            "-"
            if value is None
            else f"{value:.6f}" if isinstance(value, float) else str(value)
        )

    return "; ".join(" ".join(map(format_value, row)) for row in df.collect())


def totals(spark, rows) -> SalesTotals:
    return SalesTotals.of(table(spark, rows))


@pytest.fixture(scope="module")
def sales(spark):
    rows = (
        zip(COLUMNS, line.split(), strict=True) for line in LINES.strip().splitlines()
    )
    return totals(
        spark, [{name: value for name, value in row if value != "-"} for row in rows]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows_in_display_order(sales, name):
    assert format_result(REPORTS[name].for_display(sales)) == EXPECTED[name]


def test_star_tables_match_declared_schemas(sales):
    for name, columns in STAR_TABLES.items():
        assert sales.star[name].dtypes == list(columns.items())


def test_duplicate_dimension_keys_cause_join_fanout(sales):
    assert collect_row_counts(find_duplicate_keys(sales.star)) == Counter(
        [("dim_customer", 1, 2), ("dim_product", 10, 2)]
    )
    assert format_result(reconcile(sales.raw, sales.star)) == (
        "raw 7 74.01; fact 5 50.01; fact_product 7 78.01; fact_customer 8 66.02; fact_date 5 50.01"
    )


def test_yearly_sales_joins_stored_date_dimension(sales):
    tables = sales.star.tables() | {
        "dim_date": sales.star["dim_date"].where("year = 2021")
    }
    assert (
        format_result(standard.yearly_sales(SalesTotals(Star(tables.get))))
        == "2021 34.01 4"
    )


def test_dim_date_uses_iso_week_and_calendar_year(spark):
    dates = dim_date(
        table(spark, [sale(day="2021-01-01"), sale(day="2021-01-01"), sale(day=None)])
    )
    assert format_result(dates) == "2021-01-01 20210101 2021 1 1 1 53"


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        (["1.00", "1.01"], "1.01"),
        (["-1.00", "-1.01", None], "-1.01"),
        ([None], "-"),
        # Double rounding: 0.0049995 rounds to 0.005000 at six decimals, then to cents.
        (["50.00"] + ["0.00"] * 10_000, "0.01"),
    ],
)
def test_mean_amounts_round_half_away_from_zero(spark, amounts, mean):
    report = standard.avg_check_store(
        totals(spark, [sale(total=amount) for amount in amounts])
    )
    assert format_result(report) == f"- {mean}"


@pytest.mark.parametrize(
    ("points", "coefficient"),
    [
        (
            [("4.5", 10), ("3.0", 20), (None, 30), ("1.0", None), ("2.0", 5)],
            "-0.255590",
        ),
        ([("1.1", reviews) for reviews in range(200)], "0.000000"),
        ([("1.1", 5)], "0.000000"),
    ],
)
def test_correlation_treats_nulls_as_zero_and_is_always_defined(
    spark, like_a_cluster, points, coefficient
):
    rows = [
        sale(product_rating=rating, product_reviews=reviews)
        for rating, reviews in points
    ]
    assert (
        format_result(standard.rating_correlation(totals(spark, rows))) == coefficient
    )


def test_single_rating_is_labeled_highest(spark):
    rows = [sale(product=1, product_rating="2.0"), sale(product=2)]
    assert (
        format_result(standard.high_low_rating(totals(spark, rows))) == "- 2.0 highest"
    )


def test_top_stores_breaks_ties_by_code_point_with_nulls_first(spark):
    rows = [sale(store_name=name) for name in ("b", "a", "B", None)]
    report = standard.top_stores(
        totals(spark, [*rows, sale(store_name="A", total=None)]), count=3
    )
    assert format_result(report) == "- 1.00; B 1.00; a 1.00"


def test_period_comparison_is_null_when_prior_period_is_missing(spark):
    amounts = {
        "2021-01": "0.00",
        "2021-02": "4.00",
        "2021-04": "9.00",
        "2022-02": "5.00",
    }
    rows = [sale(day=f"{month}-05", total=amount) for month, amount in amounts.items()]
    assert format_result(
        detailed.period_comparison(totals(spark, rows)).orderBy("year", "month")
    ) == (
        "2021 1 0.00 - - - - - -; 2021 2 4.00 0.00 4.00 - - - -; "
        "2021 4 9.00 - - - - - -; 2022 2 5.00 - - - 4.00 1.00 25.000000"
    )
