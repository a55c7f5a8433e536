"""Registry of the standard reports and the six data marts they belong to."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import union_all
from tillstar.reports import standard
from tillstar.reports.totals import SalesTotals


@dataclass(frozen=True)
class Report:
    """A standard report, its mart, and the measure it is ranked by for display.

    Rows are unique on their label columns unless ``repeats_rows`` is set.
    """

    build: Callable[[SalesTotals], DataFrame]
    mart: str
    ranked_by: str | None = None
    repeats_rows: bool = False

    @property
    def name(self) -> str:
        return self.build.__name__

    def for_display(self, sales: SalesTotals) -> DataFrame:
        """Build the report sorted for display. Tables are stored unsorted to avoid a shuffle."""
        df = self.build(sales)
        rank_order = [F.desc(self.ranked_by)] if self.ranked_by else []
        return df.orderBy(*rank_order, *df.columns)


REPORTS = {
    report.name: report
    for report in (
        Report(standard.top_products, "products", "total_sold"),
        Report(standard.revenue_by_category, "products", "total_revenue"),
        Report(standard.product_rating, "products", "avg_rating"),
        Report(standard.top_customers, "customers", "total_spent"),
        Report(standard.customers_country, "customers", "customer_count"),
        Report(standard.avg_check_cust, "customers", "avg_check"),
        Report(standard.monthly_sales, "time"),
        Report(standard.yearly_sales, "time"),
        Report(standard.avg_monthly, "time"),
        Report(standard.top_stores, "stores", "total_revenue"),
        Report(standard.sales_city, "stores", "total_revenue"),
        Report(standard.avg_check_store, "stores", "avg_check"),
        Report(standard.top_suppliers, "suppliers", "total_revenue"),
        Report(standard.avg_price_supp, "suppliers", "avg_price"),
        Report(standard.supplier_country, "suppliers", "total_revenue"),
        Report(standard.high_low_rating, "quality", "rating", repeats_rows=True),
        Report(standard.rating_correlation, "quality"),
        Report(standard.most_reviewed, "quality", "total_reviews"),
    )
}

MARTS = tuple(dict.fromkeys(report.mart for report in REPORTS.values()))

ReportTransform = Callable[[Report, DataFrame], DataFrame]
"""Transforms the rows of any report to a schema that several reports can share."""


def mart_table(mart: str) -> str:
    """Return the table name for a mart."""
    return f"mart_{mart}"


def get_label_columns(rows: DataFrame) -> list[str]:
    """Return the names of a report's label (dimension) columns; all others are measures."""
    return [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" or name in ("year", "month")
    ]


def union_mart_reports(
    sales: SalesTotals, mart: str, transform: ReportTransform
) -> DataFrame:
    """Apply ``transform`` to each of a mart's three reports and union the results."""
    reports = (report for report in REPORTS.values() if report.mart == mart)
    return union_all(
        (transform(report, report.build(sales)) for report in reports),
        fill_missing=True,
    )


def long_form(report: Report, rows: DataFrame) -> DataFrame:
    """Unpivot a report to one row per measure: mart, report, dim_1, dim_2, metric, value."""
    label_columns = get_label_columns(rows)
    dim_1, dim_2 = [*label_columns, "NULL", "NULL"][:2]
    measures_sql = ", ".join(
        f"struct('{name}' AS metric, double({name}) AS value)"
        for name in rows.columns
        if name not in label_columns
    )
    return rows.selectExpr(
        f"'{report.mart}' AS mart",
        f"'{report.name}' AS report",
        f"string({dim_1}) AS dim_1",
        f"string({dim_2}) AS dim_2",
        f"inline(array({measures_sql}))",
    )
