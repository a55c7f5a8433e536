"""Shared aggregations that the standard reports are built from.

The fact table is pre-aggregated by id before it is joined to a dimension, so each version of an id
matches a single aggregate row. The totals equal those of joining every sale to every version,
without shuffling individual fact rows or materializing the join fan-out.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import date_id
from tillstar.functions.measures import mean_amount, mean_rating, total
from tillstar.operators.joins import skew_join
from tillstar.schemas import TOTAL_TYPE, Columns
from tillstar.sources.scratch import ScratchDir
from tillstar.warehouse.star import Star

SALES_AGG_COLUMNS: Columns = {
    "total_revenue": TOTAL_TYPE,
    "total_orders": "bigint",
    "priced_orders": "bigint",
}

_SHARED_GROUPINGS = (
    "by_customer_name",
    "by_product",
    "by_product_name",
    "by_month",
    "by_store",
    "by_supplier",
)


def sales_aggregates(amount_column: str = "total_price") -> list[Column]:
    """Return additive aggregates: revenue, order count and orders with a non-null amount."""
    return [
        total(amount_column).alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.count(amount_column).alias("priced_orders"),
    ]


def rollup_sales_aggregates() -> list[Column]:
    """Return expressions that roll up :func:`sales_aggregates` results to a coarser grain."""
    return [
        total("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("priced_orders").alias("priced_orders"),
    ]


def aggregate_sales_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table by the ``year`` and ``month`` of its ``full_date`` column."""
    months = fact.groupBy(
        F.year("full_date").alias("year"), F.month("full_date").alias("month")
    )
    return months.agg(*sales_aggregates())


class SalesTotals:
    """A star schema, its raw source table, and the aggregations that several reports share.

    Stores and suppliers are not part of the star schema, so their metrics cover every row of the
    raw table, including rows excluded from the fact table.
    """

    def __init__(self, star: Star, raw: DataFrame | None = None):
        self.star = star
        self._raw = raw

    @classmethod
    def of(cls, raw: DataFrame) -> "SalesTotals":
        """Create an instance directly from the raw table, without a stored star schema."""
        return cls(Star.derived_from(raw), raw)

    @property
    def raw(self) -> DataFrame:
        """The wide raw sales table."""
        if self._raw is None:
            raise ValueError("reports on stores and suppliers need the wide table")
        return self._raw

    @property
    def spark(self) -> SparkSession:
        return self.star["fact_sales"].sparkSession

    def between(self, start_date: date, end_date: date) -> "SalesTotals":
        """Filter sales to an inclusive date range. The dimensions are not filtered."""
        start_id, end_id = (date_id(f"DATE '{day}'") for day in (start_date, end_date))
        # The id filter prunes partitions of a stored fact table; the date filter enables file
        # skipping on the raw table.
        fact = self.star["fact_sales"].where(
            F.col("date_id").between(start_id, end_id)
            & F.col("full_date").between(start_date, end_date)
        )
        raw = self.raw.where(F.col("sale_date").between(start_date, end_date))
        return SalesTotals(self.star.with_tables({"fact_sales": fact}), raw)

    def computed_once(self, scratch: ScratchDir) -> "SalesTotals":
        """Materialize shared aggregations in ``scratch`` so reports do not repeat shuffles."""
        star = self.star
        if not star.is_stored:
            dimensions = {name: star[name] for name in ("dim_customer", "dim_product")}
            star = star.with_tables(scratch.keep_all(dimensions))
        sales = SalesTotals(star, self.raw)
        materialized = scratch.keep_all(
            {name: getattr(sales, name) for name in _SHARED_GROUPINGS}
        )
        for name, table in materialized.items():
            setattr(sales, name, table)
        return sales

    @cached_property
    def by_product(self) -> DataFrame:
        """Units and revenue per product id, each sale counted once."""
        return (
            self.star["fact_sales"]
            .groupBy("product_id")
            .agg(
                F.sum("quantity").alias("total_sold"),
                total("total_price").alias("total_revenue"),
            )
        )

    @cached_property
    def by_product_name(self) -> DataFrame:
        """Mean rating and total reviews per product name, each version counted once."""
        return (
            self.star["dim_product"]
            .groupBy("name")
            .agg(
                mean_rating("rating").alias("avg_rating"),
                F.sum("reviews").alias("total_reviews"),
            )
        )

    @cached_property
    def by_customer_name(self) -> DataFrame:
        """Sales per first and last name, each sale counted once per version of its customer."""
        sales_by_id = (
            self.star["fact_sales"].groupBy("customer_id").agg(*sales_aggregates())
        )
        sales_by_version = skew_join(
            self.star["dim_customer"], sales_by_id, ["customer_id"]
        )
        return sales_by_version.groupBy("first_name", "last_name").agg(
            *rollup_sales_aggregates()
        )

    @cached_property
    def by_month(self) -> DataFrame:
        """Sales per year and month, using ``dim_date`` if stored and the fact's dates otherwise."""
        fact = self.star["fact_sales"]
        if not self.star.is_stored:
            return aggregate_sales_by_month(fact)
        daily_sales = (
            fact.groupBy("date_id")
            .agg(*sales_aggregates())
            .join(self.star["dim_date"], "date_id")
        )
        return daily_sales.groupBy("year", "month").agg(*rollup_sales_aggregates())

    @cached_property
    def by_store(self) -> DataFrame:
        """Sales per store name."""
        return self.raw.groupBy("store_name").agg(*sales_aggregates("sale_total_price"))

    @cached_property
    def by_supplier(self) -> DataFrame:
        """Revenue and mean list price over the sale lines of each supplier name."""
        return self.raw.groupBy("supplier_name").agg(
            total("sale_total_price").alias("total_revenue"),
            mean_amount("product_price").alias("avg_price"),
        )

    def by_product_version(self) -> DataFrame:
        """Return every version of each sold product, with the units and revenue of its id."""
        return skew_join(self.star["dim_product"], self.by_product, ["product_id"])

    def revenue_by(self, *columns: str) -> DataFrame:
        """Return revenue from the raw table, grouped by ``columns``."""
        return self.raw.groupBy(*columns).agg(
            total("sale_total_price").alias("total_revenue")
        )
