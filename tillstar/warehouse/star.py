"""Star schema: a sales fact table with customer, product, seller and date dimensions.

The source has no unique keys. A dimension holds every distinct *version* (combination of attribute
values) of an ID, so joining to it fans out and counts each sale once per version. The standard
reports preserve this behaviour; :mod:`tillstar.quality` measures its impact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import date_id
from tillstar.operators.rows import first_per_key
from tillstar.schemas import STAR_TABLES
from tillstar.sources.stores import TableStore, read_input

# Columns of the wide table that must be non-null for a sale to be loaded into the fact table.
FACT_KEYS = {
    "customer": "sale_customer_id",
    "product": "sale_product_id",
    "seller": "sale_seller_id",
    "date": "sale_date",
}


@dataclass(frozen=True)
class Dimension:
    """An entity whose ID and attributes are denormalized onto every sale line."""

    entity: str

    @property
    def table(self) -> str:
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        return f"{self.entity}_id"

    @property
    def attributes(self) -> list[str]:
        return [name for name in STAR_TABLES[self.table] if name != self.key]

    def sightings(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the dimension's columns, plus ``keep``, from sale lines with a non-null ID."""
        raw_key = FACT_KEYS[self.entity]
        return raw.where(f"{raw_key} IS NOT NULL").selectExpr(
            f"{raw_key} AS {self.key}",
            *(f"{self.entity}_{name} AS {name}" for name in self.attributes),
            *keep,
        )

    def versions(self, raw: DataFrame) -> DataFrame:
        """Build the dimension: one row per distinct combination of ID and attributes."""
        return self.sightings(raw).distinct()

    def one_per_id(self, versions_df: DataFrame, up_to: str | None = None) -> DataFrame:
        """Deduplicate by ID, keeping the first version in ascending attribute order, nulls last.

        Attributes after ``up_to`` cannot affect the values chosen for earlier ones, so they are
        pruned and never read.
        """
        last_index = self.attributes.index(up_to or self.attributes[-1])
        return first_per_key(
            versions_df.select(self.key, *self.attributes[: last_index + 1]), [self.key]
        )


CUSTOMER = Dimension("customer")
PRODUCT = Dimension("product")
SELLER = Dimension("seller")
DIMENSIONS = (CUSTOMER, PRODUCT, SELLER)


def dim_date(raw: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct sale dates.

    ``week_of_year`` is the ISO week but ``year`` is the calendar year, so do not group by both.
    """
    dates_df = raw.select(F.col("sale_date").alias("full_date")).where(
        "full_date IS NOT NULL"
    )
    return dates_df.distinct().withColumns(
        {
            "date_id": date_id("full_date"),
            "year": F.year("full_date"),
            "quarter": F.quarter("full_date"),
            "month": F.month("full_date"),
            "day": F.day("full_date"),
            "week_of_year": F.weekofyear("full_date"),
        }
    )


def has_fact_keys() -> Column:
    """Return a predicate checking that the customer, product, seller and date keys are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FACT_KEYS.values()))


def fact_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the fact table from sale lines with all four keys, adding the ``keep`` expressions.

    The date dimension contains every sale date exactly once and ``date_id`` is derived from the
    date, so computing it directly is equivalent to joining to that dimension.
    """
    fact_df = raw.where(has_fact_keys()).selectExpr(
        *keep,
        *(f"sale_{dimension.key} AS {dimension.key}" for dimension in DIMENSIONS),
        "sale_quantity AS quantity",
        "sale_total_price AS total_price",
        "sale_date AS full_date",
    )
    return fact_df.withColumn("date_id", date_id("full_date"))


BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    **{dimension.table: dimension.versions for dimension in DIMENSIONS},
    "dim_date": dim_date,
    "fact_sales": fact_sales,
}


class Star:
    """The five star schema tables, accessed by name and loaded lazily."""

    def __init__(self, load_table: Callable[[str], DataFrame], is_stored: bool = True):
        self._open_table = cache(load_table)
        self.is_stored = is_stored

    @classmethod
    def derived_from(cls, raw: DataFrame) -> "Star":
        """Derive a star schema from the wide table without materializing it."""
        return cls(lambda name: BUILDERS[name](raw), is_stored=False)

    @classmethod
    def stored_in(cls, store: TableStore) -> "Star":
        """Load a star schema that a previous job wrote to ``store``."""
        return cls(lambda name: store.read(name, STAR_TABLES[name]))

    @classmethod
    def of_earlier_load(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Load a star schema from the ``stored_*`` input tables.

        They do not include a date dimension, so it is derived from the fact table.
        """

        def load_table(name: str) -> DataFrame:
            if name == "dim_date":
                return dim_date(
                    load_table("fact_sales").selectExpr("full_date AS sale_date")
                )
            stored_name = (
                "stored_fact"
                if name == "fact_sales"
                else name.replace("dim_", "stored_")
            )
            return read_input(spark, data_dir, stored_name)

        return cls(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> "Star":
        """Return a copy of this star schema with the given tables replaced."""
        return Star(
            lambda name: overrides[name] if name in overrides else self[name],
            self.is_stored,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables, keyed by name."""
        return {name: self[name] for name in STAR_TABLES}
