"""Incrementally load a star schema from the sales feed."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.incremental.merge import FeedMerge
from tillstar.operators.joins import skew_join
from tillstar.operators.rows import count_table_rows
from tillstar.schemas import STAR_TABLES
from tillstar.session import run_concurrently
from tillstar.sources.batch_tables import INITIAL, AppendTable, Batch
from tillstar.sources.stores import UnreadableTableError
from tillstar.warehouse.star import Star


class IncrementalStar(FeedMerge):
    """Maintain a star schema as five append-only tables.

    Every sale is appended to the fact table; only new rows are appended to the dimensions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: AppendTable(spark, f"{folder}/{name}", schema)
            for name, schema in STAR_TABLES.items()
        }
        self.table = self.tables["fact_sales"]

    def start_from(self, star: Star) -> None:
        """Initialize the tables from an existing star schema. Call before the first batch."""
        run_concurrently(
            self.spark,
            lambda name: self.tables[name].append(star[name], INITIAL),
            self.tables,
        )

    def apply(self, df: DataFrame, *batches: Batch) -> None:
        incoming_star = Star.derived_from(df)

        def load_dimension(name: str) -> None:
            dimension = self.tables[name]
            new_df = _find_new_dimension_rows(incoming_star[name], dimension.read())
            dimension.append(new_df, *dimension.outstanding(batches))

        # Write the fact table last, so readers never see a sale before its dimension rows and any
        # batch committed to the fact table is fully applied.
        run_concurrently(
            self.spark, load_dimension, self.tables.keys() - {"fact_sales"}
        )
        self.table.append(incoming_star["fact_sales"], *batches)

    def star(self) -> Star:
        """Open the current tables for reports and checks. All five must exist."""
        if missing_paths := [
            table.path for table in self.tables.values() if not table.exists()
        ]:
            raise UnreadableTableError(
                f"no finished table at {', '.join(missing_paths)}"
            )
        return Star(lambda name: self.tables[name].read())

    def result(self) -> DataFrame:
        """Return the initial, added and current row counts for each table."""
        initial_tables = {
            name: table.read(as_of=INITIAL) for name, table in self.tables.items()
        }
        before_df = count_table_rows(initial_tables).withColumnRenamed(
            "row_count", "rows_before"
        )
        after_df = count_table_rows(
            {name: table.read() for name, table in self.tables.items()}
        )
        return before_df.join(after_df, "table_name").selectExpr(
            "table_name",
            "rows_before",
            "row_count - rows_before AS rows_added",
            "row_count AS rows_after",
        )


def _find_new_dimension_rows(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the incoming rows that are not already in the dimension.

    A semi join first filters the dimension to the incoming IDs, so a small batch does not shuffle
    the whole table.
    """
    join_key = existing_df.columns[0]
    matched_df = skew_join(
        existing_df, incoming_df.select(join_key).distinct(), [join_key], "left_semi"
    )
    return skew_join(incoming_df, matched_df, existing_df.columns, "left_anti")
