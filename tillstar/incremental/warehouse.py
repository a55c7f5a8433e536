"""Incremental loading of the wide table and star schema, and the report refresh based on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.incremental.star import IncrementalStar
from tillstar.operators.rows import union_all
from tillstar.plans.publishing import publish_reports
from tillstar.reports.catalog import REPORTS, long_form
from tillstar.reports.totals import SalesTotals
from tillstar.sources.batch_tables import INITIAL, Batch, open_sales_append_table
from tillstar.sources.stores import TableStore, UnreadableTableError


class GrowingWarehouse(IncrementalStar):
    """An incremental star schema plus the wide table, the only source of stores and suppliers."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.wide = open_sales_append_table(spark, base_dir)

    def start_from_sales(self, sales: SalesTotals) -> None:
        """Bootstrap from an existing wide table and star schema, before the first batch."""
        self.wide.append(sales.raw, INITIAL)
        self.start_from(sales.star)

    def apply(self, df: DataFrame, *batches: Batch) -> None:
        # Write the wide table first and the fact last, so they match only once all writes finish.
        self.wide.append(df, *batches)
        super().apply(df, *batches)

    def sales(self) -> SalesTotals:
        """Read the tables for reporting. Raise if an interrupted merge left them inconsistent."""
        star = self.star()
        if partial_batches := self.wide.batches() ^ self.table.batches():
            raise UnreadableTableError(
                f"the batches {sorted(partial_batches)} are only partly merged"
            )
        return SalesTotals(star, self.wide.read())

    def refresh_reports(self, target: TableStore) -> DataFrame:
        """Overwrite the eighteen reports and return them in long format, with ``last_batch``."""
        published = publish_reports(self.sales(), target)
        batch_ids = (
            int(name) for name in self.table.batches() if name.lstrip("-").isdigit()
        )
        reports = union_all(
            long_form(REPORTS[name], df) for name, df in published.items()
        )
        return reports.withColumn(
            "last_batch", F.lit(max(batch_ids, default=None)).cast("int")
        )
