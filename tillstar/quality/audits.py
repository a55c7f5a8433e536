"""Row count audits: quick completeness checks for input batches and pipeline outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.operators.rows import labels, count_table_rows
from tillstar.reports.catalog import MARTS, REPORTS, mart_table
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import RAW_SALES, RAW_TABLE, STAR_TABLES
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import TableStore, UnreadableTableError
from tillstar.warehouse.star import has_fact_keys

_TABLE_SCHEMAS = {RAW_TABLE: RAW_SALES, **STAR_TABLES}
KNOWN_TABLES = (*_TABLE_SCHEMAS, *REPORTS, *map(mart_table, MARTS))


def count_stored_rows(store: TableStore) -> DataFrame:
    """Count the rows of a store's raw, star, report and mart tables; null for a missing table."""
    existing_tables = {
        name: store.read(name, _TABLE_SCHEMAS.get(name))
        for name in KNOWN_TABLES
        if store.has(name)
    }
    if not existing_tables:
        raise UnreadableTableError("the store holds none of the warehouse's tables")
    table_names = labels(store.spark, "table_name", KNOWN_TABLES)
    return table_names.join(count_table_rows(existing_tables), "table_name", "left")


def count_report_rows(sales: SalesTotals) -> DataFrame:
    """Return the expected row count of each standard report without publishing it."""
    shared_totals = sales.computed_once(ScratchDir(sales.spark, "report-totals"))
    return count_table_rows(
        {name: report.build(shared_totals) for name, report in REPORTS.items()}
    )


def audit_feed_batches(feed: DataFrame, allowed_lateness_days: int = 7) -> DataFrame:
    """Break down each feed batch's row count by record type.

    Rows are classified as ``new_lines``, ``corrections`` (an existing line id with changed values)
    or ``resent`` (exact duplicates). Independently, ``keyless_rows`` lack a key that the fact table
    requires, and ``late_rows`` arrived more than ``allowed_lateness_days`` after the sale date.
    """
    delay_days = F.datediff(F.col("received_at").cast("date"), "sale_date")
    batches = feed.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_fact_keys()).alias("keyless_rows"),
        F.count_if(delay_days > allowed_lateness_days).alias("late_rows"),
    )
    first_batch = F.min("batch_no").alias("batch_no")
    new_rows = (
        feed.groupBy("id", fingerprint(RAW_SALES))
        .agg(first_batch)
        .groupBy("batch_no")
        .agg(F.count("*").alias("new_rows"), F.count("id").alias("new_rows_with_id"))
    )
    first_batch_per_id = feed.groupBy("id").agg(first_batch)
    new_ids = first_batch_per_id.groupBy("batch_no").agg(F.count("id").alias("new_ids"))
    counts = (
        batches.join(new_rows, "batch_no", "left")
        .join(new_ids, "batch_no", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "batch_no",
        "row_count",
        "new_rows - new_rows_with_id + new_ids AS new_lines",
        "new_rows_with_id - new_ids AS corrections",
        "row_count - new_rows AS resent",
        "keyless_rows",
        "late_rows",
    )
