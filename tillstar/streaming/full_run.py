"""End-to-end pipeline: load uploads and the feed, then build the star schema and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.operators.rows import union_all
from tillstar.plans.publishing import publish_reports
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import TOTAL_TYPE
from tillstar.sources.batch_tables import open_sales_append_table
from tillstar.sources.csv_files import CsvOptions
from tillstar.sources.stores import FileStore, TableStore, UnreadableTableError
from tillstar.streaming.ingest import CsvUploadStream, DistinctDeliveryStream
from tillstar.streaming.job import read_feed
from tillstar.warehouse.star import Star

_REVENUE_COLUMNS = ("sale_total_price", "total_price", "total_revenue", "total_spent")


def stream_to_reports(
    upload_dir: str,
    feed_path: str,
    warehouse: FileStore,
    report_store: TableStore,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Append new data to the wide table in ``warehouse``, then rebuild the star schema and reports.

    Returns ``stage``, ``table_name``, ``row_count`` and ``total_revenue`` per table for
    reconciliation across stages. Reruns ingest only new data, even after an interruption.
    """
    spark, folder = warehouse.spark, warehouse.folder
    csv_stream = CsvUploadStream(spark, folder, options)
    csv_stream.catch_up(csv_stream.watch(upload_dir))
    DistinctDeliveryStream(spark, folder).catch_up(read_feed(spark, feed_path))

    wide_table = open_sales_append_table(spark, folder)
    if not wide_table.exists():
        raise UnreadableTableError(f"no wide table at {wide_table.path}")
    raw = wide_table.read()
    star_tables = warehouse.replace_all(Star.derived_from(raw).tables())
    reports = publish_reports(
        SalesTotals(Star(star_tables.__getitem__), raw), report_store
    )
    return _audit_stages(
        {"load": {"raw": raw}, "star": star_tables, "reports": reports}
    )


def _audit_stages(stages: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Compute the row count and total revenue of every table in a single aggregation.

    A placeholder row per table ensures that empty tables appear in the result.
    """
    audit_dfs = []
    for stage, name, df in (
        (key, *item) for key in stages for item in stages[key].items()
    ):
        label_exprs = f"'{stage}' AS stage", f"'{name}' AS table_name"
        revenue = next(
            (column for column in df.columns if column in _REVENUE_COLUMNS), "NULL"
        )
        audit_dfs.append(
            df.selectExpr(
                *label_exprs, "1 AS row", f"CAST({revenue} AS {TOTAL_TYPE}) AS revenue"
            )
        )
        audit_dfs.append(
            df.sparkSession.range(1, numPartitions=1).selectExpr(*label_exprs)
        )
    by_table = union_all(audit_dfs, fill_missing=True).groupBy("stage", "table_name")
    return by_table.agg(
        F.count("row").alias("row_count"), total("revenue").alias("total_revenue")
    )
