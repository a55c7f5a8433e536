"""Queries that run the exports on a folder of Parquet tables and write to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.exports import jobs
from tillstar.reports.totals import SalesTotals
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import read_input


def _load_sales_totals(spark: SparkSession, data_dir: str) -> SalesTotals:
    return SalesTotals.of(read_input(spark, data_dir, "raw_sales"))


def reports_export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts as collections of JSON documents."""
    return jobs.export_documents(
        _load_sales_totals(spark, data_dir), ScratchDir(spark, "documents").path
    )


def reports_export_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each report row as a record with a unique key and a JSON value."""
    return jobs.export_key_values(
        _load_sales_totals(spark, data_dir), ScratchDir(spark, "key-values").path
    )


def reports_export_wide_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts as sparse tables with unique, non-null primary keys."""
    return jobs.export_wide_columns(
        _load_sales_totals(spark, data_dir), ScratchDir(spark, "wide-columns").path
    )


def reports_export_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts as graph nodes and relationships."""
    return jobs.export_graph(
        _load_sales_totals(spark, data_dir), ScratchDir(spark, "graph").path
    )
