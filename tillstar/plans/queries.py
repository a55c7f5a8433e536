"""Trial runs of the batch jobs that read a Parquet data directory and write to scratch storage."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.rows import create_empty_table
from tillstar.plans import csv_loads, erasure, full_run, models
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import RAW_SALES, RAW_TABLE
from tillstar.sources.csv_files import CsvLines
from tillstar.sources.database import open_trial_database
from tillstar.sources.stores import read_input, create_scratch_store
from tillstar.warehouse.star import Star

log = logging.getLogger(__name__)


def csv_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export as the raw table; return an empty DataFrame if the batch is rejected."""
    export = CsvLines(read_input(spark, data_dir, "csv_export"))
    try:
        return csv_loads.load_replace(export, create_scratch_store(spark, "warehouse"))
    except csv_loads.LoadError as error:
        log.error("nothing was loaded: %s", error)
        return create_empty_table(spark, RAW_SALES)


def csv_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid uploaded files to a copy of the raw table and return each file's result."""
    target = create_scratch_store(spark, "warehouse")
    target.replace(RAW_TABLE, read_input(spark, data_dir, "raw_sales"))
    return csv_loads.load_append(
        CsvLines(read_input(spark, data_dir, "csv_upload")), target
    )


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid uploaded records, quarantine invalid ones, and return each record's status."""
    uploads = CsvLines(read_input(spark, data_dir, "csv_upload"))
    return csv_loads.load_with_quarantine(
        uploads, create_scratch_store(spark, "warehouse")
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return row counts for its tables and the raw table."""
    raw = read_input(spark, data_dir, "raw_sales")
    return models.build_star(raw, create_scratch_store(spark, "star"))


def snowflake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snowflake schema, validate its foreign keys, and return row counts per table."""
    raw = read_input(spark, data_dir, "raw_sales")
    return models.build_snowflake(raw, create_scratch_store(spark, "snowflake"))


def star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing dimension rows in a copy of the stored star and return the counts added."""
    warehouse = create_scratch_store(spark, "star")
    warehouse.replace_all(Star.of_earlier_load(spark, data_dir).tables())
    return models.backfill_dimensions(
        warehouse, read_input(spark, data_dir, "raw_sales")
    )


def csv_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV export and return row counts per table."""
    export = CsvLines(read_input(spark, data_dir, "csv_export"))
    warehouse = create_scratch_store(spark, "warehouse")
    reports = create_scratch_store(spark, "reports")
    try:
        return full_run.run_all(export, warehouse, reports)
    except csv_loads.LoadError as error:
        log.error("nothing was loaded, so no later stage ran: %s", error)
        return create_empty_table(spark, full_run.AUDIT_COLUMNS)
