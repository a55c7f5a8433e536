"""Load CSV files into the raw sales table. The three modes differ in what they reject on an
invalid record: the whole batch, the containing file, or only the record.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.schemas import RAW_TABLE
from tillstar.sources.csv_files import CsvSource
from tillstar.sources.csv_records import (
    ERROR_STATUSES,
    HEADER,
    LOADED,
    select_valid_rows,
    select_quarantined_rows,
)
from tillstar.sources.scratch import ScratchDir, materialize
from tillstar.sources.stores import TableStore

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"


class LoadError(ValueError):
    """Raised when a batch is rejected; the target is left unchanged."""


def load_replace(source: CsvSource, target: TableStore) -> DataFrame:
    """Overwrite the raw table with a fully valid batch and return the written table.

    The target is modified only after every record passes validation. Raises :class:`LoadError`
    if no file matches or any record is invalid.
    """
    with ScratchDir(source.spark, "csv-load") as scratch:
        records = source.records(scratch)
        is_invalid = F.col("status").isin(*ERROR_STATUSES)
        error = F.when(
            is_invalid, F.struct("file_name", "line_no", "status", "bad_column")
        )
        file_count, valid_count, invalid_count, first_error = (
            records.where("part = 0")
            .agg(
                F.count_if(F.col("status") == HEADER),
                F.count_if(F.col("status") == LOADED),
                F.count_if(is_invalid),
                F.min(error),
            )
            .first()
        )
        if not file_count:
            raise LoadError(f"no file matches {source.options.file_pattern}")
        if invalid_count:
            file_name, line_no, status, bad_column = first_error
            reason = f"{status} in {bad_column}" if bad_column else status
            raise LoadError(
                f"{invalid_count} bad record(s); the first is {file_name}:{line_no} ({reason})"
            )
        table = target.replace(RAW_TABLE, select_valid_rows(records))
    log.info("loaded %d rows from %d files", valid_count, file_count)
    return table


def load_append(source: CsvSource, target: TableStore) -> DataFrame:
    """Append valid files to the raw table, skipping any file that has an invalid record.

    Rows are not deduplicated. Returns one row per file: ``file_name``, ``loaded``, ``rows_added``,
    ``revenue_added`` and ``table_rows``, the table's row count after the append.
    """
    with ScratchDir(source.spark, "csv-load") as scratch:
        records = source.records(scratch)
        is_valid_file = F.count_if(F.col("status").isin(*ERROR_STATUSES)) == 0
        valid_count = F.count_if(F.col("status") == LOADED)
        file_results = records.groupBy("file_name").agg(
            is_valid_file.alias("loaded"),
            F.when(is_valid_file, valid_count).otherwise(0).alias("rows_added"),
            F.when(is_valid_file, total("sale_total_price")).alias("revenue_added"),
        )
        file_results = materialize(file_results, "csv-outcomes")
        accepted = records.join(
            file_results.where("NOT loaded"), "file_name", "left_anti"
        )
        table_rows = target.append(RAW_TABLE, select_valid_rows(accepted)).count()
    log.info("the wide table now has %d rows", table_rows)
    return file_results.withColumn("table_rows", F.lit(table_rows).cast("bigint"))


def load_with_quarantine(source: CsvSource, target: TableStore) -> DataFrame:
    """Overwrite the raw table with valid records and the quarantine table with invalid ones.

    Returns one row per record with its file name, line number, ``status`` and ``bad_column``,
    plus ``id``, ``sale_date`` and ``sale_total_price`` for loaded records.
    """
    records = source.records(ScratchDir(source.spark, "csv-load"))
    target.replace_all(
        {
            RAW_TABLE: select_valid_rows(records),
            QUARANTINE_TABLE: select_quarantined_rows(records),
        }
    )
    return records.where((F.col("status") != HEADER) & (F.col("part") == 0)).select(
        "file_name",
        "line_no",
        "status",
        "bad_column",
        *(
            F.when(F.col("status") == LOADED, F.col(name)).alias(name)
            for name in ("id", "sale_date", "sale_total_price")
        ),
    )
