"""Convert report rows to documents, key-value records and wide-column rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import repeat_rows
from tillstar.reports.catalog import Report, get_label_columns

PRIMARY_KEY = ("report", "bucket", "row_key")

_CQL_TYPES = {"string": "text", "int": "int", "bigint": "bigint", "double": "double"}


def build_composite_key(prefix: Sequence[str], columns: Sequence[str]) -> Column:
    """Build a collision-free, colon-delimited key from prefix literals and column values.

    Values are URL-encoded, which reserves ``:`` as the separator and ``~`` as the null marker.
    """
    literals = [f"'{part}'" for part in prefix]
    value_exprs = [f"ifnull(url_encode(string({name})), '~')" for name in columns]
    return F.expr(f"concat_ws(':', {', '.join(literals + value_exprs)})")


def to_json_object(columns: Sequence[Column | str]) -> Column:
    """Serialize columns to a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def build_report_row_keys(report: Report, rows: DataFrame) -> tuple[DataFrame, Column]:
    """Return a report's rows and a non-null string key that is unique across all reports.

    The key combines the mart, report name and label columns to support point lookups. For reports
    that allow duplicate rows, it uses all columns plus an added ``copy`` sequence number.
    """
    key_columns = get_label_columns(rows)
    if report.repeats_rows:
        key_columns = [*rows.columns, "copy"]
        rows = repeat_rows(rows.groupBy(rows.columns).count(), F.col("count"), "copy")
    return rows, build_composite_key([report.mart, report.name], key_columns)


def documents(report: Report, rows: DataFrame) -> DataFrame:
    """Convert each report row to a JSON ``document`` tagged with the report name."""
    tagged_df = rows.select(F.lit(report.name).alias("report"), "*")
    return tagged_df.select(to_json_object(tagged_df.columns).alias("document"))


def key_values(report: Report, rows: DataFrame) -> DataFrame:
    """Convert each report row to a record with a unique ``key`` and a JSON ``value``."""
    unique_df, row_key = build_report_row_keys(report, rows)
    return unique_df.select(
        F.lit(report.name).alias("report"),
        row_key.alias("key"),
        to_json_object(rows.columns).alias("value"),
    )


def wide_rows(report: Report, rows: DataFrame, buckets: int) -> DataFrame:
    """Prepend the primary key to a report's columns, preserving their types and nulls.

    ``bucket`` distributes a large report across ``buckets`` partitions in the target store.
    """
    unique_df, row_key = build_report_row_keys(report, rows)
    # Use a single projection; with more, Spark would fully sort the input of a top-N report.
    return unique_df.select(
        F.lit(report.name).alias("report"),
        (F.crc32(row_key) % buckets).cast("int").alias("bucket"),
        row_key.alias("row_key"),
        *rows.columns,
    )


def build_create_table_cql(table_name: str, df: DataFrame) -> str:
    """Build the CQL CREATE TABLE statement for the output of :func:`wide_rows`."""
    column_defs = ", ".join(
        f"{column} {'decimal' if dtype.startswith('decimal') else _CQL_TYPES[dtype]}"
        for column, dtype in df.dtypes
    )
    *partition_keys, clustering_key = PRIMARY_KEY
    primary_key = f"PRIMARY KEY (({', '.join(partition_keys)}), {clustering_key})"
    return f"CREATE TABLE IF NOT EXISTS {table_name} ({column_defs}, {primary_key});"
