"""Helpers for building test data and comparing results."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import INPUT_TABLES, RAW_SALES, Columns, to_ddl
from tillstar.session import build_session

Record = dict[str, object]

CSV_HEADER = ",".join(RAW_SALES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def start_session(base_dir: Path) -> SparkSession:
    """Return the active Spark session, or create a local one with its files under ``base_dir``."""
    spark = SparkSession.getActiveSession() or build_session(
        "tillstar tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sale(
    customer=1, product=1, seller=1, day="2023-01-01", total="1.00", **overrides
) -> Record:
    """Build a sales record. Dates and decimals may be strings; omitted columns are null."""
    return {
        "sale_customer_id": customer,
        "sale_product_id": product,
        "sale_seller_id": seller,
        "sale_date": day,
        "sale_total_price": total,
        **overrides,
    }


def build_arrow_table(records: Sequence[Record], schema: Columns) -> pa.Table:
    """Build an Arrow table from records using the given schema."""

    def build_column(name: str) -> pa.Array:
        strings = [None if row.get(name) is None else str(row[name]) for row in records]
        return pa.array(strings, pa.string()).cast(_ARROW_TYPES[schema[name]])

    return pa.table({name: build_column(name) for name in schema})


def table(
    spark: SparkSession, records: Sequence[Record], schema: Columns = RAW_SALES
) -> DataFrame:
    """Create a DataFrame from records, using the raw sales schema by default."""
    return spark.createDataFrame(build_arrow_table(records, schema), to_ddl(schema))


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **schema: str
) -> DataFrame:
    """Create a DataFrame from tuples, with column types given as keyword arguments."""
    return table(spark, [dict(zip(schema, row)) for row in rows], schema)


def write_tables(directory: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def add_parquet_file(directory: Path, rows: pa.Table, looks_old: bool = False) -> None:
    """Atomically add a Parquet file to a directory, backdating its mtime if ``looks_old``."""
    directory.mkdir(exist_ok=True)
    pq.write_table(rows, directory / ".incoming")
    if looks_old:
        os.utime(directory / ".incoming", (10**9, 10**9))
    (directory / ".incoming").rename(directory / f"{uuid4().hex}.parquet")


def csv_record(values: Record) -> str:
    """Serialize a sales record as CSV, quoting fields only when needed."""

    def format_field(value: object) -> str:
        if isinstance(value, date):
            return f"{value.month}/{value.day}/{value.year}"
        if isinstance(value, str) and (not value or set(value) & set('",\n\r')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(format_field(values.get(name)) for name in RAW_SALES)


def build_csv_record(**raw_fields: str) -> str:
    """Build a CSV record from raw field values, without quoting or escaping."""
    return ",".join(raw_fields.get(name, "") for name in RAW_SALES)


def build_csv_content(*records: str) -> str:
    """Build CSV content from the header and records, each terminated by a line feed."""
    return "".join(f"{record}\n" for record in (CSV_HEADER, *records))


def to_numbered_lines(files: dict[str, str]) -> list[Record]:
    """Split file contents into one record per line, numbered from 1 within each file."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, content in files.items()
        for line_no, line in enumerate(content.removesuffix("\n").split("\n"), 1)
    ]


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write text files to a directory, preserving line endings."""
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples, with decimals and dates as strings."""
    return Counter(
        tuple(
            str(value) if isinstance(value, (Decimal, date)) else value for value in row
        )
        for row in df.collect()
    )


def run_sql(data_dir: str | Path, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that columns and rows match the query result, with a tolerance for doubles only."""
    reference = run_sql(data_dir, query)
    assert df.columns == reference.columns
    actual = sorted(map(_split_row, df.collect()))
    expected = sorted(map(_split_row, reference.fetchall()))
    assert [exact for exact, _ in actual] == [exact for exact, _ in expected]
    for (exact, doubles), (_, expected_doubles) in zip(actual, expected):
        for value, expected_value in zip(doubles, expected_doubles):
            assert math.isclose(value, expected_value, rel_tol=1e-9, abs_tol=1e-12), (
                exact,
                value,
                expected_value,
            )


def _split_row(row: Sequence[object]) -> tuple[str, list[float]]:
    exact = ["double" if isinstance(value, float) else value for value in row]
    return repr(exact), [value for value in row if isinstance(value, float)]


def planned(df: DataFrame, mode: str = "formatted") -> str:
    """Return the text of a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    return planned(df, "simple")
