"""File and catalog table stores. Every batch job reads from and writes to a store."""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillstar.schemas import INPUT_TABLES, RAW_TABLE, Columns, to_ddl
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.scratch import ScratchDir

# The date partition column of each table that grows with sales volume.
DATE_PARTITION_COLUMNS = {RAW_TABLE: "sale_date", "fact_sales": "date_id"}


class UnreadableTableError(LookupError):
    """A table does not exist, cannot be reached, or its last write did not finish."""


def get_root_cause_message(error: Exception) -> str:
    """Return the root cause's message, without Spark's wrapper exceptions."""
    if not isinstance(error, Py4JJavaError):
        return str(error)
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.getMessage() or cause.toString()


def conform_to_schema(df: DataFrame, columns: Columns | None) -> DataFrame:
    """Select and cast the declared columns, or return ``df`` unchanged if no schema is given."""
    if columns is None:
        return df
    cast_exprs = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return df.selectExpr(*cast_exprs)


class TableStore(ABC):
    """Base class for reading and writing tables by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists and can be read."""

    @abstractmethod
    def read(self, name: str, columns: Columns | None = None) -> DataFrame:
        """Read a full table with the given schema, defaulting to the stored schema."""

    @abstractmethod
    def _save(self, name: str, df: DataFrame, mode: str) -> None:
        """Write ``df`` using the given Spark save mode."""

    def read_for_many_scans(self, name: str, columns: Columns) -> DataFrame:
        """Read a table that a job scans repeatedly, with different columns for each output."""
        return self.read(name, columns)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written table."""
        self._save(name, df, "overwrite")
        return self.read(name, dict(df.dtypes))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the full table."""
        self._save(name, df, "append")
        return self.read(name, dict(df.dtypes))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently; raise if any write fails."""
        return run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )


class PartitionableStore(TableStore):
    """A store that partitions the raw sales and fact tables by date if ``by_day`` is set.

    This adds a shuffle on write but enables partition pruning for date range reports. It is
    transparent to readers, and appends always use the table's existing partitioning.
    """

    def __init__(self, spark: SparkSession, by_day: bool):
        super().__init__(spark)
        self.by_day = by_day

    @abstractmethod
    def _is_partitioned(self, name: str, column: str) -> bool:
        """Return whether an existing table is partitioned by ``column``."""

    def _writer(self, name: str, df: DataFrame, mode: str) -> DataFrameWriter:
        date_column = DATE_PARTITION_COLUMNS.get(name)
        should_partition = self.by_day
        if date_column and mode == "append" and self.has(name):
            should_partition = self._is_partitioned(name, date_column)
        if date_column and should_partition:
            # Rebalancing limits files per partition while splitting skewed dates across tasks.
            return (
                df.hint("rebalance", date_column)
                .write.partitionBy(date_column)
                .mode(mode)
            )
        return df.write.mode(mode)


class FileStore(PartitionableStore):
    """A store that saves each table as a file or subdirectory named ``<name>.<format>``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        file_format: str = "parquet",
        *,
        by_day: bool = False,
    ):
        super().__init__(spark, by_day)
        self.folder = str(base_dir).rstrip("/")
        self.file_format = file_format

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.{self.file_format}"

    def has(self, name: str) -> bool:
        return files.is_committed_table(self.spark, self.path(name))

    def read(self, name: str, columns: Columns | None = None) -> DataFrame:
        # With an explicit schema, Spark would read an incomplete write as an empty table.
        if not self.has(name):
            raise UnreadableTableError(f"no finished table at {self.path(name)}")
        path = files.escape_glob(self.path(name))
        if columns is None:
            return self.spark.read.load(path, self.file_format)
        df = self.spark.read.load(path, self.file_format, to_ddl(columns))
        # Spark moves partition columns to the end, so restore the declared order.
        return df if df.columns == list(columns) else df.selectExpr(*columns)

    def _is_partitioned(self, name: str, column: str) -> bool:
        return files.has_entry_with_prefix(
            self.spark, self.path(name), prefix=f"{column}="
        )

    def _save(self, name: str, df: DataFrame, mode: str) -> None:
        # Writes with the same attempt ID share a staging directory, so an append would also commit
        # files left there by a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        # Force static overwrite: a session in dynamic mode would keep partitions absent from df.
        writer = self._writer(name, df, mode).option("partitionOverwriteMode", "static")
        writer.save(self.path(name), self.file_format, **attempt_options)


class CatalogStore(PartitionableStore):
    """A store backed by an existing catalog namespace, such as ``retail`` or ``lake.retail``.

    Tables use the catalog's default format. Overwrites are atomic if that format is transactional.
    """

    def __init__(self, spark: SparkSession, namespace: str, *, by_day: bool = False):
        super().__init__(spark, by_day)
        self.namespace = namespace

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._table(name))

    def read(self, name: str, columns: Columns | None = None) -> DataFrame:
        if not self.has(name):
            raise UnreadableTableError(f"no table {self._table(name)}")
        return conform_to_schema(self.spark.table(self._table(name)), columns)

    def _is_partitioned(self, name: str, column: str) -> bool:
        catalog_columns = self.spark.catalog.listColumns(self._table(name))
        return any(col.isPartition and col.name == column for col in catalog_columns)

    def _save(self, name: str, df: DataFrame, mode: str) -> None:
        self._writer(name, df, mode).saveAsTable(self._table(name))

    def _table(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a directory of Parquet tables."""
    return FileStore(spark, data_dir).read(name, INPUT_TABLES[name])


def create_scratch_store(spark: SparkSession, prefix: str) -> FileStore:
    """Create an empty temporary store that is deleted when the application exits."""
    return FileStore(spark, ScratchDir(spark, prefix).path)
