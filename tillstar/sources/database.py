"""Tables in a relational or analytical database, accessed through Spark's JDBC source."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from tillstar.schemas import Columns
from tillstar.sources.scratch import ScratchDir, is_local, materialize
from tillstar.sources.stores import (
    TableStore,
    UnreadableTableError,
    get_root_cause_message,
    conform_to_schema,
)

log = logging.getLogger(__name__)

JDBC_CONF_PREFIX = "spark.tillstar.jdbc."
MAX_REPLACE_ATTEMPTS = 3

# Integer columns that are summed to partition reads of a large table across connections. Using
# several columns distributes rows evenly, even those of a single customer or product.
JDBC_PARTITION_COLUMNS = {
    "raw_sales": ("id", "sale_customer_id", "sale_product_id", "sale_seller_id"),
    "fact_sales": ("customer_id", "product_id", "seller_id", "date_id"),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
}

# Codes for a missing table or schema: SQLSTATEs for Derby, PostgreSQL, MySQL, H2, SQL Server and
# Db2, and vendor error codes for ClickHouse and Oracle.
_MISSING_TABLE_SQLSTATES = {
    "42X05",
    "42Y07",
    "42P01",
    "3F000",
    "42S02",
    "42S04",
    "S0002",
    "42704",
}
_MISSING_TABLE_ERROR_CODES = ("UNKNOWN_TABLE", "ORA-00942")


class RowCountError(RuntimeError):
    """A table's row count after a write does not match the expected count."""


class JdbcStore(TableStore):
    """A table store backed by a JDBC database.

    ``options`` are passed to Spark unchanged: ``url``, ``user``, ``password``,
    ``createTableOptions``, timeouts and so on. ``tables`` maps logical table names to physical
    names where they differ. A read or write uses at most ``max_connections`` connections: tables
    in ``partition_columns`` are read in that many partitions, others over a single connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        tables: Mapping[str, str] | None = None,
        max_connections: int = 8,
        partition_columns: Mapping[str, Sequence[str]] = JDBC_PARTITION_COLUMNS,
    ):
        super().__init__(spark)
        self.options = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": str(max_connections),
            **options,
        }
        self.tables = dict(tables or {})
        self.split_columns = partition_columns

    def has(self, name: str) -> bool:
        try:
            self._reader(self._table(name)).load()
        except (AnalysisException, Py4JJavaError) as error:
            if _is_missing_table_error(error):
                return False
            raise UnreadableTableError(
                f"cannot reach {name}: {get_root_cause_message(error)}"
            ) from error
        return True

    def read(self, name: str, columns: Columns | None = None) -> DataFrame:
        try:
            df = self.spark.read.jdbc(
                self.options["url"],
                self._table(name),
                predicates=self._parts(name),
                properties={key: str(value) for key, value in self.options.items()},
            )
        except (AnalysisException, Py4JJavaError) as error:
            raise UnreadableTableError(
                f"cannot read {name}: {get_root_cause_message(error)}"
            ) from error
        return conform_to_schema(df, columns)

    def read_for_many_scans(self, name: str, columns: Columns) -> DataFrame:
        """Materialize the table so the database is scanned once and later scans are consistent."""
        return materialize(self.read(name, columns), "database-copy")

    def _save(self, name: str, df: DataFrame, mode: str) -> None:
        """Stage ``df``, write it to the database and verify the row count.

        Staging leaves the existing table intact if the computation fails, and uses the whole
        cluster instead of one task per connection. A task retried after its inserts were committed
        writes duplicates; the row count check detects this, and overwrites are retried.
        """
        is_append = mode == "append"
        with ScratchDir(self.spark, "database-rows") as scratch:
            staged_df = scratch.keep(df)
            existing_count = (
                self._row_count(name) if is_append and self.has(name) else 0
            )
            expected_count = existing_count + staged_df.count()
            for _ in range(1 if is_append else MAX_REPLACE_ATTEMPTS):
                self._insert(name, staged_df, mode)
                actual_count = self._row_count(name)
                if actual_count == expected_count:
                    return
                log.warning(
                    "%s holds %d rows instead of %d", name, actual_count, expected_count
                )
        raise RowCountError(
            f"{name} holds {actual_count} rows instead of {expected_count}"
        )

    def _insert(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.save(
            format="jdbc", mode=mode, dbtable=self._table(name), **self.options
        )

    def _row_count(self, name: str) -> int:
        return self._ask(name, "COUNT(*) AS stored_rows")[0]

    def _parts(self, name: str) -> list[str] | None:
        """Build one predicate per JDBC partition. Every row matches exactly one predicate."""
        if name not in self.split_columns:
            return None
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        columns = map(dialect.quoteIdentifier, self.split_columns[name])
        # Taking each value modulo a prime prevents overflow and skew from evenly spaced IDs.
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({column}, 0), 1009))" for column in columns
        )
        num_partitions = int(self.options["numPartitions"])
        return [
            f"MOD({hash_expr}, {num_partitions}) = {index}"
            for index in range(num_partitions)
        ]

    def _ask(self, name: str, aggregates: str) -> Row:
        """Push an aggregate query down to the database and return its single row."""
        return (
            self._reader(f"(SELECT {aggregates} FROM {self._table(name)}) answer")
            .load()
            .first()
        )

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options, dbtable=table)

    def _table(self, name: str) -> str:
        return self.tables.get(name, name)


def _is_missing_table_error(error: AnalysisException | Py4JJavaError) -> bool:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if (
            "getSQLState" in dir(cause)
            and cause.getSQLState() in _MISSING_TABLE_SQLSTATES
        ):
            return True
        if any(code in cause.toString() for code in _MISSING_TABLE_ERROR_CODES):
            return True
        cause = cause.getCause()
    return False


def open_trial_database(spark: SparkSession) -> JdbcStore:
    """Open the database configured by the session's ``spark.tillstar.jdbc.<option>`` settings.

    If none are set, a local session falls back to a new in-memory database in Spark's bundled
    Derby. Embedded Derby runs in the driver and opens no port, so remote executors cannot reach it.
    """
    options = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
    if options:
        return JdbcStore(spark, options)
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    # Derby cannot compare the CLOB type Spark uses for strings, so disable predicate pushdown.
    return JdbcStore(spark, {"url": url, "pushDownPredicate": "false"})
