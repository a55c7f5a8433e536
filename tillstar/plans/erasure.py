"""Erase the personal data (PII) of customers past their retention period, preserving all sales."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.operators.rows import create_empty_table
from tillstar.reports.catalog import REPORTS, long_form, mart_table, union_mart_reports
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import RAW_SALES, RAW_TABLE
from tillstar.sources.stores import TableStore
from tillstar.warehouse.star import CUSTOMER, Star

PERSONAL_COLUMNS = tuple(
    f"customer_{name}"
    for name in ("first_name", "last_name", "age", "email", "postal_code", "pet_name")
)
STAGING_TABLE = f"{RAW_TABLE}_erased"
_CUSTOMER_MART = "customers"


def erase_lapsed_customers(
    warehouse: TableStore, reports: TableStore, cutoff: date
) -> DataFrame:
    """Null out the PII columns of customers whose last purchase was before ``cutoff``.

    Applies to all their rows, even undated ones, and to rows before the cutoff with no customer id.
    The customer dimension, its reports and its mart (if stored) are then rebuilt. Returns the
    written raw table with an ``erased`` flag and the customer's remaining number of ``versions``.

    Overwriting a table is not atomic, so the result is first written to a staging table, which is
    truncated at the end. If interrupted, rerun this job before any other so that it can recover.
    """
    if not _was_replace_interrupted(warehouse):
        flagged = _flag_rows_to_erase(
            warehouse.read_for_many_scans(RAW_TABLE, RAW_SALES), cutoff
        )
        redacted_cols = {
            name: F.when(~F.col("erased"), F.col(name)) for name in PERSONAL_COLUMNS
        }
        warehouse.replace(
            STAGING_TABLE, flagged.withColumns(redacted_cols).drop("erased")
        )
    raw = warehouse.replace(RAW_TABLE, warehouse.read(STAGING_TABLE, RAW_SALES))
    warehouse.replace(STAGING_TABLE, create_empty_table(warehouse.spark, RAW_SALES))

    customers = warehouse.replace(CUSTOMER.table, CUSTOMER.versions(raw))
    sales = SalesTotals(Star.stored_in(warehouse), raw)
    rebuilt = {
        name: report.build(sales)
        for name, report in REPORTS.items()
        if report.mart == _CUSTOMER_MART
    }
    if reports.has(mart_table(_CUSTOMER_MART)):
        rebuilt[mart_table(_CUSTOMER_MART)] = union_mart_reports(
            sales, _CUSTOMER_MART, long_form
        )
    reports.replace_all(rebuilt)

    version_counts = (
        customers.groupBy(CUSTOMER.key).count().toDF("sale_customer_id", "versions")
    )
    joined = skew_join(
        _flag_rows_to_erase(raw, cutoff), version_counts, ["sale_customer_id"], "left"
    )
    return joined.fillna(0, ["versions"])


def _flag_rows_to_erase(raw: DataFrame, cutoff: date) -> DataFrame:
    by_customer = raw.where("sale_customer_id IS NOT NULL").groupBy("sale_customer_id")
    last_sales = by_customer.agg(F.max("sale_date").alias("last_sale"))
    lapsed = last_sales.where(F.col("last_sale") < cutoff)
    activity_date = F.expr("IF(sale_customer_id IS NULL, sale_date, last_sale)")
    joined = skew_join(raw, lapsed, ["sale_customer_id"], "left")
    return joined.withColumn("erased", (activity_date < cutoff).eqNullSafe(True)).drop(
        "last_sale"
    )


def _was_replace_interrupted(warehouse: TableStore) -> bool:
    """Return whether the staging table exists and the raw table is missing or has fewer rows."""

    def count_rows(name: str) -> int:
        return warehouse.read(name, RAW_SALES).count() if warehouse.has(name) else -1

    staging_count = count_rows(STAGING_TABLE)
    return staging_count >= 0 and staging_count > count_rows(RAW_TABLE)
