"""Slowly changing dimensions: current customers (SCD Type 1) and product history (SCD Type 2)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.incremental.merge import FeedMerge
from tillstar.operators.rows import latest_per_key
from tillstar.schemas import AMOUNT_TYPE, DIM_CUSTOMER, RATING_TYPE
from tillstar.sources.batch_tables import INITIAL, Batch, KeyedTable
from tillstar.warehouse.star import CUSTOMER, PRODUCT, Star


class CurrentCustomers(FeedMerge):
    """Maintain one row per customer, with the attributes from their latest sale.

    Each row stores the date and feed ID of its source sale, so late-arriving rows cannot overwrite
    newer data and batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = {
            **DIM_CUSTOMER,
            "as_of": "date",
            "feed_id": "bigint",
            "was_stored": "boolean",
        }
        deduplicate = partial(
            latest_per_key,
            order=["as_of", "feed_id"],
            was_stored=F.bool_or("was_stored"),
        )
        self.table = KeyedTable(
            spark, f"{folder}/customers", schema, [CUSTOMER.key], deduplicate
        )

    def start_from(self, star: Star) -> None:
        """Initialize with one row per stored customer; any feed row takes precedence over it."""
        initial_df = CUSTOMER.one_per_id(star[CUSTOMER.table]).selectExpr(
            "*", "date(NULL) AS as_of", "bigint(NULL) AS feed_id", "true AS was_stored"
        )
        self.table.upsert(initial_df, INITIAL)

    def apply(self, df: DataFrame, *batches: Batch) -> None:
        lineage_exprs = ["sale_date AS as_of", "feed_id", "false AS was_stored"]
        updates_df = CUSTOMER.sightings(
            df.where("sale_date IS NOT NULL"), keep=lineage_exprs
        )
        self.table.upsert(updates_df, *batches)

    def result(self) -> DataFrame:
        action = """CASE WHEN NOT was_stored THEN 'inserted'
                         WHEN as_of IS NOT NULL THEN 'updated'
                         ELSE 'kept' END"""
        return self.table.read().selectExpr(
            *DIM_CUSTOMER, "as_of", f"{action} AS action"
        )


class ProductHistory(FeedMerge):
    """Maintain the SCD Type 2 history of each product's price, rating and review count.

    A late-arriving sale can split a validity period, and whether the previous state then resumes
    depends on the days it was observed. The table therefore stores every observed day; the first
    day of a period also holds its ``version`` and exclusive ``valid_to``. Any rows with the raw
    sales schema can be applied, and reapplying rows is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = {
            "product_id": "bigint",
            "version": "int",
            "day": "date",
            "valid_to": "date",
            "price": AMOUNT_TYPE,
            "rating": RATING_TYPE,
            "reviews": "int",
        }
        self.table = KeyedTable(
            spark, f"{folder}/product_history", schema, ["product_id", "day"]
        )

    def start_from(self, raw_df: DataFrame) -> None:
        """Initialize the history from the raw sales table."""
        self.apply(raw_df, INITIAL)

    def apply(self, df: DataFrame, *batches: Batch) -> None:
        state_expr = "struct(price, rating, reviews) AS state"
        record_expr = "struct(state, version, valid_to)"
        updates_df = PRODUCT.sightings(
            df.where("sale_date IS NOT NULL"), keep=["sale_date AS day"]
        )
        affected_ids_df = updates_df.select("product_id").distinct()
        existing_df = self.table.read(
            only=lambda history_df: history_df.join(
                affected_ids_df, "product_id", "left_semi"
            )
        )
        daily_df = (
            existing_df.selectExpr("*", state_expr)
            .selectExpr("product_id", "day", "state", f"{record_expr} AS stored")
            .unionByName(
                updates_df.selectExpr("product_id", "day", state_expr),
                allowMissingColumns=True,
            )
            .groupBy("product_id", "day")
            .agg(F.max("state").alias("state"), F.max("stored").alias("stored"))
        )
        changed_df = _assign_validity_periods(daily_df).where(
            f"NOT stored <=> {record_expr}"
        )
        self.table.upsert(changed_df.select("*", "state.*"), *batches)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .where("version IS NOT NULL")
            .withColumnRenamed("day", "valid_from")
        )


def _assign_validity_periods(daily_df: DataFrame) -> DataFrame:
    """Set ``version`` and ``valid_to`` where the state differs from the previous observed day.

    Each product's window partition has one row per day, regardless of sales volume.
    """
    asc_window = Window.partitionBy("product_id").orderBy("day")
    lookahead_window = asc_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_start = F.col("starts")
    flagged_df = daily_df.withColumn(
        "starts", ~F.lag("state").over(asc_window).eqNullSafe(F.col("state"))
    )
    return flagged_df.withColumns(
        {
            "version": F.when(
                is_start, F.count_if(is_start).over(asc_window).cast("int")
            ),
            "valid_to": F.when(
                is_start, F.min(F.when(is_start, F.col("day"))).over(lookahead_window)
            ),
        }
    )
