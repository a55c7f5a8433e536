"""Run the data quality checks against a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.rows import count_table_rows
from tillstar.quality import audits, cleansing, plausibility, profiling, star_checks
from tillstar.reports.totals import SalesTotals
from tillstar.sources.stores import read_input, create_scratch_store
from tillstar.warehouse.star import PRODUCT, Star


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts and value ranges for each column of the raw table."""
    return profiling.profile_columns(read_input(spark, data_dir, "raw_sales"))


def key_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which attributes functionally depend on their entity's id."""
    return profiling.check_key_dependencies(read_input(spark, data_dir, "raw_sales"))


def repeated_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sale line ids and their double-counted revenue."""
    return profiling.find_duplicate_sale_ids(read_input(spark, data_dir, "raw_sales"))


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and affected revenue for each plausibility rule."""
    return plausibility.count_rule_violations(read_input(spark, data_dir, "raw_sales"))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants that split report groups, each with its canonical spelling."""
    return plausibility.find_spelling_variants(read_input(spark, data_dir, "raw_sales"))


def raw_sales_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales, impute missing ids, normalize labels and null out invalid values."""
    raw = read_input(spark, data_dir, "raw_sales")
    return cleansing.cleanse(raw, create_scratch_store(spark, "cleansed"))


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows rejected from the fact table, with the keys they are missing."""
    return star_checks.find_fact_rejects(read_input(spark, data_dir, "raw_sales"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that have multiple rows in a dimension."""
    return star_checks.find_duplicate_keys(
        Star.derived_from(read_input(spark, data_dir, "raw_sales"))
    )


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue across the raw table, fact table and report joins."""
    raw = read_input(spark, data_dir, "raw_sales")
    return star_checks.reconcile(raw, Star.derived_from(raw))


def category_revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out on duplicate product ids inflates each category's revenue."""
    star = Star.derived_from(read_input(spark, data_dir, "raw_sales"))
    return star_checks.measure_category_revenue_inflation(star)


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the stored fact table that have no matching dimension row."""
    return star_checks.orphans(Star.of_earlier_load(spark, data_dir))


def dim_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates from rebuilding the stored product dimension."""
    rebuilt = PRODUCT.sightings(read_input(spark, data_dir, "raw_sales"))
    stored = read_input(spark, data_dir, "stored_product")
    return star_checks.diff_dimension(stored, rebuilt, PRODUCT.key)


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in the stored star schema."""
    return count_table_rows(Star.of_earlier_load(spark, data_dir).tables())


def report_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of each of the eighteen reports."""
    return audits.count_report_rows(
        SalesTotals.of(read_input(spark, data_dir, "raw_sales"))
    )


def feed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, corrected, duplicate, missing-key and late rows in each feed batch."""
    return audits.audit_feed_batches(read_input(spark, data_dir, "sales_feed"))
