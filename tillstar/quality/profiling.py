"""Profile the raw table before dimensional modelling."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.functions.measures import sum_or_zero
from tillstar.operators.rows import labels, union_all, union_with_table_name
from tillstar.warehouse.star import DIMENSIONS, FACT_KEYS


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, and min/max or max string length.

    Every column is scanned once, and value counts are partially aggregated before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    profiles = union_all(
        _profile_column_group(df, columns, is_text=dtype == "string")
        for dtype, columns in columns_by_type.items()
    )
    all_columns = labels(df.sparkSession, "column_name", df.columns)
    count_cols = ["row_count", "null_count", "distinct_count"]
    return all_columns.join(profiles, "column_name", "left").fillna(0, count_cols)


def _profile_column_group(
    df: DataFrame, columns: list[str], is_text: bool
) -> DataFrame:
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
    range_value = F.lit(None) if is_text else F.col("value")
    length = F.length("value") if is_text else F.lit(None).cast("int")
    return (
        unpivoted.groupBy("place", "value")
        .count()
        .groupBy(F.lit(columns)[F.col("place")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min(range_value).cast("string").alias("min_value"),
            F.max(range_value).cast("string").alias("max_value"),
            F.max(length).alias("max_length"),
        )
    )


def check_key_dependencies(raw: DataFrame) -> DataFrame:
    """Check whether each customer, product and seller attribute functionally depends on its id."""
    attributes_by_key = {
        FACT_KEYS[entity]: [
            name for name in raw.columns if name.startswith(f"{entity}_")
        ]
        for entity in (dimension.entity for dimension in DIMENSIONS)
    }
    return measure_functional_dependencies(raw, attributes_by_key)


def measure_functional_dependencies(
    df: DataFrame, attributes_by_key: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count functional dependency violations per key column and attribute; null counts as a value.

    ``conflicting_keys`` counts the keys with multiple values, and ``deviating_rows`` counts the
    rows that differ from their key's most frequent value.
    """

    def count_deviations(key: str, columns: Sequence[str]) -> DataFrame:
        string_values = F.array(*(F.col(name).cast("string") for name in columns))
        per_key = (
            df.where(F.isnotnull(key))
            .select(
                F.col(key).alias("key"),
                F.posexplode(string_values).alias("place", "value"),
            )
            .groupBy("place", "key", "value")
            .count()
            .groupBy("place", "key")
            .agg((F.sum("count") - F.max("count")).alias("deviating"))
            .select(
                F.lit(list(columns))[F.col("place")].alias("attribute"), "deviating"
            )
        )
        all_attributes = labels(df.sparkSession, "attribute", columns)
        return union_all([per_key, all_attributes], fill_missing=True)

    deviations = {
        key: count_deviations(key, columns)
        for key, columns in attributes_by_key.items()
    }
    return (
        union_with_table_name(deviations, "key_column")
        .groupBy("key_column", "attribute")
        .agg(
            F.count("deviating").alias("key_count"),
            F.count_if(F.col("deviating") > 0).alias("conflicting_keys"),
            F.zeroifnull(F.sum("deviating")).alias("deviating_rows"),
        )
    )


def find_duplicate_sale_ids(raw: DataFrame) -> DataFrame:
    """Find duplicate line ids, distinguishing exact duplicates from different rows sharing an id.

    Rows are compared by fingerprint, so only three narrow columns are shuffled instead of fifty.
    """
    variants = (
        raw.where("id IS NOT NULL")
        .groupBy("id", "sale_total_price", fingerprint(raw.columns))
        .agg(F.count("*").alias("copies"))
    )
    duplicate_count = F.col("copies") - 1
    return (
        variants.groupBy("id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.sum(duplicate_count).alias("surplus_rows"),
            sum_or_zero(duplicate_count * F.col("sale_total_price")).alias(
                "surplus_revenue"
            ),
        )
        .where("row_count > 1")
    )
