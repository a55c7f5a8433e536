"""Fix data quality issues in the raw table before the star schema is built from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.operators.rows import union_all
from tillstar.quality.plausibility import REPORT_LABELS, RULES, find_spelling_variants
from tillstar.schemas import RAW_SALES, RAW_TABLE
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import TableStore
from tillstar.warehouse.star import DIMENSIONS, FACT_KEYS, Dimension

# Maps each column to its validation rule; values that violate the rule are set to null.
_NULLIFY_RULES = {
    "customer_age": "age_is_plausible",
    "customer_email": "email_is_an_address",
    "product_rating": "rating_is_on_the_scale",
}
_PATCHED_COLUMNS = (
    *REPORT_LABELS,
    *(FACT_KEYS[dimension.entity] for dimension in DIMENSIONS),
)


def cleanse(raw: DataFrame, target: TableStore) -> DataFrame:
    """Write a cleansed copy of the raw table to another store and return it.

    Identical rows with the same line id are deduplicated and counted in ``copies``. A missing
    customer, product or seller id is imputed if exactly one id matches the row's attributes. Labels
    are normalized to their canonical spelling, and invalid ages, emails and ratings are set to
    null. ``repaired`` lists the changed columns. All fixes are computed from the original values,
    so they never cascade.
    """
    with ScratchDir(raw.sparkSession, "cleansing") as scratch:
        sales = scratch.keep(
            _deduplicate_sales(raw).withColumn("line", F.monotonically_increasing_id())
        )
        # Compute patches on narrow projections so that the fifty-column table is joined only once.
        patch_dfs = [
            _build_spelling_patches(sales, raw),
            *(_build_missing_id_patches(sales, dim) for dim in DIMENSIONS),
        ]
        patch_map = F.map_from_entries(
            F.collect_list(F.struct("column_name", "value"))
        ).alias("patch")
        patches = scratch.keep(union_all(patch_dfs).groupBy("line").agg(patch_map))

        updates = {
            name: _apply_patch(name)
            for name in RAW_SALES
            if name in (*_PATCHED_COLUMNS, *_NULLIFY_RULES)
        }
        changed_cols = (
            F.when(~value.eqNullSafe(F.col(name)), name)
            for name, value in updates.items()
        )
        patched = sales.join(patches, "line", "left").withColumns(
            {**updates, "repaired": F.concat_ws(",", *changed_cols)}
        )
        return target.replace(
            RAW_TABLE, patched.select(*RAW_SALES, "copies", "repaired")
        )


def _deduplicate_sales(raw: DataFrame) -> DataFrame:
    """Collapse exact duplicates, keeping all null-id rows since they may be distinct sales."""
    deduped = (
        raw.where("id IS NOT NULL")
        .groupBy(*RAW_SALES)
        .agg(F.count("*").alias("copies"))
    )
    return deduped.unionByName(
        raw.where("id IS NULL").selectExpr(*RAW_SALES, "1L AS copies")
    )


def _build_spelling_patches(sales: DataFrame, raw: DataFrame) -> DataFrame:
    spellings = sales.unpivot("line", list(REPORT_LABELS), "column_name", "spelling")
    variants = skew_join(
        spellings.dropna(), find_spelling_variants(raw), ["column_name", "spelling"]
    )
    return variants.selectExpr("line", "column_name", "usual_spelling AS value")


def _build_missing_id_patches(sales: DataFrame, dimension: Dimension) -> DataFrame:
    key = FACT_KEYS[dimension.entity]
    attributes = [f"{dimension.entity}_{name}" for name in dimension.attributes]
    with_attributes = sales.select("line", key, *attributes).dropna(
        "all", subset=attributes
    )
    id_ranges = with_attributes.groupBy(attributes).agg(
        F.min(key).alias("owner"), F.max(key).alias("last")
    )
    imputed = skew_join(
        with_attributes.where(F.isnull(key)),
        id_ranges.where("owner = last"),
        attributes,
    )
    return imputed.selectExpr(
        "line", f"'{key}' AS column_name", "string(owner) AS value"
    )


def _apply_patch(column: str) -> Column:
    if column in _NULLIFY_RULES:
        return F.when(F.expr(RULES[_NULLIFY_RULES[column]]), F.col(column))
    return F.coalesce(F.col("patch")[column].cast(RAW_SALES[column]), column)
