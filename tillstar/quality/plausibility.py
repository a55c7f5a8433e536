"""Business rule checks for values that pass type validation on load but distort reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import sum_or_zero
from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize

# Conditions that every sales row should satisfy. A rule is skipped where it evaluates to null.
RULES = {
    "age_is_plausible": "customer_age BETWEEN 0 AND 120",
    "email_is_an_address": "customer_email LIKE '%_@_%'",
    "product_has_a_name": "lower(trim(product_name)) NOT IN ('', 'n/a', 'null')",
    "price_is_positive": "product_price > 0",
    "rating_is_on_the_scale": "product_rating BETWEEN 1 AND 5",
    "stock_is_not_negative": "product_quantity >= 0",
    "amount_has_the_sign_of_quantity": "sale_total_price * sale_quantity >= 0",
    "amount_is_within_list_price": "abs(sale_total_price) <= abs(product_price * sale_quantity)",
    "sold_after_release": "sale_date >= product_release_date",
    "sold_before_expiry": "sale_date <= product_expiry_date",
}

# String columns used as grouping keys in the standard reports.
REPORT_LABELS = (
    "product_name",
    "product_category",
    "customer_first_name",
    "customer_last_name",
    "customer_country",
    "store_name",
    "store_city",
    "store_country",
    "supplier_name",
    "supplier_country",
)


def count_rule_violations(
    raw: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Validate every sales row against all ``rules`` in a single pass.

    Returns one row per ``rule`` with the number of rows checked, the number of violations, the
    affected revenue, and the lowest violating line id as an example.
    """

    def build_rule_metrics(name: str, condition: str) -> Column:
        is_violation = ~F.expr(condition)
        return F.struct(
            F.lit(name).alias("rule"),
            F.count(is_violation).alias("rows_checked"),
            F.count_if(is_violation).alias("violations"),
            sum_or_zero(F.when(is_violation, F.col("sale_total_price"))).alias(
                "revenue_affected"
            ),
            F.min(F.when(is_violation, F.col("id"))).alias("example_id"),
        )

    metrics = F.array(
        *(build_rule_metrics(name, condition) for name, condition in rules.items())
    )
    return raw.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def find_spelling_variants(
    raw: DataFrame, columns: Sequence[str] = REPORT_LABELS
) -> DataFrame:
    """Find spelling variants that split a report group and map each to its canonical spelling.

    Matching ignores surrounding spaces, case, width and Unicode form, but is accent-sensitive.
    The canonical spelling is the most frequent one, with ties broken by lowest code point order.
    """
    spelling_counts = (
        raw.unpivot("sale_total_price", list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("sale_total_price").alias("revenue"),
        )
        .where("spelling IS NOT NULL")
    )
    match_key = F.collate(F.trim("spelling"), "UNICODE_CI")
    spellings = materialize(spelling_counts, "spellings").withColumn("name", match_key)
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    canonical = spellings.groupBy("column_name", "name").agg(
        most_frequent.alias("usual_spelling"), F.count("*").alias("spellings")
    )
    return (
        skew_join(spellings, canonical.where("spellings > 1"), ["column_name", "name"])
        .where("spelling <> usual_spelling")
        .select("column_name", "spelling", "usual_spelling", "row_count", "revenue")
    )
