"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.keys import month_index
from tillstar.functions.measures import safe_divide, total, sum_or_zero
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_join
from tillstar.operators.ranking import add_exclusive_running_totals
from tillstar.sources.scratch import materialize

RFM_SCORE_LEVELS = 5

# Score column -> SQL expression to rank by. Higher values are better.
_RFM_RANK_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def buying_profiles(fact: DataFrame, scoring_date: date) -> DataFrame:
    """Compute each customer's recency, distinct purchase days and spend before ``scoring_date``."""
    customers = fact.where(F.col("full_date") < scoring_date).groupBy("customer_id")
    return customers.agg(
        F.datediff(F.lit(scoring_date), F.max("full_date")).alias("recency_days"),
        F.count_distinct("full_date").alias("frequency"),
        sum_or_zero("total_price").alias("monetary"),
    )


def compute_rfm_scores(fact: DataFrame, scoring_date: date) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5.

    Scores are quintiles based on the share of customers who rank strictly lower, so ties get the
    same score. The exact lower bound of each quintile is computed first. Customers are then
    scored against those few cut points, which avoids a global sort or a join.
    """
    profiles = materialize(buying_profiles(fact, scoring_date), "buying-profiles")
    stack_args = ", ".join(
        f"'{score}', CAST({expr} AS decimal(22,2))"
        for score, expr in _RFM_RANK_EXPRESSIONS.items()
    )
    histogram = (
        profiles.selectExpr(
            f"stack({len(_RFM_RANK_EXPRESSIONS)}, {stack_args}) AS (score, merit)"
        )
        .groupBy("score", "merit")
        .count()
    )
    cut_points = (
        add_exclusive_running_totals(
            histogram, ["score"], [F.asc("merit")], {"worse": F.col("count")}
        )
        .groupBy(
            "score",
            F.expr(f"1 + {RFM_SCORE_LEVELS} * worse DIV {profiles.count()} AS grade"),
        )
        .agg(F.min("merit").alias("least_merit"))
        .collect()
    )

    def assign_quintile(score: str) -> Column:
        candidates = (
            F.when(
                F.expr(_RFM_RANK_EXPRESSIONS[score]) >= cut_point.least_merit,
                cut_point.grade,
            )
            for cut_point in cut_points
            if cut_point.score == score
        )
        return F.array_max(F.array(F.lit(1), *candidates))

    return profiles.withColumns(
        {score: assign_quintile(score) for score in _RFM_RANK_EXPRESSIONS}
    )


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort.

    Both windows have at most one row per month in each partition, regardless of purchase volume.
    """
    active_months = (
        fact.groupBy("customer_id", F.trunc("full_date", "month").alias("month"))
        .agg(total("total_price").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), total("revenue").alias("total_revenue")
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "total_revenue",
    )


def resolve_customer_identities(raw: DataFrame) -> DataFrame:
    """Resolve accounts linked by shared email addresses to one person, and sum their spend.

    Addresses are trimmed and ASCII-lowercased before matching; values without an "@" are not
    matched. ``person_id`` is the lowest of the person's account ids.
    """
    emails = (
        raw.where("sale_customer_id IS NOT NULL")
        .groupBy(F.col("sale_customer_id").alias("node"), "customer_email")
        .agg(total("sale_total_price").alias("spent"))
    )
    emails = materialize(emails, "customer-emails")
    normalized_email = F.translate(
        F.trim("customer_email"), ascii_uppercase, ascii_lowercase
    )
    components = connected_components(
        emails.where(F.col("customer_email").contains("@")).select(
            "node", normalized_email.alias("link")
        )
    )

    accounts = (
        emails.groupBy("node")
        .agg(total("spent").alias("spent"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS customer_id", "ifnull(component, node) AS component", "spent"
        )
    )
    accounts = materialize(accounts, "accounts")
    persons = accounts.groupBy("component").agg(
        F.min("customer_id").alias("person_id"),
        F.count("*").alias("accounts"),
        sum_or_zero("spent").alias("person_spent"),
    )
    return skew_join(accounts, persons, ["component"]).drop("component", "spent")
