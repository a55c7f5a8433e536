"""Repurchase prediction using logistic regression on customer visit history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

_FEATURES = (
    "recency_days",
    "frequency",
    "tenure_days",
    "visits_half_year",
    "visits_year",
)


def predict_repurchase_probabilities(
    fact: DataFrame, scoring_date: date, months: int = 6
) -> DataFrame:
    """Predict each customer's probability of buying again within ``months`` of ``scoring_date``.

    The model is trained on the previous period, whose labels are known, so sales on or after the
    scoring date cannot leak into the predictions. ``returned`` holds the actual outcome.
    """
    dataset = materialize(
        _build_customer_features(fact, scoring_date, months), "customer-habits"
    )
    dataset = dataset.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _FEATURES)))
    )
    train_df = dataset.where("periods_back = 1").withColumn(
        "label", F.col("returned").cast("double")
    )
    scoring_df = dataset.where("periods_back = 0")

    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if 0 < positive_count < train_count:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, predictionCol="probability"
        )
        scored = regression.fit(train_df).transform(scoring_df)
    else:
        scored = scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (train_count + 2))
        )
    return scored.select(
        "customer_id", "recency_days", "frequency", "returned", "probability"
    )


def _build_customer_features(
    fact: DataFrame, scoring_date: date, months: int
) -> DataFrame:
    """Compute features and labels as of the scoring date and one period earlier, in one pass."""
    as_of = F.add_months(F.lit(scoring_date), -months * F.col("periods_back"))
    visits = (
        fact.select("customer_id", "full_date")
        .distinct()
        .withColumn("periods_back", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "age": F.datediff(as_of, "full_date"),
                "until": F.add_months(as_of, months),
            }
        )
    )
    return (
        visits.groupBy("customer_id", "periods_back")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
            F.expr("count_if(age > 0) AS frequency"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age BETWEEN 1 AND 182) AS visits_half_year"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS visits_year"),
            F.expr("bool_or(age <= 0 AND full_date < until) AS returned"),
        )
        .where("frequency > 0")
    )
