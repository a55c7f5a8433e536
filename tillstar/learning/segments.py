"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.customers import buying_profiles
from tillstar.sources.scratch import materialize

_RFM_FEATURES = ("recency_days", "frequency", "monetary")


def segment_customers(
    fact: DataFrame, scoring_date: date, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``segment`` to each customer's buying profile, numbered from 0 by ascending spend.

    The features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    profiles = materialize(buying_profiles(fact, scoring_date), "buying-profiles")
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_FEATURES
    ]
    stats = profiles.agg(
        *(
            F.struct(F.min(col) < F.max(col), F.avg(col), F.stddev_pop(col))
            for col in log_cols
        )
    ).first()
    if not any(has_variance for has_variance, _, _ in stats):
        return profiles.withColumn("segment", F.lit(0))

    scaled_cols = (
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (has_variance, mean, stddev) in zip(log_cols, stats)
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = F.lit(
        sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    )
    segment = (F.array_position(clusters_by_spend, F.col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )
