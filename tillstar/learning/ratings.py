"""Product rating prediction from catalogue attributes, using ridge regression."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

_CATEGORICAL_FEATURES = ("category", "brand", "material", "color", "size")
_NUMERIC_FEATURES = ("price", "weight")

# Regularisation roughly halves the coefficient of a value seen in this many training products.
_EVIDENCE_THRESHOLD = 2.0


def estimate_ratings(
    products: DataFrame, test_every: int = 5, num_features: int = 2**14
) -> DataFrame:
    """Predict a rating for every product. Expects one row per product id.

    Rated products whose id is divisible by ``test_every`` are held out with the ``role`` "test",
    to estimate the accuracy of predictions for "unrated" products. Feature hashing keeps the
    model size independent of the catalogue size and handles unseen values.
    """
    role_sql = f"""CASE WHEN rating IS NULL THEN 'unrated'
                    WHEN product_id % {test_every} = 0 THEN 'test'
                    ELSE 'train' END"""
    dataset = products.selectExpr(
        "product_id",
        f"{role_sql} AS role",
        "rating",
        *(f"lower(trim({name})) AS {name}" for name in _CATEGORICAL_FEATURES),
        *(
            f"IF({name} >= 0, log1p({name}), NULL) AS {name}"
            for name in _NUMERIC_FEATURES
        ),
    )
    dataset = materialize(dataset, "product-attributes")
    is_training = F.col("role") == "train"
    label = F.col("rating").cast("double")
    train_count, min_rating, max_rating, *means = (
        dataset.where(is_training)
        .agg(F.count("*"), F.min(label), F.max(label), *map(F.avg, _NUMERIC_FEATURES))
        .first()
    )

    prediction = F.lit(min_rating).cast("double")
    if min_rating != max_rating:
        # Centre the numeric features, so that a missing value is equivalent to the mean.
        centred = {
            name: F.col(name) - (mean or 0.0)
            for name, mean in zip(_NUMERIC_FEATURES, means)
        }
        hasher = FeatureHasher(
            inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
            outputCol="features",
            numFeatures=num_features,
        )
        features_df = hasher.transform(dataset.withColumns(centred))
        ridge = LinearRegression(
            regParam=_EVIDENCE_THRESHOLD / train_count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        model = ridge.fit(features_df.where(is_training).withColumn("label", label))
        dataset = model.transform(features_df)
        prediction = F.least(
            F.greatest("prediction", F.lit(min_rating)), F.lit(max_rating)
        )
    return dataset.select(
        "product_id", "role", "rating", prediction.alias("predicted_rating")
    )
