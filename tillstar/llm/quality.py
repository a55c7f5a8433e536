"""Calibrated kernel ridge regression classifier for text quality, trained on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to a sum of small matrices over all labelled rows. Isotonic regression then calibrates the
ridge scores into probabilities. It uses leave-one-out scores, so no holdout set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.ragged import Ragged
from tillstar.llm.tasks import Columns, map_batches, sum_over_partitions, make_text_udf
from tillstar.llm.text_statistics import STATISTICS, compute_text_statistics
from tillstar.llm.workspace import Workspace
from tillstar.operators.joins import skew_join

# For calibration, ridge scores are clipped to this range and binned to three decimal places.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_DIGITS = 3
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate a Gaussian kernel plus 1."""

    centre: np.ndarray
    frequencies: np.ndarray

    @property
    def count(self) -> int:
        """The number of features: a cosine and a sine per frequency, plus a bias term."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(angles), 1))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``calibration`` holds ascending ridge scores and their probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty text."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            batches = _split_into_batches(compute_text_statistics(texts))
            ridge_scores = [
                (self.features(batch) * self.weights).sum(axis=1) for batch in batches
            ]
            return pa.array(np.interp(np.concatenate(ridge_scores), *self.calibration))

        return make_text_udf(predict_probabilities, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    frequencies: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all labelled documents to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``).

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Other label values,
    null ids and extra columns are ignored. Multiple labels for an id are averaged, and duplicate
    documents each count as an example. With no training examples every text scores 1, so that
    nothing is rejected without evidence.
    """
    with Workspace(docs.sparkSession, "quality") as workspace:
        examples = workspace.keep(_build_training_examples(docs, labels))
        mean, std = _compute_mean_and_std(examples)
        normal_samples = np.random.default_rng(seed).normal(
            size=(len(STATISTICS), frequencies)
        )
        feature_map = FourierFeatures(mean, normal_samples / (bandwidth * std[:, None]))

        gram, rhs = _build_normal_equations(examples, feature_map)
        # Invert by eigendecomposition: OpenBLAS can deadlock in an LU inverse after the JVM fork.
        inverse = np.linalg.pinv(
            gram + penalty * np.eye(feature_map.count), hermitian=True
        )
        weights = inverse @ rhs
        score_bins = _compute_leave_one_out_scores(
            examples, feature_map, inverse, weights
        )
    return QualityModel(feature_map, weights, fit_isotonic_curve(score_bins))


def fit_isotonic_curve(score_bins: list[tuple[float, float, int]]) -> np.ndarray:
    """Fit an isotonic curve to (score, label sum, row count) bins by pooling adjacent violators.

    Returns two rows: the scores at both ends of each constant block, and their positive rates.
    """
    blocks = []
    for score, positives, count in sorted(score_bins):
        min_score = score
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            min_score, _, prev_positives, prev_count = blocks.pop()
            positives, count = positives + prev_positives, count + prev_count
        blocks.append((min_score, score, positives, count))
    knots = {
        bound: positives / count
        for *bounds, positives, count in blocks
        for bound in bounds
    }
    return np.array(list(knots.items()) or [(0.0, 1.0)]).T


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return Ragged(compute_text_statistics(texts).ravel(), offsets).to_lists()

    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    # Compute the statistics before the join to avoid shuffling the full text.
    statistics = make_text_udf(compute_statistics, "array<double>")("text").alias(
        "statistics"
    )
    return skew_join(docs.select("doc_id", statistics), valid_labels, ["doc_id"]).drop(
        "doc_id"
    )


def _compute_mean_and_std(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation.

    The standard deviation has a lower bound so that a constant statistic cannot dominate.
    """
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    mean_expr = F.array(*(F.zeroifnull(F.avg(column)) for column in columns))
    std_expr = F.array(
        *(F.greatest(F.stddev_pop(column), F.lit(0.05)) for column in columns)
    )
    mean, std = examples.agg(mean_expr, std_expr).first()
    return np.array(mean), np.array(std)


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    shape = (feature_map.count, feature_map.count + 1)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        partial_sum = np.zeros(shape)
        for features, labels in _iter_feature_batches(batches, feature_map):
            partial_sum += features.T @ np.column_stack([features, labels])
        return partial_sum.ravel()

    total = sum_over_partitions(examples, sum_products, shape[0] * shape[1]).reshape(
        shape
    )
    return total[:, :-1], total[:, -1]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin examples by leave-one-out score and return (score, label sum, row count) per bin."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for features, labels in _iter_feature_batches(batches, feature_map):
            leverage = (features @ inverse * features).sum(axis=1)
            scores = (features @ weights - leverage * labels) / (1 - leverage)
            yield scores.clip(*_SCORE_RANGE).round(_SCORE_DIGITS), labels

    scored = map_batches(examples, score_batches, "score double, label double")
    return scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect()


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = (
            batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        )
        yield from zip(
            map(feature_map, _split_into_batches(statistics)),
            _split_into_batches(batch["label"].to_numpy()),
        )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))
