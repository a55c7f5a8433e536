"""Test the quality classifier's features, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tillstar.llm import queries
from tillstar.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic_curve
from tillstar.llm.text_statistics import STATISTICS, compute_text_statistics

LABELS_SCHEMA = "doc_id long, quality int, label string"


def make_low_quality_text(text, variant):
    """Create synthetic low-quality text by uppercasing, inserting symbols or repeating a phrase."""
    return [text.upper(), text.replace(" ", "### "), text[:30] * 20][variant % 3]


def test_text_statistics_match_known_values():
    text_features, empty_features, null_features = compute_text_statistics(
        pa.array(["Ab 12\nab 12\né#", "", None])
    )
    statistics = dict(zip(STATISTICS, text_features))
    assert (
        statistics["capitals"]
        == statistics["symbols"]
        == statistics["beyond_ascii"]
        == 1 / 14
    )
    assert (statistics["repeated_words"], statistics["repeated_lines"]) == (
        2 / 5,
        1 / 3,
    )
    assert not empty_features.any() and not null_features.any()


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 20_000)))(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel + 1, abs=0.03)


def test_isotonic_calibration_pools_adjacent_violators():
    curve = fit_isotonic_curve([(0.9, 2, 2), (0.1, 0, 3), (0.4, 1, 1), (0.5, 0, 3)])
    assert curve.tolist() == [[0.1, 0.4, 0.5, 0.9], [0, 0.25, 0.25, 1]]


def test_classifies_unlabelled_documents_with_edge_case_rows(spark):
    texts = [generate_text(n, 30 + n % 200, line_words=25) for n in range(600)]
    rows = [
        (n, make_low_quality_text(text, n) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0), None) for n in range(400)]
    labels += [
        (1, 1, None),
        (None, 0, None),
        (9001, None, None),
        (9004, 7, None),
        (10**6, 0, None),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])

    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = docs.select("doc_id", model.score("text")).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert [scores[n] >= 0.7 for n in range(400, 600)] == [
        n % 4 > 0 for n in range(400, 600)
    ]
    assert scores[9001] == scores[9002]


@pytest.mark.parametrize(("rows", "expected"), [([], 1.0), ([(1, "only junk")], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, expected):
    model = fit_quality_model(
        documents(spark, rows), spark.createDataFrame([(1, 0, None)], LABELS_SCHEMA)
    )
    scores_df = documents(spark, EDGE_CASE_DOCUMENTS).select(model.score("text"))
    assert set(scores_df.collect()) == {(expected,)}


def test_held_out_accuracy_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    held_out_df = queries.quality_scores(spark, sf_dir).where("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.02
