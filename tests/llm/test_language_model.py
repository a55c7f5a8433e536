"""Test the language model's normalisation, token counts and ability to learn from context."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    extract_words,
)
from tillstar.llm import queries
from tillstar.llm.language_model import LanguageModel
from tillstar.llm.log_bilinear import LogBilinear
from tillstar.llm.ragged import Ragged

END = " "


def test_network_is_normalised_and_learns_cyclic_sequence():
    network = LogBilinear(np.full(40, 1 / 40), 16, 2, 16, 0.2)
    rng = np.random.default_rng(9)
    sequences = Ragged(
        (np.arange(200_000) % 40).astype(np.uint16), np.arange(0, 200_001, 1000)
    )
    initial_params = network.initial(rng)
    trained_params, tokens_seen = network.train(initial_params, [sequences], rng)
    assert tokens_seen == 200_000
    assert network.log_probabilities(initial_params, sequences) == pytest.approx(
        math.log(1 / 40), abs=1e-5
    )
    assert network.log_probabilities(trained_params, sequences).mean() > math.log(0.5)

    continuations = np.array([[3, 4, symbol] for symbol in range(40)], np.uint16)
    log_probs = network.log_probabilities(
        trained_params, Ragged(continuations.ravel(), np.arange(0, 121, 3))
    )
    assert (
        np.exp(log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)
        and log_probs[2::3].argmax() == 5
    )


def test_counts_are_exact_for_broadcast_joined_and_unseen_tokens(spark, like_a_cluster):
    rows = [*((n, generate_text(n, n)) for n in range(100)), *EDGE_CASE_DOCUMENTS]
    held_out_mask = [doc_id is not None and doc_id % 2 == 0 for doc_id, _ in rows]
    doc_tokens = [[*extract_words(text), END] for _, text in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(doc_tokens, held_out_mask)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            round(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                4,
            ),
        )
        for (doc_id, _), held_out, tokens in zip(rows, held_out_mask, doc_tokens)
    ]

    untrained_model = LanguageModel(
        symbols=20, broadcast_tokens=200, learning_rate=0, mixings=1
    )
    actual = untrained_model.score(
        documents(spark, rows), F.col("doc_id") % 2 == 0
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 4)) for row in actual) == Counter(
        expected
    )
    # An untrained network equals the unigram model, so the shared symbol's probability must be
    # split exactly among the tokens that map to it.
    assert all(row.score == pytest.approx(row.base_score, rel=1e-5) for row in actual)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(10)
    phrases = [f"a{n} b{n} c{n}" for n in range(30)]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(1500)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 300))
    docs = documents(spark, list(enumerate([shuffled_text, *texts], -1)))
    scores_df = LanguageModel().score(docs, F.col("doc_id") <= 0).where("held_out")
    shuffled, original = scores_df.orderBy("doc_id").collect()
    assert shuffled.base_score == pytest.approx(original.base_score)
    assert (
        original.score > 0.6 * original.base_score
        and shuffled.score < shuffled.base_score
    )


def test_scores_are_zero_without_training_data(spark):
    model = LanguageModel(mixings=1)
    assert model.score(documents(spark, []), F.lit(False)).collect() == []
    scores_df = model.score(documents(spark, [(1, "two words")]), F.lit(True))
    assert scores_df.collect() == [(1, True, 3, 0, 0, 0, 0, 1)]


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark, data_root):
    scores_df = queries.language_model_scores(spark, str(data_root / "sf0.01")).where(
        "held_out"
    )
    model_score, baseline_score = scores_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert model_score > 0.98 * baseline_score
