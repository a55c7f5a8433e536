"""Test bottom-k sketch fingerprints against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    generate_text,
    extract_shingles,
)
from tillstar.llm.fingerprints import BottomKSketch, to_hex_string

SKETCH = BottomKSketch(size=256)


def estimate_metrics(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(SKETCH.of("a").alias("a"), SKETCH.of("b").alias("b"))
    return sketches_df.select(
        SKETCH.resemblance("a", "b"),
        SKETCH.containment("a", "b"),
        SKETCH.distinct_shingles("a"),
    ).collect()


def compute_exact_metrics(text_a, text_b):
    a = extract_shingles(text_a)
    b = extract_shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_metrics_are_exact_for_small_sets(spark):
    texts = [None, "", "One", "oNE\n", "a " * 500]
    texts += [
        generate_text(1, 50),
        generate_text(1, 90),
        replace_words(generate_text(1, 90), [9]),
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_metrics(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    base_text = generate_text(2, 30_000)
    texts = [
        base_text,
        generate_text(2, 10_000),
        replace_words(base_text, range(0, 30_000, 20)),
        generate_text(3, 20_000),
    ]
    *estimates, short_text_estimate = estimate_metrics(
        spark, [(text, base_text) for text in (*texts, "far too small")]
    )
    for text, (resemblance, containment, count) in zip(texts, estimates):
        exact = compute_exact_metrics(text, base_text)
        assert (resemblance, containment) == pytest.approx(exact[:2], abs=0.1)
        assert count == pytest.approx(exact[2], rel=0.2)
    assert short_text_estimate == (0, None, 1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(4, 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    docs = documents(spark, [*chunks, *chunks[:3], (2, " ".join(words)), (None, None)])
    sketches_df = docs.withColumn("hash", SKETCH.of("text"))
    merged = dict(SKETCH.merge_groups(sketches_df, ["doc_id"], "hash").collect())
    assert merged[1] == merged[2] and len(merged[1]) == 256 and merged[None] == []


def test_fingerprints_match_iff_shingle_sets_match(spark):
    fingerprint_col = to_hex_string(F.col("sketch"))
    docs = documents(spark, EDGE_CASE_DOCUMENTS).withColumn("sketch", SKETCH.of("text"))
    actual = {
        (extract_shingles(text), fingerprint)
        for text, fingerprint in docs.select("text", fingerprint_col).collect()
    }
    assert (
        len(actual)
        == len(dict(actual))
        == len({fingerprint for _, fingerprint in actual})
    )
    assert documents(spark, []).select(SKETCH.of("text")).collect() == []
