"""Test that each corpus pipeline stage's output propagates to the next stage."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    replace_words,
    encode_with_reference_tokenizer,
    generate_text,
)
from tillstar.llm.queries import WORD_TOKENIZER
from tillstar.sources.scratch import materialize


def store_labels(store, labels):
    store.replace(
        "labels", store.spark.createDataFrame(labels, "doc_id long, quality int")
    )


def test_packed_output_matches_cleaned_corpus(spark, store):
    clean_texts = {n: generate_text(n, 100 + n, line_words=40) for n in range(120)}
    spam_texts = {n: "BUY!! NOW!! " * n for n in range(200, 240)}
    passage = " ".join(clean_texts[5].split()[10:70])
    dirty_texts = {
        300: clean_texts[1],
        301: replace_words(clean_texts[2], [50]),
        302: f"{generate_text(302, 99, 40)} {passage} {generate_text(1302, 20)}",
        303: f"{generate_text(303, 150, 40)} jo@example.com",
    }
    store.replace(
        "documents",
        documents(spark, list((clean_texts | spam_texts | dirty_texts).items())),
    )
    labelled_ids = (*range(100), *range(200, 230), 302, 303)
    store_labels(store, [(n, int(n not in spam_texts)) for n in labelled_ids])

    corpus_pipeline.main([store.folder, store.path("sequences")], spark)
    expected = clean_texts | {302: dirty_texts[302].replace(f"{passage} ", "")}
    other_doc_words = set(re.findall(r"\w+", " ".join(expected.values()).lower()))
    body = dirty_texts[303].removesuffix("jo@example.com")
    sanitised_body = re.sub(
        r"\w+",
        lambda match: match[0] if match[0].lower() in other_doc_words else "",
        body,
    )
    expected[303] = f"{sanitised_body}[EMAIL]"
    actual = {
        doc_id: np.frombuffer(sequence.ids, "<u4")[
            offset : offset + length - 1
        ].tolist()
        for sequence in store.read("sequences").collect()
        for offset, length, doc_id, _ in sequence.pieces
    }
    assert actual == dict(
        zip(
            expected, encode_with_reference_tokenizer(WORD_TOKENIZER, expected.values())
        )
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_cleaning_stages_preserve_input_schema(spark, store, rows):
    store_labels(store, [])
    docs = documents(spark, rows).withColumns(
        {
            "n_chars": F.lit(None).cast("long"),
            "pii_spans": F.lit(1),
            "removed_spans": F.lit(2),
        }
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    input_dtypes = docs.dtypes
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, store.folder), "test")
        assert docs.dtypes == input_dtypes

    cleaned_rows = docs.collect()
    expected_ids = {doc_id for doc_id, _ in rows} - {None, 9005}
    assert sorted(row.doc_id for row in cleaned_rows) == sorted(expected_ids)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in cleaned_rows
    )
    assert_extra_columns_preserved(cleaned_rows)
    assert {
        chunk.doc_id for chunk in packing_stage(spark, docs, store.folder).collect()
    } == expected_ids
