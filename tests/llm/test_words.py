"""Tests that batched words, shingles and token IDs match per-text reference results."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, extract_shingles, extract_words
from tillstar.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillstar.llm.tokenizing import Encoder, resolve_tokenizer_path
from tillstar.llm.words import WordBatch

FRAGMENTS = [*"aAbZ.,'s1 \n\t\r\x00\x1c\x85\xa0\u2003\u3000éÉßµ×\u0301Σ東😀"]
FRAGMENTS += ["abcdefgh", "!", "-", "÷", "'ll", "<|endoftext|>"]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
TEXTS = st.lists(st.none() | EDGE_CASE_TEXT | st.text(), max_size=6)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 3))
def test_hashing_preserves_shingle_overlaps(texts, width):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(extract_words(text)) for text in texts]
    hash_sets = [set(row) for row in words.shingles(width).distinct().rows()]
    shingle_sets = [extract_shingles(text, width) for text in texts]
    expected_overlaps = [len(a & b) for a in shingle_sets for b in shingle_sets]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == expected_overlaps


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request):
    return Encoder(Tokenizer.from_file(str(resolve_tokenizer_path(request.param))))


def assert_matches_reference_tokenizer(encoder, texts):
    ids = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    assert [row.tolist() for row in ids.rows()] == [[*row.ids, 7] for row in expected]


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_reference(encoder, texts):
    assert encoder.is_word_local
    assert_matches_reference_tokenizer(encoder, texts)


def test_word_cache_size_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr("tillstar.llm.tokenizing._REMEMBERED_WORDS", 100)
    assert_matches_reference_tokenizer(
        encoder, [text for _, text in EDGE_CASE_DOCUMENTS]
    )
    assert_matches_reference_tokenizer(encoder, ["one more"])
    assert len(encoder) <= 100


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer)
    assert not encoder.is_word_local
    assert_matches_reference_tokenizer(encoder, ["One, two.\nThree", None])
