"""Test join-based BPE encoding and decoding against the ``tokenizers`` library."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    encode_with_reference_tokenizer,
)
from tillstar.llm import queries
from tillstar.llm.bpe import BpeCodec
from tillstar.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillstar.llm.tokenizing import resolve_tokenizer_path


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("name", "broadcast"), [(BYTE_TOKENIZER, 200), (WORD_TOKENIZER, 0)]
)
def test_encode_matches_reference_for_frequent_and_rare_words(
    spark, like_a_cluster, name, broadcast
):
    encoded_df = BpeCodec(resolve_tokenizer_path(name)).encode(
        documents(spark, EDGE_CASE_DOCUMENTS), broadcast
    )
    rows = encoded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert [row.ids for row in rows] == encode_with_reference_tokenizer(
        name, (row.text for row in rows)
    )
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_decode_matches_reference_for_malformed_and_unknown_ids(spark, name):
    id_lists = [
        [],
        None,
        [5, 5],
        [5, 5],
        [127, 40, 10**6, None, 49407],
        [*range(100, 400)],
        [50256],
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(2)
    decoded_df = encoded_df.select(BpeCodec(resolve_tokenizer_path(name)).decode("ids"))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    assert [text for (text,) in decoded_df.collect()] == [
        tokenizer.decode(
            [i for i in ids or [] if i is not None], skip_special_tokens=False
        )
        for ids in id_lists
    ]


def test_empty_input_returns_no_rows(spark):
    codec = BpeCodec(resolve_tokenizer_path(BYTE_TOKENIZER))
    assert (
        codec.encode(documents(spark, [])).select(codec.decode("ids")).collect() == []
    )


def test_round_trip_on_sample_data(spark, data_root):
    sample = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    expected = {
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in zip(
            sample["doc_id"],
            sample["text"],
            encode_with_reference_tokenizer(BYTE_TOKENIZER, sample["text"]),
        )
    }
    assert (
        set(queries.bpe_round_trip(spark, str(data_root / "sf0.01")).collect())
        == expected
    )
