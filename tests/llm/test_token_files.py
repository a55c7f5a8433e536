"""Tests for token file round trips and rejection of invalid data."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
)
from tillstar.llm import queries
from tillstar.llm.queries import BYTE_TOKENIZER
from tillstar.llm.rans import CorruptBlockError, FrequencyTable
from tillstar.llm.token_files import read_token_files, write_token_files
from tillstar.llm.tokenizing import resolve_tokenizer_path
from tillstar.sources.stores import UnreadableTableError

SKEWED_TOKEN_IDS = np.minimum(np.random.default_rng(8).zipf(1.3, 1_200_000), 70_000)


@pytest.mark.parametrize(
    "ids",
    [
        SKEWED_TOKEN_IDS[:0],
        SKEWED_TOKEN_IDS[:1],
        SKEWED_TOKEN_IDS[:1025],
        np.full(3000, 4),
        SKEWED_TOKEN_IDS,
    ],
)
def test_blocks_round_trip(ids):
    table = FrequencyTable.from_counts(np.bincount(ids))
    assert table.decode(table.encode(ids)).tolist() == ids.tolist()


def test_block_compresses_near_entropy_and_decodes_from_checkpoint():
    counts = np.bincount(SKEWED_TOKEN_IDS)
    table = FrequencyTable.from_counts(counts)
    block = bytearray(table.encode(SKEWED_TOKEN_IDS))
    assert (
        8 * len(block)
        < 1.04 * -np.log2(counts[SKEWED_TOKEN_IDS] / len(SKEWED_TOKEN_IDS)).sum()
    )

    block[100_000] ^= 1  # Flip a bit to corrupt the first segment.
    assert (
        table.decode(block, 600_000, 1_100_000) == SKEWED_TOKEN_IDS[600_000:1_100_000]
    ).all()
    for corrupt_block in (block, block[:200_000], block[:10]):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_block)


def test_rejects_mismatched_frequency_table_and_unknown_ids():
    table, other_table = map(
        FrequencyTable.from_counts, np.array([[3, 0, 1], [1, 0, 3]])
    )
    with pytest.raises(CorruptBlockError):
        other_table.decode(table.encode(np.array([0, 2])))
    with pytest.raises(ValueError, match="lacks"):
        table.encode(np.array([1]))


def test_token_files_store_documents_in_order(spark, like_a_cluster, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n * 7 % 200, generate_text(n, n)) for n in range(200)),
    ]
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    write_token_files(documents(spark, rows), output_dir, tokenizer_path, end_id=70_000)
    stored = read_token_files(spark, output_dir).orderBy("start").collect()

    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in stored
    ) == Counter(
        (doc_id, *ids, 70_000)
        for (doc_id, _), ids in zip(
            rows,
            encode_with_reference_tokenizer(BYTE_TOKENIZER, (text for _, text in rows)),
        )
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    paths = sorted((tmp_path / "tokens" / "blocks").rglob("*.parquet"))
    starts = [
        start
        for path in paths
        for start in pq.ParquetFile(path).read()["start"].to_pylist()
    ]
    assert len(starts) > 1 and starts == sorted(starts)

    range_df = read_token_files(
        spark, output_dir, stored[40].start - 1, stored[90].start
    )
    assert range_df.orderBy("start").collect() == stored[40:90]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), output_dir, tokenizer_path, end_id=2)


def test_missing_table_raises_and_empty_corpus_returns_no_rows(spark, tmp_path):
    with pytest.raises(UnreadableTableError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_table_round_trip(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(BYTE_TOKENIZER, docs["text"])
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    actual = queries.token_file_round_trip(spark, str(data_root / "sf0.01")).collect()
    expected = zip(
        docs["doc_id"], starts, map(len, token_ids), map(zlib.crc32, token_ids)
    )
    assert sorted(actual) == list(expected)
