"""Byte-pair encoding and decoding using lookup tables of distinct words and token pieces.

A corpus has far fewer distinct words than word occurrences, so BPE merges run once per distinct
word and the token ids are joined back to each occurrence. Results match the ``tokenizers`` library
without added special tokens, truncation or padding.
"""

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from tillstar.llm.documents import (
    KEY_COLUMNS,
    select_keyed_texts,
    make_unique_column_name,
    text_or_empty,
    join_document_results,
)
from tillstar.llm.frequencies import find_count_threshold
from tillstar.llm.ragged import Ragged, lengths_to_offsets
from tillstar.llm.tasks import slice_by_size, ship_library, make_text_udf
from tillstar.llm.tokenizing import LATIN_LETTERS, encoder_for, read_tokenizer
from tillstar.llm.workspace import Workspace

# Words include their leading whitespace, as in the tokenizer's own pre-tokenization. A period or
# comma after Latin letters is a separate word, which shrinks the word table by a third.
_WORD_PATTERN = (
    rf"[ {LATIN_LETTERS}][{LATIN_LETTERS}]+(?=[ .,\n])|[.,](?=[ \n])|(?U:\s*\S+|\s+)"
)
_MAX_BROADCAST_WORD_LENGTH = 24
# Each lookup rehashes the frequent-word table, so lookups use larger batches than the other steps.
_WORDS_PER_LOOKUP = 1 << 20
_ITEMS_PER_BATCH = 1 << 18


class BpeCodec:
    """Encodes and decodes text using a tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_path: str | os.PathLike):
        self._definition = read_tokenizer(tokenizer_path)
        encoder = encoder_for(self._definition)
        if not encoder.is_word_local:
            raise ValueError(
                "this tokenizer looks beyond a word, so a word has no ids of its own"
            )
        self.id_type = np.min_scalar_type(max(encoder.tokenizer.get_vocab().values()))

    def word_table(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its ``count``, and ``ids`` packed as ``id_type``."""

        def encode(words: pa.Array) -> pa.Array:
            ids = encoder_for(self._definition).encode_words(words)
            return ids.holding(ids.values.astype(self.id_type)).to_bytes()

        word_counts = (
            docs.select(F.explode(_pretokenize()).alias("word")).groupBy("word").count()
        )
        return word_counts.withColumn("ids", make_text_udf(encode, "binary")("word"))

    def encode(self, docs: DataFrame, max_broadcast_words: int = 2**19) -> DataFrame:
        """Add the token ``ids`` of each full text; null or empty text gives an empty array.

        Up to ``max_broadcast_words`` short, frequent words are joined map-side to avoid shuffling
        hot keys. The rest go through a shuffle join and are reassembled by position. Duplicate
        rows and null document ids are encoded normally. All rows and columns are preserved, except
        that an existing ``ids`` column is replaced.
        """
        with Workspace(docs.sparkSession, "word-table") as workspace:
            words_df = workspace.keep(self.word_table(docs))
            is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
            min_count = find_count_threshold(
                words_df.where(is_short), max_broadcast_words
            )
            is_frequent = is_short & (F.col("count") >= min_count)
            frequent_df = words_df.where(is_frequent)
            rare_ids = _collect_rare_word_ids(
                docs, frequent_df, words_df.where(~is_frequent)
            )
            rare_ids = Workspace(docs.sparkSession, "rare-words").keep(rare_ids)
            lookup_table = frequent_df.toArrow().sort_by([("count", "descending")])
        words, ids = (lookup_table[name].combine_chunks() for name in ("word", "ids"))

        indices_col = make_unique_column_name(docs, "entries")
        indexed_docs = docs.withColumn(indices_col, _entries(_pretokenize(), words))
        return join_document_results(
            indexed_docs,
            rare_ids,
            lambda rare: {
                "ids": _merge_token_ids(indices_col, rare, ids, self.id_type)
            },
        ).drop(indices_col)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ``ids`` to text, including special tokens.

        The piece table is only as large as the vocabulary, so it is sent to every task for a
        map-side hash join. An empty or null array decodes to an empty string. Null and unknown ids
        are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ship_library()
        pieces, separator = self.piece_table()

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab_ids, vocab_pieces = (
                column.combine_chunks() for column in pieces.columns
            )
            for batch in batches:
                counts = batch.value_lengths().fill_null(0).to_numpy()
                for chunk in slice_by_size(counts, _ITEMS_PER_BATCH):
                    joined = vocab_pieces.take(
                        pc.index_in(batch[chunk].flatten(), vocab_ids)
                    )
                    rows = _concat_binary_cells(joined, counts[chunk], np.uint8).rows()
                    utf8 = (row.tobytes().removesuffix(separator) for row in rows)
                    yield pa.array([text.decode(errors="replace") for text in utf8])

        return decode_batches.asNondeterministic()(ids)

    def piece_table(self) -> tuple[pa.Table, bytes]:
        """Return the ``id`` to ``piece`` lookup table and the separator appended to each piece."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokens, ids = zip(*tokenizer.get_vocab().items())
        if tokenizer.decoder is None:
            pieces = [f"{token} ".encode() for token in tokens]
            separator = b" "
        elif isinstance(tokenizer.decoder, decoders.ByteLevel):
            pieces = list(map(_token_to_bytes, tokens))
            separator = b""
        else:
            raise ValueError(
                "only a byte-level decoder, or none, can be written as a table"
            )
        return pa.table({"id": pa.array(ids, pa.int32()), "piece": pieces}), separator


def _pretokenize() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0)


def _collect_rare_word_ids(
    docs: DataFrame, frequent_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Collect the token ids of each document's rare words, ordered by position."""
    words = select_keyed_texts(docs).select(
        *KEY_COLUMNS, F.posexplode(_pretokenize()).alias("place", "word")
    )
    joined = words.join(F.broadcast(frequent_df), "word", "anti").join(rare_df, "word")
    # Deduplicate, since duplicate documents emit the same positions more than once.
    deduped = (
        joined.select(*KEY_COLUMNS, "place", "ids").repartition(*KEY_COLUMNS).distinct()
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    return deduped.groupBy(*KEY_COLUMNS).agg(ordered_ids.alias("rare_ids"))


def _entries(words: Column, frequent_words: pa.Array) -> Column:
    """Map each word to its 1-based index in ``frequent_words``, or to 0 if it is rare.

    The indices are split into byte planes and compressed, to half the shuffle size of the text.
    """

    @F.arrow_udf("binary")
    def look_up_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            counts = batch.value_lengths().to_numpy()
            for chunk in slice_by_size(counts, _WORDS_PER_LOOKUP):
                indices = (
                    pc.index_in(batch[chunk].flatten(), frequent_words)
                    .fill_null(-1)
                    .to_numpy()
                    + 1
                )
                index_bytes = Ragged(
                    indices.view(np.uint8).reshape(-1, 4),
                    lengths_to_offsets(counts[chunk]),
                )
                yield pa.array(
                    [compress(row.T.tobytes()) for row in index_bytes.rows()]
                )
        pa.default_memory_pool().release_unused()

    return look_up_indices.asNondeterministic()(words)


def _merge_token_ids(
    indices_col: str, rare_ids: Column, frequent_ids: pa.Array, id_type: np.dtype
) -> Column:
    """Merge the token ids of frequent and rare words back into document order."""

    @F.arrow_udf("array<int>")
    def merge_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        decompress = zstandard.ZstdDecompressor().decompress
        for compressed, rare in batches:
            for chunk in slice_by_size(
                pc.binary_length(compressed).to_numpy(), _ITEMS_PER_BATCH
            ):
                byte_planes = [
                    np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
                    for blob in compressed[chunk].to_pylist()
                ]
                idx = (
                    np.ascontiguousarray(np.hstack(byte_planes).T)
                    .view(np.int32)
                    .ravel()
                    - 1
                )
                idx = np.where(idx < 0, len(frequent_ids) - 1 + np.cumsum(idx < 0), idx)
                joined = pa.concat_arrays([frequent_ids, rare[chunk].flatten()]).take(
                    idx
                )
                ids = _concat_binary_cells(
                    joined, [doc.shape[1] for doc in byte_planes], id_type
                )
                yield ids.holding(ids.values.astype(np.int32)).to_lists()

    return merge_ids.asNondeterministic()(indices_col, rare_ids)


def _concat_binary_cells(
    cells: pa.Array, counts: np.ndarray, dtype: DTypeLike
) -> Ragged:
    """Concatenate consecutive binary cells into rows, with ``counts[i]`` cells in row ``i``."""
    values, offsets = Ragged.from_bytes(cells, dtype)
    return Ragged(values, offsets[lengths_to_offsets(counts)])


def _token_to_bytes(token: str) -> bytes:
    byte_values = [_build_char_to_byte_map().get(char) for char in token]
    return token.encode() if None in byte_values else bytes(byte_values)


@cache
def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary to bytes.

    Visible Latin-1 characters map to their own byte value. Other bytes use code points from 256 up.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }
