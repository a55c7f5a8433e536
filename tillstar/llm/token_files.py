"""Store a corpus as one entropy-coded stream of token ids, and read it back in parallel.

    FOLDER/frequencies/                 frequency table shared by all blocks: ``id``, ``slots``
    FOLDER/blocks/first_token=NUMBER/   contiguous blocks; directory names sort in stream order

Each block holds whole documents and is encoded independently (see ``rans``). Parquet is only a
container for the blocks and their index, so Spark can commit the files and skip unneeded ones.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import KEY_COLUMNS, select_keyed_texts
from tillstar.llm.ragged import Ragged, lengths_to_offsets
from tillstar.llm.rans import FrequencyTable
from tillstar.llm.tasks import Columns, map_batches, slices
from tillstar.llm.tokenizing import encoder_for, read_tokenizer
from tillstar.llm.workspace import Workspace
from tillstar.sources import files
from tillstar.sources.stores import UnreadableTableError

_BLOCK_SCHEMA = (
    "start long, end long, doc_ids array<long>, lengths array<long>, content binary"
)
_FREQUENCY_SCHEMA = "id long, slots long"
# Rows are about 1 MB each, so Parquet must check its buffer size after every row, not every 100.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str | os.PathLike, end_id: int
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them by ascending ``doc_id``.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and
    duplicate ids are ordered deterministically by their texts. Other columns are ignored, and empty
    input produces an empty stream. If ``folder`` already has token files, fails without changes.
    """
    spark = docs.sparkSession
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    with Workspace(spark, "token-files") as workspace:
        raw_blocks = _tokenize_blocks(
            sorted_docs, read_tokenizer(tokenizer_path), end_id
        )
        raw_blocks = workspace.keep(raw_blocks, **_LARGE_ROW_WRITE_OPTIONS)
        table = FrequencyTable.from_counts(_count_token_ids(raw_blocks))
        _encode_blocks(raw_blocks, table).sortWithinPartitions(
            "first_token", "start"
        ).write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{folder}/blocks", partitionBy="first_token", compression="none"
        )

    # Write the frequency table last, since it also serves as the folder's commit marker.
    used_ids = np.flatnonzero(table.slots)
    frequencies = pa.table(
        {"id": used_ids, "slots": table.slots[used_ids].astype(np.int64)}
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(
        f"{folder}/frequencies"
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Decode the documents whose first token is at a stream offset in ``[start, end)``.

    Returns ``doc_id``, ``start`` (the token offset), ``n_tokens`` and ``ids`` as little-endian
    unsigned 32-bit integers. Fails on corrupt blocks and uncommitted folders.
    """
    if not files.is_committed_table(spark, f"{folder}/frequencies"):
        raise UnreadableTableError(f"no finished token files at {folder}")
    frequencies = spark.read.schema(_FREQUENCY_SCHEMA).parquet(
        files.escape_glob(f"{folder}/frequencies")
    )
    table = FrequencyTable(_collect_dense_array(frequencies))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_rows(batches):
            offsets = lengths_to_offsets(block["lengths"])
            first, last = np.searchsorted(block["start"] + offsets[:-1], [start, end])
            offsets = offsets[first : last + 1]
            ids = Ragged(
                table.decode(block["content"], offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
            starts = block["start"] + offsets[:-1]
            yield block["doc_ids"][first:last], starts, ids.lengths, ids.to_bytes()

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(
        files.escape_glob(f"{folder}/blocks")
    )
    overlapping = blocks.where(
        (F.col("end") > start) & (F.col("start") < end) & F.lit(start < end)
    )
    return map_batches(
        overlapping,
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize_blocks(
    sorted_docs: DataFrame, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize sorted partitions into blocks with partition-relative offsets and per-id counts."""

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        end = 0
        for batch in batches:
            for chunk in slices(batch["text"]):
                ids = encoder_for(tokenizer_json).encode(batch["text"][chunk], end_id)
                start, end = end, end + len(ids.values)
                counts = np.bincount(ids.values)
                used_ids = np.flatnonzero(counts)
                content = ids.values.astype(np.min_scalar_type(used_ids[-1])).tobytes()
                block = start, end, batch["doc_id"][chunk], ids.lengths, content
                yield [
                    [value]
                    for value in (*block, partition_id, used_ids, counts[used_ids])
                ]

    schema = f"{_BLOCK_SCHEMA}, partition long, id array<long>, count array<long>"
    return map_batches(sorted_docs, tokenize_partition, schema)


def _count_token_ids(raw_blocks: DataFrame) -> np.ndarray:
    counts = raw_blocks.select(F.inline(F.arrays_zip("id", "count")))
    return _collect_dense_array(counts.groupBy("id").sum("count"))


def _encode_blocks(raw_blocks: DataFrame, table: FrequencyTable) -> DataFrame:
    """Encode the blocks, assign global offsets, and key each contiguous run by its first offset."""
    partition_offsets = lengths_to_offsets(
        _collect_dense_array(raw_blocks.groupBy("partition").max("end"))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        end = None
        for block in _iter_rows(batches):
            start = partition_offsets[block["partition"]] + block["start"]
            if start != end:
                first_token = f"{start:019}"
            num_tokens = block["end"] - block["start"]
            ids = np.frombuffer(
                block["content"], f"u{len(block['content']) // num_tokens}"
            )
            end = start + num_tokens
            encoded = (
                start,
                end,
                block["doc_ids"],
                block["lengths"],
                table.encode(ids),
                first_token,
            )
            yield [[value] for value in encoded]

    return map_batches(
        raw_blocks.drop("id", "count"),
        encode_partition,
        f"{_BLOCK_SCHEMA}, first_token string",
    )


def _collect_dense_array(df: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array, filling missing indices with 0."""
    indices, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(indices.max(initial=-1) + 1, np.int64)
    dense[indices] = values
    return dense


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from (batch.slice(row, 1).to_pylist()[0] for row in range(len(batch)))
