"""Pack tokenised documents into training sequences with few splits and little padding.

A document is split only if it is longer than a sequence. Packing is planned for the whole corpus at
once, as a cutting-stock problem over the histogram of chunk lengths.
"""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.cutting_stock import plan_cuts
from tillstar.llm.documents import select_keyed_texts, make_unique_column_name
from tillstar.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillstar.llm.tasks import Columns, map_slices
from tillstar.llm.tokenizing import ID_TYPE, encoder_for, read_tokenizer
from tillstar.llm.workspace import Workspace
from tillstar.operators.ranking import add_exclusive_running_totals


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into chunks of up to ``capacity`` ids.

    Returns one row per chunk with ``doc_id``, ``start`` (its token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` as little-endian unsigned 32-bit integers. A null or
    empty text yields only ``end_id``. Every row is a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids = encoder_for(tokenizer_definition).encode(batch["text"], end_id)
        chunk_counts = -(-ids.lengths // capacity)
        doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
        start = capacity * concat_ranges(0, chunk_counts)
        length = np.minimum(ids.lengths[doc_index] - start, capacity)
        chunks = Ragged(ids.values, lengths_to_offsets(length))
        return (
            batch["doc_id"].take(doc_index),
            start,
            length,
            ids.lengths[doc_index],
            chunks.to_bytes(),
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(
        select_keyed_texts(docs).select("doc_id", "text"), chunk_batch, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = 2048, length_classes: int = 256
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; a null or
    out-of-range length raises ``ValueError``. All rows and other columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Lengths are rounded up into about
    ``length_classes`` buckets for planning, which bounds the plan size and wastes half a bucket
    width per chunk on average. Within a bucket, chunks fill the planned slots in order of
    ``doc_id`` and ``start``; duplicate rows each get their own slot.
    """
    workspace = Workspace(chunks.sparkSession, "packing")
    chunk_id_col = make_unique_column_name(chunks, "piece")
    chunks = chunks.drop("sequence_id", "offset")
    chunks = workspace.keep(
        chunks.withColumn(chunk_id_col, F.monotonically_increasing_id())
    )

    bucket_width = max(capacity // length_classes, 1)
    size = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
    )
    bucketed = chunks.select(
        F.col(chunk_id_col).alias("piece"),
        "doc_id",
        "start",
        "length",
        F.when(F.col("length").between(1, capacity), size).alias("size"),
    )
    plan = _build_packing_plan(bucketed, capacity // bucket_width)
    order_by = [F.col("doc_id"), F.col("start"), F.col("piece")]
    ranked = add_exclusive_running_totals(
        bucketed, ["size"], order_by, {"rank": F.lit(1)}
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(*order_by)
    assignments = (
        ranked.join(F.broadcast(plan), "size")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    assignments = assignments.select(
        F.col("piece").alias(chunk_id_col), "sequence_id", "offset"
    )
    return chunks.join(assignments, chunk_id_col).drop(chunk_id_col)


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into sequences padded to ``capacity`` tokens.

    Returns ``sequence_id``, ``pieces`` and the packed ``ids``. ``pieces`` lists each chunk's
    position and source, for attention masks and provenance.
    """
    origin = F.struct("offset", "length", "doc_id", "start").alias("origin")
    sorted_chunks = F.array_sort(F.collect_list(F.struct(origin, "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(ID_TYPE.type(padding_id).tobytes())
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.withColumns({"pieces": F.col("parts.origin"), "ids": padded}).drop(
        "parts"
    )


def _build_packing_plan(bucketed: DataFrame, capacity_units: int) -> DataFrame:
    """Map rank ranges within each size bucket to ranges of sequence ids.

    The collected histogram has at most ``capacity_units`` rows, and the plan has only a few
    patterns per histogram row.
    """
    histogram = dict(bucketed.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            "every piece needs a length from 1 to the capacity of a sequence"
        )
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T

    plan_rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, count in plan_cuts(sizes, demand, capacity_units):
        for size, per_sequence in zip(
            sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist()
        ):
            plan_rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_sequence * count,
                    next_sequence_id,
                    per_sequence,
                )
            )
            next_rank[size] += per_sequence * count
        next_sequence_id += count
    column_names = ["size", "first_rank", "end_rank", "first_sequence", "per_sequence"]
    columns = np.array(plan_rows, np.int64).reshape(-1, len(column_names)).T
    return bucketed.sparkSession.createDataFrame(pa.table(list(columns), column_names))
