"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Input tables have an integer ``vec_id`` and a numeric array ``embedding``; other columns are
ignored. A row is dropped if its id is null, or its vector is null, zero or has a null or non-finite
component. Rows are deduplicated by id, keeping the lexicographically greatest valid vector. Vectors
are compared only with others of the same dimension.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstar.llm.tasks import Columns, map_batches, ship_library
from tillstar.llm.vantage_tree import TreeSearch, VantageTree
from tillstar.llm.workspace import Workspace
from tillstar.operators.ranking import top_n_per_group


def build_index(
    embeddings: DataFrame, shard_rows: int = 16_384, leaf_rows: int = 128
) -> DataFrame:
    """Index all valid vectors, returning one row per shard with its serialised tree.

    Rows are hash-partitioned by id, so even many identical vectors do not cause skew. The index is
    a plain table that can be stored and searched later. Empty input produces an empty index.
    """
    if leaf_rows < 2:
        raise ValueError("a leaf needs room for two rows")

    def build_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_numpy_arrays(shard), leaf_rows)
        return _serialize_row(
            key, astuple(tree), "shard ids vectors vantage_points radii"
        )

    schema = "dims int, shard int, ids binary, vectors binary, vantage_points binary, radii binary"
    shards, _ = _shard_vectors(embeddings, shard_rows)
    return Workspace(embeddings.sparkSession, "index").keep(
        shards.applyInArrow(build_tree, schema)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 5,
    relaxation: float = 2.0,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``count`` nearest neighbours for each query, excluding the query's own id.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as
    ``score``; ties go to the smaller id. With ``relaxation`` 1 the search is exact. Higher values
    prune more, and the neighbour at each rank is then at most ``relaxation`` times as far away as
    the true one, measured between unit vectors. Each task searches one shard for one block of
    queries at a time.
    """
    if relaxation < 1 or count < 1:
        raise ValueError("count and relaxation must be at least 1")

    def serialize_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return _serialize_row(key, _to_numpy_arrays(block), "block query_ids queries")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, query_ids = (
                np.frombuffer(row[name], np.int64) for name in ("ids", "query_ids")
            )
            vectors, vantage_points, query_vectors = (
                np.frombuffer(row[name]).reshape(-1, row["dims"])
                for name in ("vectors", "vantage_points", "queries")
            )
            tree = VantageTree(
                ids, vectors, vantage_points, np.frombuffer(row["radii"])
            )
            yield TreeSearch(tree, query_ids, query_vectors, count, relaxation).run()

    blocks, num_blocks = _shard_vectors(queries, block_rows)
    blocks = blocks.applyInArrow(
        serialize_block, "dims int, block int, query_ids binary, queries binary"
    )
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    shards = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    blocks = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(max_shard_id)))
    )
    shard_block_pairs = shards.join(blocks.hint("merge"), ["dims", "shard", "block"])
    candidates = map_batches(
        shard_block_pairs, search_partition, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _shard_vectors(
    embeddings: DataFrame, rows_per_shard: int
) -> tuple[GroupedData, int]:
    """Group valid vectors by dimension and hash shard; return the groups and the shard count."""
    ship_library()
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    deduplicated = valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    num_shards = max(math.ceil(vectors.count() / rows_per_shard), 1)
    shard_keys = {
        "dims": F.size("embedding"),
        "part": F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)),
    }
    return deduplicated.withColumns(shard_keys).groupBy("dims", "part"), num_shards


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)


def _serialize_row(
    key: tuple[pa.Scalar, ...], arrays: tuple[np.ndarray, ...], column_names: str
) -> pa.Table:
    key_columns = [pa.array([scalar.as_py()], pa.int32()) for scalar in key]
    return pa.table(
        [*key_columns, *([array.tobytes()] for array in arrays)],
        ["dims", *column_names.split()],
    )
