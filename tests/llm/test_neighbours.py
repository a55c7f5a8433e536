"""Test vantage-point tree nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillstar.llm import queries
from tillstar.llm.neighbours import build_index, find_nearest_neighbours, compute_recall
from tillstar.llm.vantage_tree import TreeSearch, VantageTree


def brute_force_neighbours(vectors: dict[int, list[float]], query_ids, k=5):
    def cosine_similarity(a, b):
        return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))

    scores = {}
    for query_id in query_ids:
        query_vector = vectors[query_id]
        candidate_ids = (
            i for i in vectors if i != query_id and len(vectors[i]) == len(query_vector)
        )
        candidates = [
            (-cosine_similarity(query_vector, vectors[i]), i) for i in candidate_ids
        ]
        scores |= {
            (query_id, rank, i): -neg_score
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:k], 1)
        }
    return scores


def collect_neighbour_scores(df):
    return {
        (query_id, rank, neighbour_id): score
        for query_id, rank, neighbour_id, score in df.collect()
    }


def table(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        **dict.fromkeys(["shard", "dims", "rank"], pa.nulls(len(rows), pa.string())),
    }
    return spark.createDataFrame(pa.table(columns))


def test_unrelaxed_search_is_exact_with_ties_and_edge_cases(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(400, 3)).tolist()))
    vectors |= dict.fromkeys(range(1000, 1200), vectors[0])
    vectors |= {2000: [1.0, 2.0], 2001: [2.0, 1.0], 2002: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1],
        [-math.inf, 1, 1],
    ]
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, 3000),
    ]
    embeddings_df = table(spark, rows)

    index = build_index(embeddings_df, shard_rows=200, leaf_rows=8)
    result_df = find_nearest_neighbours(
        index, embeddings_df, relaxation=1, block_rows=250
    )
    assert collect_neighbour_scores(result_df) == pytest.approx(
        brute_force_neighbours(vectors, vectors), abs=1e-12
    )
    assert (
        compute_recall(
            result_df.where("rank = 1 AND query_id = 0"),
            result_df.where("query_id = 0"),
        )
        == 0.2
    )


def test_relaxed_search_prunes_more_within_approximation_bound():
    vectors = np.random.default_rng(2).normal(size=(4000, 5)) * 1e200
    ids = np.arange(4000)
    tree = VantageTree.build(ids, vectors, leaf_rows=16)
    exact, relaxed = (
        TreeSearch(tree, ids[:100], vectors[:100], 5, factor) for factor in (1, 3)
    )
    exact_distances, relaxed_distances = (
        np.sqrt(2 - 2 * search.run()[2]) for search in (exact, relaxed)
    )
    assert relaxed.comparisons < exact.comparisons < 0.2 * 100 * 4000
    assert (exact_distances <= relaxed_distances).all() and (
        relaxed_distances <= 3 * exact_distances + 1e-5
    ).all()


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    assert find_nearest_neighbours(build_index(empty_df), empty_df).collect() == []


def test_recall_on_sample_data(spark, data_root):
    sample = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(sample["vec_id"], sample["embedding"]))
    expected = {
        (q, i)
        for q, _, i in brute_force_neighbours(
            vectors, [i for i in vectors if i % 50 == 0]
        )
    }
    actual = collect_neighbour_scores(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    assert len(actual) == len(expected)
    assert len({(q, i) for q, _, i in actual} & expected) >= 0.95 * len(expected)
