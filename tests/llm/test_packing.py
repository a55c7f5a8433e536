"""Test that sequence packing preserves every token and keeps padding low."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
)
from tillstar.llm import queries
from tillstar.llm.cutting_stock import solve_knapsacks, solve_lp_relaxation, plan_cuts
from tillstar.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from tillstar.llm.queries import WORD_TOKENIZER
from tillstar.llm.tokenizing import resolve_tokenizer_path


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_highest_value_pattern(seed):
    sizes = np.array([2, 3, 5, 7])
    prices = np.random.default_rng(seed).normal(0.5, 1, 4)
    feasible_patterns = [
        counts for counts in product(range(9), repeat=4) if sizes @ counts <= 17
    ]
    for index, pattern in enumerate(solve_knapsacks(sizes, prices, 17)):
        best_value = max(
            prices @ counts for counts in feasible_patterns if counts[index]
        )
        assert sizes @ pattern <= 17 and prices @ pattern == pytest.approx(best_value)


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert solve_lp_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(9e9)
    assert (
        sum(num_bins for _, num_bins in plan_cuts(sizes, demand, 100)) <= 9 * 10**9 + 1
    )


@pytest.mark.parametrize("scale", [2, 1000, 10**10])
def test_plan_meets_demand_exactly(scale):
    sizes = np.arange(1, 65)
    demand = np.random.default_rng(5).integers(1, scale + 1, 64)
    plan = list(plan_cuts(sizes, demand, 64))
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()
    assert all(sizes @ pattern <= 64 for pattern, _ in plan)


def test_packed_sequences_preserve_all_documents(spark, like_a_cluster):
    rng = random.Random(6)
    rows = [
        *((n, generate_text(n, rng.randint(1, 30))) for n in range(300)),
        *EDGE_CASE_DOCUMENTS,
    ]
    chunks_df = chunk_documents(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 1, capacity=101
    )
    assigned_df = assign_chunks_to_sequences(
        chunks_df.withColumn("piece", chunks_df.start), 101, length_classes=50
    )
    assert assigned_df.where("piece != start").isEmpty()
    sequences = assemble_sequences(assigned_df, 101, padding_id=9).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    actual = Counter()
    for row in sequences:
        ids, end_offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for offset, length, doc_id, start in row.pieces:
            assert offset == end_offset
            end_offset += length
            actual[doc_id, start, *ids[offset:end_offset]] += 1
        assert ids[end_offset:] == [9] * (101 - end_offset)
    ids_with_eos = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER, (text for _, text in rows)
        )
    ]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 101])
        for (doc_id, _), ids in zip(rows, ids_with_eos)
        for start in range(0, len(ids), 101)
    )


def test_empty_input_returns_no_chunks(spark):
    chunks_df = chunk_documents(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert assign_chunks_to_sequences(chunks_df).collect() == []


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 2049L AS length")
        )


def test_packing_efficiency_on_sample_data(spark, data_root):
    tokens_per_sequence = defaultdict(int)
    for chunk in queries.packed_pieces(spark, str(data_root / "sf0.01")).collect():
        tokens_per_sequence[chunk.sequence_id] += chunk.length
    assert max(tokens_per_sequence.values()) <= 2048
    assert sum(tokens_per_sequence.values()) >= 0.99 * 2048 * len(tokens_per_sequence)
