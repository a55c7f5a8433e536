"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    generate_text,
    extract_shingles,
)
from tests.support import planned
from tillstar.llm import jaccard_join
from tillstar.llm.components import link_components
from tillstar.llm.jaccard_join import JaccardJoin
from tillstar.operators.components import contract_graph
from tillstar.sources.scratch import ScratchDir


def build_near_duplicate_corpus():
    """Build near-threshold clusters, a chain, pairs exactly at the threshold, and texts sharing a passage."""
    rng = random.Random(3)
    cluster_text = generate_text(1, 60)
    chain_text = generate_text(2, 200)
    passage = generate_text(3, 40)
    texts = [
        replace_words(cluster_text, rng.sample(range(60), rng.randint(0, 3)))
        for _ in range(300)
    ]
    texts += [
        " ".join(chain_text.split()[start : start + 80]) for start in range(0, 120, 8)
    ]
    texts += [generate_text(4, num_words) for num_words in (8, 9, 10, 12, 83, 84, 104)]
    texts += [f"{generate_text(100 + n, n % 17)} {passage}" for n in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(150)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def find_similar_pairs(rows, width, percent):
    shingle_sets = {extract_shingles(text, width) for _, text in rows} - {frozenset()}
    pairs = ((a, b, len(a & b)) for a, b in combinations(shingle_sets, 2))
    return [
        (a, b)
        for a, b, overlap in pairs
        if 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


def brute_force_groups(rows, width=5, percent=80):
    shingle_sets = [extract_shingles(text, width) for _, text in rows]
    components = {shingles: {shingles} for shingles in shingle_sets}
    for a, b in find_similar_pairs(rows, width, percent):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)

    def get_min_doc_id(shingles):
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, shingle_sets)
            if other in components[shingles]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return Counter(
        (i, len(s), get_min_doc_id(s) if s else i)
        for (i, _), s in zip(rows, shingle_sets)
    )


@pytest.mark.parametrize(
    "boundary", [None, 0, 10**6], ids=["by cost", "all large", "all small"]
)
def test_groups_match_brute_force(spark, boundary):
    rows = build_near_duplicate_corpus()
    groups_df = JaccardJoin(boundary=boundary).groups(documents(spark, rows))
    assert Counter(map(tuple, groups_df.collect())) == brute_force_groups(rows)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 45)])
def test_finds_all_pairs_across_small_and_large_sets(
    spark, like_a_cluster, width, percent
):
    rows = [row for row in build_near_duplicate_corpus() if row[0] is not None]
    canonical_ids = {
        extract_shingles(text, width): i
        for i, text in sorted(rows, key=lambda row: -row[0])
    }
    edges_df, members_df = JaccardJoin(width, percent, boundary=6).pairs(
        documents(spark, rows)
    )
    assert sorted(edges_df.collect()) == sorted(
        (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b) / len(a | b))
        for a, b in find_similar_pairs(rows, width, percent)
    )
    doc_shingles = [(i, extract_shingles(text, width)) for i, text in rows]
    assert sorted(members_df.collect()) == sorted(
        (i, len(s), canonical_ids[s] if s else i) for i, s in doc_shingles
    )


def test_cost_model_chooses_subsets_for_long_posting_lists_and_short_prefixes(spark):
    def compute_boundary(*set_specs):
        rows = [
            (size, list(range(size)), [doc_freq] * size) for size, doc_freq in set_specs
        ]
        schema = "size int, shared array<long>, holders array<long>"
        return JaccardJoin().cheapest_boundary(spark.createDataFrame(rows, schema))

    assert compute_boundary((10, 2), (1000, 2)) == 0
    assert compute_boundary((10, 5000), (1000, 2)) == 3


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []


def test_chain_and_star_graphs_each_form_one_component(spark):
    low, high = zip(*pairwise(range(40)), *((100, leaf) for leaf in range(101, 130)))
    edges_df = spark.createDataFrame(pa.table({"low": low, "high": high}))
    with ScratchDir(spark, "test") as scratch:
        labels = dict(link_components(edges_df, scratch).collect())
    assert (
        len(labels) == 70
        and len({(node < 100, label) for node, label in labels.items()}) == 2
    )
    assert labels[0] != labels[100]


def test_star_graphs_are_contracted_in_one_pass(spark):
    edges_df = spark.range(3, 3000).selectExpr("id % 3 AS low", "id AS high")
    with ScratchDir(spark, "test") as scratch:
        merges, _ = contract_graph(edges_df, scratch)
        assert len(merges) == 1
        assert dict(merges[0].collect()) == {node: node % 3 for node in range(3000)}


def test_second_pass_merges_components_without_recontracting_them(spark, monkeypatch):
    labels_per_call = []

    def spy_link_components(edges_df, scratch):
        components_df = link_components(edges_df, scratch)
        labels_per_call.append(dict(components_df.collect()))
        return components_df

    monkeypatch.setattr(jaccard_join, "link_components", spy_link_components)
    rows = build_near_duplicate_corpus()
    groups_df = JaccardJoin().groups(documents(spark, rows))
    assert Counter(map(tuple, groups_df.collect())) == brute_force_groups(rows)
    first_labels, second_labels = labels_per_call
    non_root_nodes = set(first_labels) - set(first_labels.values())
    assert non_root_nodes and second_labels and non_root_nodes.isdisjoint(second_labels)


def test_connected_components_avoids_single_partition_stages(spark):
    plans = []

    class PlanRecordingScratchDir(ScratchDir):
        def keep(self, df):
            plans.append(planned(df))
            return super().keep(df)

    edges_df = spark.createDataFrame(pa.table({"low": [1, 2, 7], "high": [2, 3, 8]}))
    with PlanRecordingScratchDir(spark, "test") as scratch:
        labels = dict(link_components(edges_df, scratch).collect())
    assert labels[1] == labels[2] == labels[3] != labels[7] == labels[8]
    assert plans and not re.search("Coalesce|SinglePartition|InArrow", "".join(plans))
