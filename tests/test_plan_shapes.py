"""Query plan tests that catch scalability problems not visible in results on small tables."""

import re
from functools import partial

import pytest

from tests.awkward_data import build_edge_case_tables
from tests.support import planned, sale, write_tables
from tillstar.exports import graph, records
from tillstar.queries import AREAS, discover_queries
from tillstar.reports.catalog import MARTS, REPORTS, long_form, union_mart_reports
from tillstar.reports.totals import SalesTotals
from tillstar.session import run_concurrently
from tillstar.sources.stores import read_input

QUERIES = discover_queries(*AREAS)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.fixture(scope="module")
def filled_dir(tmp_path_factory):
    """Write populated tables, including three large baskets, so every job branch is exercised."""
    tables = build_edge_case_tables()
    large_basket_sales = [
        sale(customer=900 + n, product=900 + 30 * n + i)
        for n in range(3)
        for i in range(40)
    ]
    tables["raw_sales"] = [*tables["raw_sales"], *large_basket_sales]
    return write_tables(tmp_path_factory.mktemp("filled"), **tables)


@pytest.mark.parametrize("area", AREAS)
def test_plans_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, filled_dir, monkeypatch, area
):
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    get_writer = dataframe_cls.write.fget
    write_spy = property(lambda df: written_dfs.append(df) or get_writer(df))
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    queries = discover_queries(area)
    results = run_concurrently(
        spark, lambda name: queries[name](spark, filled_dir), queries
    )

    for plan in map(planned, [*results.values(), *written_dfs]):
        assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)
        assert not re.search("EvalPython|InArrow|InPandas", plan)
        # An unpartitioned window over per-partition totals is safe: it has only one row per task.
        unpartitioned_windows = re.findall(
            r"windowspecdefinition\((specified|\w+(?=\S* (?:ASC|DESC)))", plan
        )
        assert set(unpartitioned_windows) <= {"_slice"}


@pytest.mark.parametrize("name", REPORTS)
def test_no_report_forces_a_broadcast_or_reads_descriptions(spark, empty_dir, name):
    plan = planned(QUERIES[name](spark, empty_dir))
    assert "Broadcast" not in plan
    assert not any(
        "product_description" in columns for columns in get_scanned_columns(plan)
    )


def test_top_stores_prunes_columns_and_limits_per_partition(spark, empty_dir):
    plan = planned(QUERIES["top_stores"](spark, empty_dir))
    assert get_scanned_columns(plan) == [{"store_name", "sale_total_price"}]
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "shape",
    [
        long_form,
        records.documents,
        records.key_values,
        partial(records.wide_rows, buckets=4),
        graph.report_elements,
    ],
)
def test_top_n_reports_avoid_global_sort_in_every_output_format(
    spark, empty_dir, shape
):
    sales = SalesTotals.of(read_input(spark, empty_dir, "raw_sales"))
    for mart in MARTS:
        assert "rangepartitioning" not in planned(
            union_mart_reports(sales, mart, shape)
        )


def test_fact_sales_pushes_down_filters_without_a_shuffle(spark, empty_dir):
    plan = planned(QUERIES["fact_sales"](spark, empty_dir))
    assert "Exchange" not in plan
    assert len(re.findall("IsNotNull", re.search("PushedFilters: .*", plan)[0])) == 4


@pytest.mark.parametrize(
    ("name", "scans"),
    [("period_comparison", 1), ("category_revenue_bridge", 1), ("orphans", 4)],
)
def test_each_table_is_scanned_once(spark, empty_dir, name, scans):
    assert len(get_scanned_columns(planned(QUERIES[name](spark, empty_dir)))) == scans
