"""Tests that merge results are unaffected by interruptions, replays and out-of-order batches."""

from collections import Counter

import pytest

from tests.support import assert_matches_sql, collect_row_counts, run_sql, sale, table
from tillstar import sql
from tillstar.incremental.dimensions import CurrentCustomers, ProductHistory
from tillstar.incremental.sales import CorrectedSales, MonthlySales
from tillstar.incremental.star import IncrementalStar
from tillstar.schemas import SALES_FEED, STAR_TABLES
from tillstar.sources.stores import read_input
from tillstar.warehouse.star import Star

MERGES = {
    "star_incremental_load": IncrementalStar,
    "dim_customer_upsert": CurrentCustomers,
    "dim_product_history": ProductHistory,
    "monthly_sales_refresh": MonthlySales,
    "sale_corrections_merge": CorrectedSales,
}


@pytest.fixture
def feed(spark, awkward_dir):
    return read_input(spark, awkward_dir, "sales_feed")


@pytest.fixture
def start(spark, awkward_dir, tmp_path):
    """Return a factory that initializes a merge as a new process would."""

    def create_merge(merge_cls):
        merge = merge_cls(spark, str(tmp_path))
        if merge_cls is ProductHistory:
            merge.start_from(read_input(spark, awkward_dir, "raw_sales"))
        elif merge_cls is not CorrectedSales:
            merge.start_from(Star.of_earlier_load(spark, awkward_dir))
        return merge

    return create_merge


@pytest.mark.parametrize("name", MERGES)
def test_late_replayed_and_interrupted_batches_apply_exactly_once(
    awkward_dir, tmp_path, feed, start, name
):
    merge = start(MERGES[name])
    for batch_no in (10, 10, 2):
        merge.apply(feed.where(f"batch_no = {batch_no}"), batch_no)
    # Simulate a crash just before commit: the last files are written but have no _SUCCESS marker.
    max(
        tmp_path.rglob("_SUCCESS"), key=lambda marker: marker.stat().st_mtime_ns
    ).unlink()

    restarted_merge = start(MERGES[name])
    assert [restarted_merge.has(batch_no) for batch_no in (1, 2, 10)] == [
        False,
        False,
        True,
    ]
    result_df = restarted_merge.apply_feed(feed)
    expected_columns = run_sql(awkward_dir, sql.load_statement(name)).columns
    assert_matches_sql(
        result_df.select(expected_columns), awkward_dir, sql.load_statement(name)
    )


@pytest.mark.parametrize("name", MERGES)
def test_each_batch_is_committed_separately(awkward_dir, tmp_path, feed, start, name):
    result_df = start(MERGES[name]).apply_feed(feed)
    assert {path.name.split("-")[2] for path in tmp_path.glob("*/*-changes-*")} >= {
        "1",
        "2",
        "10",
    }
    expected_columns = run_sql(awkward_dir, sql.load_statement(name)).columns
    assert_matches_sql(
        result_df.select(expected_columns), awkward_dir, sql.load_statement(name)
    )


def test_incremental_star_contains_existing_and_incoming_rows(
    spark, awkward_dir, feed, start
):
    merge = start(IncrementalStar)
    merge.apply_feed(feed)
    existing_star = Star.of_earlier_load(spark, awkward_dir)
    incoming_star = Star.derived_from(feed)
    for name in STAR_TABLES:
        existing = collect_row_counts(existing_star[name])
        incoming = collect_row_counts(incoming_star[name])
        assert collect_row_counts(merge.star()[name]) == (
            existing + incoming if name == "fact_sales" else existing | incoming
        )


def test_corrected_sales_are_a_subset_of_feed_rows(feed, start):
    corrected_df = start(CorrectedSales).apply_feed(feed)
    assert collect_row_counts(corrected_df.select(*SALES_FEED)) <= collect_row_counts(
        feed
    )


def test_late_arriving_rows_split_and_merge_validity_periods(spark, tmp_path):
    def make_sales_df(**prices):
        rows = [
            sale(day=f"2023-01-0{day[1]}", product_price=prices[day]) for day in prices
        ]
        return table(spark, rows)

    def collect_periods():
        return collect_row_counts(
            history.result().select("version", "valid_from", "valid_to", "price")
        )

    history = ProductHistory(spark, str(tmp_path))
    history.start_from(make_sales_df(d1="5.00", d9="5.00"))
    history.apply(make_sales_df(d4="3.00"), 1)
    assert collect_periods() == Counter(
        [
            (1, "2023-01-01", "2023-01-04", "5.00"),
            (2, "2023-01-04", "2023-01-09", "3.00"),
            (3, "2023-01-09", None, "5.00"),
        ]
    )
    history.apply(make_sales_df(d4="5.00"), 2)
    history.apply(make_sales_df(d4="3.00"), 3)
    assert collect_periods() == {(1, "2023-01-01", None, "5.00"): 1}
    assert spark.read.parquet(f"{history.table.path}/*-changes-3").isEmpty()
