"""Test that streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    build_csv_record,
    build_csv_content,
    add_parquet_file,
    collect_row_counts,
    run_sql,
    write_files,
)
from tillstar import sql
from tillstar.incremental.star import IncrementalStar
from tillstar.sources.batch_tables import INITIAL, open_sales_append_table
from tillstar.sources.stores import read_input
from tillstar.streaming import ingest, live_reports
from tillstar.streaming.full_run import stream_to_reports
from tillstar.streaming.job import read_feed
from tillstar.warehouse.star import Star

STREAMS = {
    "stream_fact_sales": ingest.FactStream,
    "stream_star_load": ingest.MergeStream,
    "stream_sales_dedup": ingest.DistinctDeliveryStream,
    "stream_category_revenue": live_reports.CategoryRevenueStream,
    "stream_daily_store_revenue": live_reports.DailyStoreRevenueStream,
    "stream_trending_products": live_reports.TrendingProductsStream,
    "stream_customer_totals": live_reports.CustomerTotalsStream,
}

# Stream name -> (side output table, predicate for the feed rows expected in it).
SIDE_TABLES = {
    "stream_fact_sales": (
        "rejects",
        "feed_id NOT IN (SELECT feed_id FROM {{keyed_feed}})",
    ),
    "stream_daily_store_revenue": ("late_rows", "received_at::DATE - sale_date > 7"),
}


def crash_before_checkpoint(job, stream, fatal_batch):
    """Run a job and fail it after ``fatal_batch`` is written, but before the checkpoint commit."""
    original_write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == fatal_batch:
            raise OSError("crash")

    job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="crash"):
        job.catch_up(stream)


@pytest.mark.parametrize("name", STREAMS)
def test_multi_batch_stream_matches_sql_after_restart(
    spark, awkward_dir, tmp_path, name
):
    def create_job():
        job_dir, job_kwargs = str(tmp_path / "job"), {}
        if name == "stream_category_revenue":
            job_kwargs["read_products"] = lambda: read_input(
                spark, awkward_dir, "stored_product"
            )
        if name == "stream_star_load":
            job_kwargs["merge"] = IncrementalStar(spark, job_dir)
            job_kwargs["merge"].start_from(Star.of_earlier_load(spark, awkward_dir))
        return STREAMS[name](spark, job_dir, **job_kwargs)

    rows = pq.read_table(f"{awkward_dir}/sales_feed.parquet")
    feed_dir = tmp_path / "feed"
    add_parquet_file(feed_dir, rows[100:])
    add_parquet_file(feed_dir, rows[:50])
    stream = read_feed(spark, str(feed_dir), files_per_batch=1)
    crash_before_checkpoint(create_job(), stream, fatal_batch=1)
    add_parquet_file(feed_dir, rows[50:100], looks_old=True)

    job = create_job()
    columns = run_sql(awkward_dir, sql.load_statement(name)).columns
    assert_matches_sql(
        job.catch_up(stream).select(columns), awkward_dir, sql.load_statement(name)
    )
    if name in SIDE_TABLES:
        side_table, condition = SIDE_TABLES[name]
        statement = sql.expand_subqueries(f"SELECT * FROM sales_feed WHERE {condition}")
        assert_matches_sql(
            getattr(job, side_table).read().drop("missing"), awkward_dir, statement
        )


def test_uploads_load_exactly_once_after_crash(spark, tmp_path):
    valid_row = build_csv_record(
        sale_date="1/2/2024", sale_quantity="2", sale_total_price="1.50"
    )
    uploads_dir = write_files(
        tmp_path / "uploads",
        {
            "MOCK_DATA [1] a+b%.csv": build_csv_content(valid_row, "too,short"),
            "notes.txt": build_csv_content(valid_row),
        },
    )
    job = ingest.CsvUploadStream(spark, str(tmp_path / "job"))
    crash_before_checkpoint(job, job.watch(uploads_dir), fatal_batch=0)

    write_files(
        tmp_path / "uploads",
        {"MOCK_DATA old.csv": build_csv_content(valid_row, build_csv_record())},
    )
    os.utime(tmp_path / "uploads" / "MOCK_DATA old.csv", (10**9, 10**9))
    job = ingest.CsvUploadStream(spark, str(tmp_path / "job"))
    assert collect_row_counts(job.catch_up(job.watch(uploads_dir))) == Counter(
        [("2024-01-02", 2, 4, "3.00"), (None, 1, None, None)]
    )
    assert collect_row_counts(job.quarantine.read()) == {
        ("MOCK_DATA [1] a+b%.csv", 3, "field_count", None, "too,short", 0): 1
    }


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    rows = pq.read_table(f"{awkward_dir}/sales_feed.parquet")
    feed_dir = tmp_path / "feed"
    add_parquet_file(feed_dir, rows[:50])
    original_conf = spark.conf.getAll
    job = ingest.FactStream(spark, str(tmp_path / "job"))
    query = job.start(read_feed(spark, str(feed_dir)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_parquet_file(feed_dir, rows[50:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result(), awkward_dir, sql.load_statement("stream_fact_sales")
    )
    assert spark.conf.getAll == original_conf


def test_deduplicates_many_copies_to_one_row(spark, awkward_dir, tmp_path):
    duplicates = pq.read_table(f"{awkward_dir}/sales_feed.parquet").take([0] * 5_000)
    add_parquet_file(
        tmp_path / "feed", duplicates.set_column(0, "feed_id", pa.array(range(5_000)))
    )
    job = ingest.DistinctDeliveryStream(spark, str(tmp_path / "job"))
    assert job.catch_up(read_feed(spark, str(tmp_path / "feed"))).count() == 1


def test_reports_include_uploads_and_feed_after_crashes(
    spark, awkward_dir, tmp_path, store
):
    contents = defaultdict(str)
    for name, _, text in run_sql(
        awkward_dir, "FROM csv_upload ORDER BY line_no"
    ).fetchall():
        contents[name] += f"{text}\n"
    uploads_dir = write_files(tmp_path / "uploads", contents)
    feed_path = f"{awkward_dir}/sales_feed.parquet"
    open_sales_append_table(spark, store.folder).append(
        read_input(spark, awkward_dir, "raw_sales"), INITIAL
    )
    dedup_job = ingest.DistinctDeliveryStream(spark, store.folder)
    crash_before_checkpoint(dedup_job, read_feed(spark, feed_path), fatal_batch=0)
    upload_job = ingest.CsvUploadStream(spark, store.folder)
    crash_before_checkpoint(upload_job, upload_job.watch(uploads_dir), fatal_batch=0)

    audit = {
        row[1]: row[2:]
        for row in stream_to_reports(uploads_dir, feed_path, store, store).collect()
    }
    totals_sql = """SELECT count(*), sum(sale_total_price) FROM (
        SELECT sale_total_price FROM raw_sales
        UNION ALL SELECT sale_total_price FROM {{csv_load_quarantine}} WHERE status = 'loaded'
        UNION ALL SELECT sale_total_price FROM {{stream_sales_dedup}})"""
    assert [audit["raw"]] == run_sql(
        awkward_dir, sql.expand_subqueries(totals_sql)
    ).fetchall()
    assert (len(audit), audit["sales_city"][1]) == (24, audit["raw"][1])
    assert (
        audit["yearly_sales"][1] == audit["fact_sales"][1]
        and audit["dim_date"][1] is None
    )
