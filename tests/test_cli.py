"""End-to-end CLI tests, from CSV ingestion to the reporting database."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    build_csv_record,
    build_csv_content,
    add_parquet_file,
    run_sql,
    write_files,
)
from tillstar import sql
from tillstar.cli import main, open_store
from tillstar.reports.catalog import REPORTS
from tillstar.sources.database import open_trial_database

SALE_RECORD = build_csv_record(
    sale_customer_id="1",
    sale_product_id="1",
    sale_seller_id="1",
    sale_date="14.05.2021",
    sale_total_price="12.50",
    product_category="Toy",
)
DATE_FORMAT_ARGS = ["--date-format", "dd.MM.yyyy"]


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Run the full pipeline and return the directory containing its inputs and outputs."""
    base_dir = tmp_path_factory.mktemp("cli")
    write_files(
        base_dir / "csv", {"MOCK_DATA.csv": build_csv_content(SALE_RECORD, SALE_RECORD)}
    )
    (base_dir / "database.json").write_text(
        json.dumps(open_trial_database(spark).options)
    )
    paths = [str(base_dir / name) for name in ("csv", "warehouse", "database.json")]
    assert main(["run", *paths, *DATE_FORMAT_ARGS, "--by-day"], spark) == 0
    return base_dir


@pytest.fixture
def run(spark, home, awkward_dir, tmp_path, capsys):
    """Provide a CLI runner that checks the exit status and returns stdout without spaces."""

    def run_command(command: str, status: int = 0) -> str:
        argv = [
            arg.format(home=home, data=awkward_dir, out=tmp_path)
            for arg in command.split()
        ]
        assert main(argv, spark) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_full_run_writes_all_reports_to_database(spark, home):
    database = open_store(spark, str(home / "database.json"))
    assert all(map(database.has, REPORTS))


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        (
            "load-csv {home}/csv {out} --mode append --date-format d.M.y",
            "|true|2|25.00|2|",
        ),
        ("load-csv {home}/csv {out} --mode quarantine", "|bad_value|2|"),
        ("watch-csv {home}/csv {out} --date-format d.M.y", "|2021-05-14|2|NULL|25.00|"),
        ("build-star {home}/warehouse {out}", "|fact_sales|2|"),
        ("build-snowflake {home}/warehouse {out}", "|rejoined|2|25.00|"),
        ("build-reports {home}/warehouse {out} --strict", "|top_stores|true|1|NULL|"),
        ("build-marts {home}/warehouse {out}", "|time|5|"),
        ("backfill {home}/warehouse {home}/warehouse", "|product|0|0|0|"),
        ("cleanse {home}/warehouse {out}", "||2|"),
        ("erase-customers {home}/warehouse {out} 2022-01-01 --by-day", "|true|2|"),
        (
            "stream-run {home}/csv {data}/sales_feed.parquet {out}/job {out}/reports",
            "|load|raw|",
        ),
        ("audit {home}/warehouse", "|fact_sales|2|\n|high_low_rating|NULL|"),
        ("audit {home}/database.json", "|top_stores|1|"),
        ("list-queries", "top_storesThefivestorenames"),
        ("export documents {home}/warehouse {out}", "|stores|3|"),
        ("report revenue_by_category {home}/warehouse", "|Toy|25.00|"),
        (
            "report top_stores {home}/warehouse --period 2021-05-14 2021-05-14",
            "|NULL|25.00|",
        ),
        (
            "merge monthly-sales {data} {out} --start-from {home}/warehouse",
            "|2021|5|25.00|2|",
        ),
        ("query yearly_sales {home}/warehouse --into {out}", "|2021|25.00|2|"),
    ],
)
def test_command_prints_expected_output(run, line, shown):
    assert shown in run(line)


def test_stream_reads_products_from_stored_star_schema(run, awkward_dir, tmp_path):
    add_parquet_file(
        tmp_path / "feed", pq.read_table(f"{awkward_dir}/sales_feed.parquet")
    )
    output = run("stream category-revenue {out}/feed {out}/job --star {home}/warehouse")
    assert "|true|Toy|" in output


def test_streaming_merge_matches_batch_merge(run, awkward_dir, tmp_path):
    add_parquet_file(
        tmp_path / "feed", pq.read_table(f"{awkward_dir}/sales_feed.parquet")
    )
    stream_output = run("stream-merge monthly-sales {out}/feed {out}/streamed")
    batch_output = run("merge monthly-sales {data} {out}/merged")
    assert sorted(stream_output.split()) == sorted(batch_output.split())


def test_reports_read_incrementally_merged_star_schema(run):
    run("merge star {data} {out} --start-from {home}/warehouse")
    assert "|2021|5|25.00|2|\n|2022|1|" in run(
        "report monthly_sales {data} --star {out}"
    )


def test_report_totals_include_initial_and_merged_sales(
    run, spark, awkward_dir, tmp_path
):
    run("merge star {data} {out}/grown --start-from {home}/warehouse")
    run("build-reports {home}/warehouse {out}/reports --star {out}/grown --strict")
    reports = open_store(spark, str(tmp_path / "reports"))
    for report, source in (
        ("sales_city", "sales_feed"),
        ("yearly_sales", "{{keyed_feed}}"),
    ):
        expected = run_sql(
            awkward_dir,
            sql.expand_subqueries(f"SELECT sum(sale_total_price) + 25 FROM {source}"),
        )
        assert (
            reports.read(report).selectExpr("sum(total_revenue)").collect()
            == expected.fetchall()
        )


def test_watch_csv_output_feeds_star_schema_and_reports(run):
    run("watch-csv {home}/csv {out}/job --date-format d.M.y")
    assert "|fact_sales|2|" in run("build-star {out}/job {out}/job")
    assert "|top_stores|true|1|NULL|" in run(
        "build-reports {out}/job {out}/reports --strict"
    )


def test_report_fails_when_dimension_tables_are_missing(run, caplog):
    run("stream fact {data}/sales_feed.parquet {out}")
    run("report yearly_sales {data} --star {out}", status=1)
    assert "dim_date" in caplog.text


def test_star_schema_can_be_stored_in_catalog(run, catalog):
    run(f"build-star {{home}}/warehouse catalog:{catalog.namespace}")
    assert "|fact_sales|2|" in run(f"audit catalog:{catalog.namespace}")


def test_invalid_input_logs_error_and_returns_nonzero_status(run, caplog):
    run("load-csv {home}/csv {out}", status=1)
    assert "bad_value in sale_date" in caplog.text
    run("build-star {out} {out}", status=1)
    assert "no finished table" in caplog.text
    run("stream category-revenue {out} {out}", status=1)
    assert "--star is needed" in caplog.text
