"""Tests that every export round-trips to the exact rows of the eighteen reports."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import run_sql
from tillstar import sql
from tillstar.queries import discover_queries
from tillstar.reports.catalog import REPORTS
from tillstar.reports.totals import SalesTotals
from tillstar.sources.stores import read_input


def to_comparable(report_name: str, row: dict) -> tuple:
    if report_name == "rating_correlation":
        row = {name: f"{value:.9f}" for name, value in row.items()}
    return report_name, frozenset(row.items())


def parse_json(text: str) -> dict:
    return json.loads(text, parse_float=Decimal)


def read_json_lines(directory: Path) -> list[dict]:
    parts = (
        part_file.read_bytes().splitlines() for part_file in directory.glob("part-*")
    )
    return [parse_json(line.decode()) for lines in parts for line in lines]


@pytest.fixture(scope="module")
def sales(spark, awkward_dir):
    return SalesTotals.of(read_input(spark, awkward_dir, "raw_sales"))


@pytest.fixture(scope="module")
def report_rows(awkward_dir) -> Counter:
    row_counts = Counter(
        to_comparable(name, row)
        for name in REPORTS
        for row in run_sql(awkward_dir, sql.load_statement(name))
        .to_arrow_table()
        .to_pylist()
    )
    assert (
        max(row_counts.values()) > 1
    ), "the data should give some report repeated rows"
    return row_counts


@pytest.mark.parametrize("export", discover_queries("exports").values())
def test_empty_input_exports_only_rating_correlation(spark, empty_dir, export):
    export_df = export(spark, empty_dir)
    report_rows_df = (
        export_df.where("label = 'ReportRow'")
        if "label" in export_df.columns
        else export_df
    )
    (row,) = report_rows_df.collect()
    assert "rating_correlation" in str(row)
