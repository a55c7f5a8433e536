"""Tests for the replace, append and quarantine CSV load modes. Malformed records are synthetic."""

from collections import Counter

import pytest

from tests.support import (
    build_csv_record,
    build_csv_content,
    collect_row_counts,
    sale,
    table,
    write_files,
)
from tillstar.plans.csv_loads import (
    LoadError,
    load_append,
    load_replace,
    load_with_quarantine,
)
from tillstar.schemas import RAW_SALES
from tillstar.sources.csv_files import CsvFiles
from tillstar.sources.csv_records import QUARANTINE_COLUMNS

BAD_RECORD = build_csv_record(id="4", sale_quantity="two", store_name='"two\nlines"')
VALID_FILES = {
    "MOCK_DATA (1).csv": build_csv_content(
        *[build_csv_record(id="1", sale_total_price="2.50")] * 2
    )
}
MALFORMED_FILES = {
    "MOCK_DATA (2).csv": build_csv_content(
        build_csv_record(id="3"), BAD_RECORD, build_csv_record(id="5"), '6,"'
    )
}


@pytest.fixture
def target(spark, store):
    store.replace("raw_sales", table(spark, [sale(id=99)]))
    return store


@pytest.fixture
def delivery(spark, tmp_path):
    return lambda files: CsvFiles(spark, write_files(tmp_path / "in", files))


def read_stored_ids(store) -> list[int]:
    return sorted(
        row.id for row in store.read("raw_sales", RAW_SALES).select("id").collect()
    )


def test_replace_load_is_idempotent(delivery, target):
    for _ in range(2):
        load_replace(delivery(VALID_FILES), target)
        assert read_stored_ids(target) == [1, 1]


@pytest.mark.parametrize(
    ("files", "reason"),
    [
        (
            VALID_FILES | MALFORMED_FILES,
            r"2 bad record.*\(2\).csv:3 \(bad_value in sale_quantity\)",
        ),
        ({"mock_data.csv": build_csv_content()}, "no file matches"),
        ({}, "no file matches"),
    ],
)
def test_rejected_load_leaves_target_unchanged(delivery, target, files, reason):
    with pytest.raises(LoadError, match=reason):
        load_replace(delivery(files), target)
    assert read_stored_ids(target) == [99]


def test_append_is_atomic_per_file(delivery, target):
    summary_df = load_append(
        delivery(
            VALID_FILES | MALFORMED_FILES | {"MOCK_DATA.csv": build_csv_content()}
        ),
        target,
    )
    assert read_stored_ids(target) == [1, 1, 99]
    assert collect_row_counts(summary_df) == Counter(
        [
            ("MOCK_DATA (1).csv", True, 2, "5.00", 3),
            ("MOCK_DATA (2).csv", False, 0, None, 3),
            ("MOCK_DATA.csv", True, 0, None, 3),
        ]
    )


def test_quarantine_stores_source_location_reason_and_raw_text(delivery, target):
    load_with_quarantine(delivery(MALFORMED_FILES), target)
    assert read_stored_ids(target) == [3, 5]
    assert collect_row_counts(target.read("quarantine", QUARANTINE_COLUMNS)) == Counter(
        [
            ("MOCK_DATA (2).csv", 3, "bad_value", "sale_quantity", BAD_RECORD, 0),
            ("MOCK_DATA (2).csv", 6, "open_quote", None, '6,"', 0),
        ]
    )
