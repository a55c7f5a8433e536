"""Tests for tables with idempotent batch appends and upserts."""

from collections import Counter

import pytest

from tests.support import get_executed_plan, collect_row_counts, create_df_from_tuples
from tillstar.sources.batch_tables import INITIAL, AppendTable, KeyedTable, add_up

COLUMNS = {"key": "string", "units": "bigint"}


def units(spark, *rows):
    return create_df_from_tuples(spark, rows, **COLUMNS)


def undo_last_commit(table_dir):
    """Simulate an interrupted commit by deleting the latest batch's ``_SUCCESS`` marker."""
    max(table_dir.glob("*/_SUCCESS")).unlink()


def test_append_is_idempotent_across_replays_and_interrupted_commits(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COLUMNS)
    assert table.read().isEmpty()
    for batch_id in (1, 1, 2):
        table.append(units(spark, ("a", batch_id)), batch_id)
    undo_last_commit(tmp_path)

    reopened = AppendTable(spark, str(tmp_path), COLUMNS)
    assert (reopened.outstanding([1, 2]), collect_row_counts(reopened.read())) == (
        [2],
        {("a", 1): 1},
    )
    reopened.append(units(spark, ("a", 2)), 2)
    assert collect_row_counts(reopened.read()) == Counter([("a", 1), ("a", 2)])


def test_commit_supports_multiple_batches_with_arbitrary_ids(spark, tmp_path):
    table_dir = str(tmp_path / "odd [name]")
    batch_ids = [-1, "a+b", "2024/01 {x}", "snapshot"]
    AppendTable(spark, table_dir, COLUMNS).append(units(spark, ("a", 1)), *batch_ids)

    table = AppendTable(spark, table_dir, COLUMNS)
    assert table.outstanding([*batch_ids, "a", 1]) == ["a", 1]
    with pytest.raises(ValueError, match=r"only \[1\] are new"):
        table.append(units(spark, ("a", 1), ("b", 2)), -1, 1)
    table.append(units(spark, ("b", 2)), 1)
    assert [table.read(as_of).count() for as_of in ("never", "a+b", 1)] == [0, 1, 2]


def test_upserts_apply_in_commit_order_regardless_of_batch_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    table.upsert(units(spark, ("a", 1), (None, 1), ("b", 1)), "week-9")
    table.upsert(units(spark, ("a", None), (None, 2)), "week-1")
    table.upsert(units(spark, ("a", 1)), "week-9")
    assert collect_row_counts(table.read()) == Counter(
        [("a", None), (None, 2), ("b", 1)]
    )
    assert collect_row_counts(table.read(only=lambda df: df.where("key IS NULL"))) == {
        (None, 2): 1
    }


def test_interrupted_upsert_is_ignored_and_can_be_retried(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], add_up)

    open_table().upsert(units(spark, ("a", 1)), 1)
    open_table().upsert(units(spark, ("a", 10)), 2)
    undo_last_commit(tmp_path)
    open_table().upsert(units(spark, ("a", 100)), 3)
    assert collect_row_counts(open_table().read()) == {("a", 101): 1}
    open_table().upsert(units(spark, ("a", 10)), 2)
    assert collect_row_counts(open_table().read()) == {("a", 111): 1}


def test_compaction_preserves_rows_and_batch_history(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], add_up, compact_after=2)
    for batch_id in (1, 2, 3):
        table.upsert(units(spark, ("a", 1), ("a", 1), (None, None)), batch_id)
    assert "Exchange" not in get_executed_plan(table.read())

    for change_file in tmp_path.glob("*-changes-*/*.parquet"):
        change_file.unlink()
    for batch_id in (1, 4):
        table.upsert(units(spark, ("a", 1)), batch_id)
    assert collect_row_counts(table.read()) == Counter([("a", 7), (None, None)])


def test_appends_are_compacted_into_few_directories(spark, tmp_path):
    def create_single_row_df(value):
        return spark.sql(f"SELECT 'a' AS key, {value}L AS units")

    table = AppendTable(spark, str(tmp_path), COLUMNS)
    table.keep_superseded_seconds = 0
    table.append(create_single_row_df(-1), INITIAL)
    for batch_id in range(201):
        table.append(create_single_row_df(batch_id), batch_id)
    assert len(list(tmp_path.iterdir())) == 4

    reopened = AppendTable(spark, str(tmp_path), COLUMNS)
    assert reopened.outstanding(range(202)) == [201]
    assert collect_row_counts(reopened.read()) == Counter(
        ("a", value) for value in range(-1, 201)
    )
    assert [reopened.read(as_of).count() for as_of in (INITIAL, 122)] == [1, 124]


def test_interrupted_compaction_is_retried_and_retains_directories_from_other_runs(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), COLUMNS, merge_every=2)
    for batch_id in (1, 2):
        table.append(units(spark, ("a", batch_id)), batch_id)
    undo_last_commit(tmp_path)

    reopened = AppendTable(spark, str(tmp_path), COLUMNS, merge_every=2)
    reopened.keep_superseded_seconds = 0
    assert collect_row_counts(reopened.read()) == Counter([("a", 1), ("a", 2)])
    reopened.append(units(spark, ("a", 2)), 2)
    assert collect_row_counts(reopened.read()) == Counter([("a", 1), ("a", 2)])
    assert reopened.superseded() == sorted(map(str, tmp_path.iterdir()))[:3]


def test_superseded_snapshots_expire(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"], compact_after=2)
    table.keep_superseded_seconds = 0
    for batch_id in range(6):
        table.upsert(
            units(spark, ("latest", batch_id), (str(batch_id % 2), batch_id)), batch_id
        )
    reopened = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    assert (len(list(tmp_path.iterdir())), reopened.outstanding(range(7))) == (2, [6])
    assert collect_row_counts(reopened.read()) == Counter(
        [("latest", 5), ("0", 4), ("1", 5)]
    )
