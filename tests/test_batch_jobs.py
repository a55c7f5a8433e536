"""Tests for the output of the star schema, snowflake schema and report batch jobs."""

from datetime import date

import pytest

from tests.support import (
    build_csv_content,
    to_numbered_lines,
    collect_row_counts,
    sale,
    table,
    write_tables,
)
from tillstar import sql
from tillstar.plans import queries
from tillstar.plans.full_run import run_all
from tillstar.plans.models import (
    BrokenLinkError,
    backfill_dimensions,
    build_snowflake,
    build_star,
)
from tillstar.quality.star_checks import orphans
from tillstar.reports.catalog import REPORTS
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import RAW_SALES
from tillstar.sources.stores import FileStore, read_input
from tillstar.warehouse.snowflake import denormalize, build_snowflake_tables
from tillstar.warehouse.star import Star, has_fact_keys


class SpyStore(FileStore):
    """File store that tracks replaced tables and accepts hooks to modify or fail a write."""

    def __init__(self, spark, directory, **write_hooks):
        super().__init__(spark, str(directory))
        self.interference = write_hooks
        self.replaced = set()

    def replace(self, name, df):
        self.replaced.add(name)
        return super().replace(name, self.interference.get(name, lambda x: x)(df))


def stop(_df):
    raise OSError("stopped")


def test_reports_prune_partitions_outside_date_range(spark, tmp_path):
    store = FileStore(spark, str(tmp_path), by_day=True)
    records = [sale(day=date(2023, month, 1), total=2**month) for month in (1, 2, 3, 4)]
    raw_df = store.replace("raw_sales", table(spark, records))
    build_star(raw_df, store)
    for day in ("2023-01-01", "20230101", "2023-04-01", "20230401"):
        (part_file,) = tmp_path.glob(f"*/*={day}/*.parquet")
        part_file.write_text("made unreadable for the test")

    sales = SalesTotals(Star.stored_in(store), raw_df).between(
        date(2023, 2, 1), date(2023, 3, 1)
    )
    for name in ("revenue_by_category", "top_stores", "yearly_sales"):
        assert REPORTS[name].build(sales).first().total_revenue == 12


@pytest.mark.parametrize(
    "query", [queries.csv_load_replace, queries.csv_to_reports_run]
)
def test_rejected_export_returns_no_rows(spark, tmp_path, query):
    export = to_numbered_lines(
        {"MOCK_DATA.csv": build_csv_content("," * 49, "too,short")}
    )
    assert query(spark, write_tables(tmp_path, csv_export=export)).isEmpty()


def test_backfill_resolves_orphans_and_is_idempotent(spark, store):
    sales = [
        sale(product=product_id, product_name="stored") for product_id in (1, 2, 3)
    ]
    build_star(table(spark, sales[:1]), store)
    store.replace("fact_sales", Star.derived_from(table(spark, sales))["fact_sales"])
    source_products = [(1, "other"), (2, "a"), (2, "a"), (2, "b"), (4, "unsold")]
    raw_df = table(
        spark,
        [
            sale(product=product_id, product_name=name)
            for product_id, name in source_products
        ],
    )

    for expected_counts in ((2, 1, 3), (0, 0, 0)):
        assert ("product", *expected_counts) in collect_row_counts(
            backfill_dimensions(store, raw_df)
        )
        products = collect_row_counts(
            store.read("dim_product").select("product_id", "name")
        )
        assert products == dict.fromkeys(
            [(1, "stored"), (2, "a"), (2, "b"), (3, None)], 1
        )
    assert orphans(Star.stored_in(store)).isEmpty()


def test_denormalized_snowflake_matches_source_rows(spark, awkward_dir, store):
    raw_df = read_input(spark, awkward_dir, "raw_sales")
    denormalized_df = denormalize(store.replace_all(build_snowflake_tables(raw_df)))

    def to_snowflake_column(column: str) -> str:
        if column.endswith(("_country", "_city", "_category", "_brand")):
            return f"{column}_name"
        if column.endswith("_id"):
            return column.replace("sale", column.split("_")[1], 1)
        return (
            "date_full_date" if column == "sale_date" else column.removeprefix("sale_")
        )

    excluded_columns = ("id", "product_quantity", "product_description", "pet_category")
    columns = [name for name in RAW_SALES if name not in excluded_columns]
    expected = collect_row_counts(raw_df.where(has_fact_keys()).select(columns))
    assert (
        collect_row_counts(denormalized_df.select(*map(to_snowflake_column, columns)))
        == expected
    )


def test_snowflake_job_detects_duplicate_and_missing_rows(spark, awkward_dir, tmp_path):
    store = SpyStore(
        spark, tmp_path, brand=lambda df: df.union(df), seller=lambda df: df.limit(1)
    )
    with pytest.raises(BrokenLinkError, match="(?=.*brand)(?=.*seller)"):
        build_snowflake(read_input(spark, awkward_dir, "raw_sales"), store)
