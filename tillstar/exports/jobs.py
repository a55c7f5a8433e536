"""Export the marts for NoSQL stores. Each job overwrites its files and returns the rows written."""

from functools import partial

from pyspark.sql import DataFrame

from tillstar.exports import graph, records
from tillstar.operators.rows import labels, union_all, union_with_table_name
from tillstar.plans.publishing import write_marts
from tillstar.reports.catalog import MARTS, mart_table, union_mart_reports
from tillstar.reports.totals import SalesTotals
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import FileStore


def export_documents(sales: SalesTotals, folder: str) -> DataFrame:
    """Write a collection per mart, as text files with one JSON document per line."""
    collections = write_marts(
        sales, FileStore(sales.spark, folder, "text"), records.documents
    )
    return union_with_table_name(collections, "collection").selectExpr(
        "collection", "get_json_object(document, '$.report') AS report", "document"
    )


def export_key_values(sales: SalesTotals, folder: str) -> DataFrame:
    """Write each report row as a record with a unique key, as JSON lines per mart."""
    store = FileStore(sales.spark, folder, "json")
    return union_with_table_name(write_marts(sales, store, records.key_values), "mart")


def export_wide_columns(
    sales: SalesTotals, folder: str, buckets: int = 64
) -> DataFrame:
    """Write a table per mart as JSON lines, and their CQL DDL to ``schema.text``.

    A wide-column store rejects null keys and overwrites duplicate ones, so rows are keyed by
    ``report``, ``bucket`` and ``row_key`` instead of their label columns. Each table has the
    columns of all its reports; columns outside a row's own report are null.
    """
    transform = partial(records.wide_rows, buckets=buckets)
    tables = write_marts(sales, FileStore(sales.spark, folder, "json"), transform)
    statements = (
        records.build_create_table_cql(mart_table(mart), df)
        for mart, df in tables.items()
    )
    FileStore(sales.spark, folder, "text").replace(
        "schema", labels(sales.spark, "cql", statements)
    )
    return union_with_table_name(tables, "mart")


def export_graph(sales: SalesTotals, folder: str) -> DataFrame:
    """Write ``nodes`` and ``relationships`` as JSON lines; see :mod:`graph` for the data model."""
    with ScratchDir(sales.spark, "graph-export") as scratch:
        materialized_sales = sales.computed_once(scratch)
        mart_dfs = [
            union_mart_reports(materialized_sales, mart, graph.report_elements)
            for mart in MARTS
        ]
        elements_df = scratch.keep(
            union_all([graph.build_catalog_elements(sales.spark), *mart_dfs]).distinct()
        )
        written_tables = FileStore(sales.spark, folder, "json").replace_all(
            {
                "nodes": elements_df.where("id IS NOT NULL").select(
                    "id", "label", "properties"
                ),
                "relationships": elements_df.where("id IS NULL").select(
                    "start_id", "label", "end_id"
                ),
            }
        )
    return union_with_table_name(written_tables, "table_name")
