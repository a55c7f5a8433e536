"""Run the jobs from the command line.

A STORE is a folder of Parquet tables, catalog:NAMESPACE, or a local .json file that holds the JDBC
options of a database, which keeps passwords off the command line.
"""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.exports import jobs as exports
from tillstar.incremental.dimensions import CurrentCustomers, ProductHistory
from tillstar.incremental.merge import FeedMerge
from tillstar.incremental.sales import CorrectedSales, MonthlySales
from tillstar.incremental.warehouse import GrowingWarehouse
from tillstar.operators.rows import count_table_rows
from tillstar.plans import csv_loads, erasure, full_run, models, publishing
from tillstar.quality.audits import count_stored_rows
from tillstar.quality.cleansing import cleanse as cleanse_sales
from tillstar.queries import AREAS, discover_queries
from tillstar.reports.catalog import REPORTS
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import RAW_SALES, RAW_TABLE, SALES_FEED
from tillstar.session import build_session
from tillstar.sources.batch_tables import INITIAL, open_sales_append_table
from tillstar.sources.csv_files import CsvFiles, CsvOptions
from tillstar.sources.database import JdbcStore, RowCountError
from tillstar.sources.stores import (
    CatalogStore,
    FileStore,
    TableStore,
    UnreadableTableError,
)
from tillstar.streaming import ingest, live_reports
from tillstar.streaming.full_run import stream_to_reports
from tillstar.streaming.job import read_feed
from tillstar.warehouse.star import Star

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame]
Argument = Callable[[ArgumentParser], object]

EXPORTS = {
    "documents": exports.export_documents,
    "key-value": exports.export_key_values,
    "wide-column": exports.export_wide_columns,
    "graph": exports.export_graph,
}
MERGES = {
    "star": GrowingWarehouse,
    "customers": CurrentCustomers,
    "product-history": ProductHistory,
    "monthly-sales": MonthlySales,
    "sale-lines": CorrectedSales,
}
FEED_STREAMS = {
    "fact": ingest.FactStream,
    "distinct-deliveries": ingest.DistinctDeliveryStream,
    "category-revenue": live_reports.CategoryRevenueStream,
    "daily-store-revenue": live_reports.DailyStoreRevenueStream,
    "trending-products": live_reports.TrendingProductsStream,
    "customer-totals": live_reports.CustomerTotalsStream,
}
QUERIES = discover_queries(*AREAS)


class UsageError(ValueError):
    """Raised when a command receives an invalid combination of arguments."""


# Expected failures caused by the caller, the data or the target; logged without a traceback.
_HANDLED_ERRORS = (
    UsageError,
    UnreadableTableError,
    RowCountError,
    csv_loads.LoadError,
    models.BrokenLinkError,
    publishing.TablesNotWrittenError,
)

_COMMANDS: dict[Command, Sequence[Argument]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list-queries":
        print(
            "\n".join(
                f"{name:36}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(f"tillstar {args.command}"), args)
    except _HANDLED_ERRORS as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    result_df.show(args.rows, truncate=False)
    return 0


def open_store(spark: SparkSession, location: str, by_day: bool = False) -> TableStore:
    """Open the catalog, JDBC or file store specified by a STORE argument."""
    if location.startswith("catalog:"):
        return CatalogStore(spark, location.removeprefix("catalog:"), by_day=by_day)
    if location.endswith(".json"):
        options = json.loads(Path(location).read_text(encoding="utf-8"))
        tables = options.pop("tables", None)
        return JdbcStore(spark, options, tables)
    return FileStore(spark, location, by_day=by_day)


def _open_raw(
    spark: SparkSession, location: str, many_scans: bool = False
) -> DataFrame:
    """Read the raw sales table from a STORE or from a streaming or merge job's output folder."""
    store = open_store(spark, location)
    if (
        isinstance(store, FileStore)
        and (append_table := open_sales_append_table(spark, location)).exists()
    ):
        return append_table.read()
    return (store.read_for_many_scans if many_scans else store.read)(
        RAW_TABLE, RAW_SALES
    )


def _open_incremental_warehouse(
    spark: SparkSession, location: str
) -> GrowingWarehouse | None:
    """Open the warehouse written by ``merge star`` at ``location``, or return None if absent."""
    is_file_store = isinstance(open_store(spark, location), FileStore)
    warehouse = GrowingWarehouse(spark, location)
    return warehouse if is_file_store and warehouse.table.exists() else None


def _open_star(spark: SparkSession, location: str) -> Star:
    warehouse = _open_incremental_warehouse(spark, location)
    return (
        warehouse.star() if warehouse else Star.stored_in(open_store(spark, location))
    )


def _open_sales(spark: SparkSession, args: Namespace) -> SalesTotals:
    """Open the star schema and the raw sales table, optionally filtered to a date range.

    An incremental warehouse uses its own raw sales table so that the two are consistent.
    """
    if warehouse := _open_incremental_warehouse(
        spark, star_location := args.star or args.source
    ):
        sales = warehouse.sales()
    else:
        sales = SalesTotals(
            _open_star(spark, star_location), _open_raw(spark, args.source)
        )
    return sales.between(*args.period) if args.period else sales


def _open_merge(spark: SparkSession, args: Namespace) -> FeedMerge:
    job = MERGES[args.name](spark, args.folder)
    if not (source := args.start_from):
        return job
    if isinstance(job, CorrectedSales):
        raise UsageError("sale-lines always starts empty")
    if isinstance(job, GrowingWarehouse):
        job.start_from_sales(
            SalesTotals(_open_star(spark, source), _open_raw(spark, source))
        )
    else:
        job.start_from(
            (_open_raw if isinstance(job, ProductHistory) else _open_star)(
                spark, source
            )
        )
    return job


def _build_csv_options(args: Namespace) -> CsvOptions:
    return CsvOptions(file_pattern=args.file_pattern, date_format=args.date_format)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=command)
        for add_argument in (*arguments, _ROWS_ARG):
            add_argument(subparser)
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries and what they answer."
    )
    return parser


def _register_command(*arguments: Argument) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


def _argument(name: str, help_text: str, **options: object) -> Argument:
    return lambda parser: parser.add_argument(name, help=help_text, **options)


def _name_argument(names: Iterable[str]) -> Argument:
    return _argument("name", ", ".join(names), choices=list(names), metavar="NAME")


_ROWS_ARG = _argument(
    "--rows", "how many rows of the outcome to print", type=int, default=50
)
_SOURCE_ARG = _argument("source", "the STORE to read")
_TARGET_ARG = _argument("target", "the STORE to write")
_BY_DAY_ARG = _argument(
    "--by-day", "partition the wide table and the fact by day", action="store_true"
)
_JOB_FOLDER_ARG = _argument(
    "folder", "a folder of the job's own, in which it keeps its tables"
)
_START_FROM_ARG = _argument(
    "--start-from", "the star or wide table to begin with", metavar="STORE"
)
_FEED_ARG = _argument("feed", "the folder in which Parquet files of the feed arrive")
_EVERY_ARG = _argument("--every", "keep running at this interval, such as '1 minute'")
_SALES_ARGS = (
    _SOURCE_ARG,
    _argument("--star", "where the star is, if not in the source", metavar="STORE"),
    _argument(
        "--period",
        "count only the sales of these days, given as yyyy-mm-dd",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    ),
)
_CSV_ARGS = (
    _argument("csv_folder", "the folder of CSV files"),
    _argument(
        "--file-pattern", "which files hold sales", default=CsvOptions.file_pattern
    ),
    _argument("--date-format", "how they write dates", default=CsvOptions.date_format),
)


@_register_command(
    *_CSV_ARGS,
    _argument("warehouse", "the STORE for the wide table and the star"),
    _TARGET_ARG,
    _BY_DAY_ARG,
    _argument("--run-id", "skip the stages that a run with this id has finished"),
)
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline: load CSV files, build the star schema and write the reports."""
    source = CsvFiles(spark, args.csv_folder, _build_csv_options(args))
    warehouse = open_store(spark, args.warehouse, args.by_day)
    reports = open_store(spark, args.target)
    return full_run.run_all(source, warehouse, reports, args.run_id).orderBy(
        "stage", "table_name"
    )


@_register_command(
    *_CSV_ARGS,
    _TARGET_ARG,
    _BY_DAY_ARG,
    _argument(
        "--mode",
        "a bad record costs the whole delivery, its file, or only itself",
        choices=("replace", "append", "quarantine"),
        default="replace",
    ),
)
def load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of CSV files into the raw sales table."""
    source = CsvFiles(spark, args.csv_folder, _build_csv_options(args))
    target = open_store(spark, args.target, args.by_day)
    if args.mode == "append":
        return csv_loads.load_append(source, target).orderBy("loaded", "file_name")
    if args.mode == "quarantine":
        return csv_loads.load_with_quarantine(source, target).groupBy("status").count()
    return count_table_rows({RAW_TABLE: csv_loads.load_replace(source, target)})


@_register_command(_SOURCE_ARG, _TARGET_ARG, _BY_DAY_ARG)
def build_star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a star schema from the raw sales table."""
    raw_df = _open_raw(spark, args.source, many_scans=True)
    return models.build_star(raw_df, open_store(spark, args.target, args.by_day))


@_register_command(_SOURCE_ARG, _TARGET_ARG)
def build_snowflake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a snowflake schema from the raw sales table."""
    raw_df = _open_raw(spark, args.source, many_scans=True)
    return models.build_snowflake(raw_df, open_store(spark, args.target))


@_register_command(
    *_SALES_ARGS,
    _TARGET_ARG,
    _argument("--strict", "fail if any report is not written", action="store_true"),
)
def build_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the eighteen reports."""
    summary_df = publishing.build_reports(
        _open_sales(spark, args), open_store(spark, args.target)
    )
    return publishing.require_written(summary_df) if args.strict else summary_df


@_register_command(*_SALES_ARGS, _TARGET_ARG)
def build_marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the six marts."""
    marts_df = publishing.build_marts(
        _open_sales(spark, args), open_store(spark, args.target)
    )
    return marts_df.groupBy("mart").count()


@_register_command(_name_argument(EXPORTS), *_SALES_ARGS, _JOB_FOLDER_ARG)
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the marts as import files for a NoSQL store."""
    exported_df = EXPORTS[args.name](_open_sales(spark, args), args.folder)
    return exported_df.groupBy(exported_df.columns[0]).count()


@_register_command(_SOURCE_ARG, _TARGET_ARG)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing dimension rows in a stored star schema."""
    return models.backfill_dimensions(
        open_store(spark, args.target), _open_raw(spark, args.source)
    )


@_register_command(_SOURCE_ARG, _TARGET_ARG)
def cleanse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a cleansed copy of the raw sales table."""
    if args.source == args.target:
        raise UsageError("the repaired table goes to another store than its source")
    raw_df = _open_raw(spark, args.source, many_scans=True)
    counts_df = (
        cleanse_sales(raw_df, open_store(spark, args.target))
        .groupBy("repaired")
        .count()
    )
    return counts_df.orderBy("count", ascending=False)


@_register_command(
    _argument("warehouse", "the STORE of the wide table and the star"),
    _argument("reports", "the STORE of the reports"),
    _argument(
        "cut_off",
        "customers who last bought before this day go",
        type=date.fromisoformat,
    ),
    _BY_DAY_ARG,
)
def erase_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase the personal data of customers past their retention period."""
    stores = open_store(spark, args.warehouse, args.by_day), open_store(
        spark, args.reports
    )
    return (
        erasure.erase_lapsed_customers(*stores, args.cut_off).groupBy("erased").count()
    )


@_register_command(_SOURCE_ARG)
def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows in a store's raw sales, star schema, report and mart tables."""
    return count_stored_rows(open_store(spark, args.source)).orderBy("table_name")


@_register_command(
    _name_argument(MERGES), _SOURCE_ARG, _JOB_FOLDER_ARG, _START_FROM_ARG
)
def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge pending batches from a store's sales_feed table."""
    feed_df = open_store(spark, args.source).read("sales_feed", SALES_FEED)
    return _open_merge(spark, args).apply_feed(feed_df)


@_register_command(
    _name_argument(MERGES), _FEED_ARG, _JOB_FOLDER_ARG, _START_FROM_ARG, _EVERY_ARG
)
def stream_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a merge job on the streaming feed."""
    job = ingest.MergeStream(spark, args.folder, _open_merge(spark, args))
    job.start(read_feed(spark, args.feed), args.every).awaitTermination()
    return job.result()


@_register_command(
    _name_argument(FEED_STREAMS),
    _FEED_ARG,
    _JOB_FOLDER_ARG,
    _argument("--star", "where category-revenue finds the products", metavar="STORE"),
    _EVERY_ARG,
)
def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a table from the streaming feed."""
    if (args.name == "category-revenue") != bool(args.star):
        raise UsageError("--star is needed for category-revenue, and only there")
    extra_args = (
        [lambda: _open_star(spark, args.star)["dim_product"]] if args.star else []
    )
    job = FEED_STREAMS[args.name](spark, args.folder, *extra_args)
    job.start(read_feed(spark, args.feed), args.every).awaitTermination()
    return job.result()


@_register_command(*_CSV_ARGS, _JOB_FOLDER_ARG, _EVERY_ARG)
def watch_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest CSV files as they arrive in a folder."""
    job = ingest.CsvUploadStream(spark, args.folder, _build_csv_options(args))
    job.start(job.watch(args.csv_folder), args.every).awaitTermination()
    return job.result()


@_register_command(*_CSV_ARGS, _FEED_ARG, _JOB_FOLDER_ARG, _TARGET_ARG, _START_FROM_ARG)
def stream_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new CSV and feed rows to the raw sales table; rebuild the star schema and reports."""
    if args.start_from:
        open_sales_append_table(spark, args.folder).append(
            _open_raw(spark, args.start_from), INITIAL
        )
    stores = FileStore(spark, args.folder), open_store(spark, args.target)
    summary_df = stream_to_reports(
        args.csv_folder, args.feed, *stores, _build_csv_options(args)
    )
    return summary_df.orderBy("stage", "table_name")


@_register_command(_name_argument(REPORTS), *_SALES_ARGS)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print one standard report, sorted for display."""
    return REPORTS[args.name].for_display(_open_sales(spark, args))


@_register_command(
    _name_argument(QUERIES),
    _argument("folder", "the folder of Parquet tables"),
    _argument("--into", "write the whole result there", metavar="STORE"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    result_df = QUERIES[args.name](spark, args.folder)
    return (
        open_store(spark, args.into).replace(args.name, result_df)
        if args.into
        else result_df
    )
