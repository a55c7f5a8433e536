"""End-to-end pipeline: load CSV files into the raw table, then build the star and the reports."""

import logging
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import create_empty_table, count_table_rows
from tillstar.plans.csv_loads import load_replace
from tillstar.plans.models import build_star
from tillstar.plans.publishing import build_reports, require_written
from tillstar.reports.catalog import REPORTS
from tillstar.reports.totals import SalesTotals
from tillstar.schemas import RAW_SALES, RAW_TABLE, STAR_TABLES, Columns
from tillstar.sources.csv_files import CsvSource
from tillstar.sources.stores import TableStore
from tillstar.warehouse.star import Star

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "run_log"
AUDIT_COLUMNS: Columns = {
    "stage": "string",
    "table_name": "string",
    "row_count": "bigint",
}
_LOG_COLUMNS: Columns = {"run_id": "string", **AUDIT_COLUMNS}


def run_all(
    source: CsvSource,
    warehouse: TableStore,
    reports: TableStore,
    run_id: str | None = None,
) -> DataFrame:
    """Run all pipeline stages. Returns ``stage``, ``table_name`` and ``row_count`` per table.

    Each stage reads the output of earlier stages, and a failure aborts the run. Every stage
    overwrites its tables, so reruns are idempotent. Completed stages are recorded in the
    warehouse's ``run_log`` and skipped when the run is restarted with the same ``run_id``.
    """

    @cache
    def read_raw() -> DataFrame:
        return warehouse.read_for_many_scans(RAW_TABLE, RAW_SALES)

    def run_load_stage() -> DataFrame:
        return count_table_rows({"raw": load_replace(source, warehouse)})

    def run_star_stage() -> DataFrame:
        return build_star(read_raw(), warehouse).where("table_name <> 'raw'")

    def run_reports_stage() -> DataFrame:
        sales = SalesTotals(Star.stored_in(warehouse), read_raw())
        write_summary = require_written(build_reports(sales, reports))
        return write_summary.selectExpr("table_name", "total_rows AS row_count")

    stages = {
        "load": (run_load_stage, 1),
        "star": (run_star_stage, len(STAR_TABLES)),
        "reports": (run_reports_stage, len(REPORTS)),
    }
    run_log = _RunLog(warehouse, run_id or uuid4().hex)
    logged_counts = run_log.open()
    for stage, (run_stage, table_count) in stages.items():
        if logged_counts.get(stage) == table_count:
            log.info("stage %s is already done", stage)
        else:
            run_log.note(stage, run_stage())
    return run_log.audit()


class _RunLog:
    """Persisted row counts for the completed stages of the latest run."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id

    def open(self) -> dict[str, int]:
        """Count this run's logged tables per stage; if none, clear other runs' stale entries."""
        logged_counts = {}
        if self.store.has(RUN_LOG_TABLE):
            logged_counts = dict(self.audit().groupBy("stage").count().collect())
            if not logged_counts:
                self.store.replace(
                    RUN_LOG_TABLE, create_empty_table(self.store.spark, _LOG_COLUMNS)
                )
        return logged_counts

    def note(self, stage: str, counts: DataFrame) -> None:
        entries = counts.withColumns(
            {"run_id": F.lit(self.run_id), "stage": F.lit(stage)}
        )
        self.store.append(RUN_LOG_TABLE, entries.select(*_LOG_COLUMNS))

    def audit(self) -> DataFrame:
        entries = self.store.read(RUN_LOG_TABLE, _LOG_COLUMNS).distinct()
        return entries.where(F.col("run_id") == self.run_id).drop("run_id")
