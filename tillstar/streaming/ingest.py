"""Streaming ingestion jobs: CSV uploads, fact loading, incremental merges and feed deduplication.

The CSV upload and deduplication streams can share an output directory as long as they run
sequentially. In that case they append to the same wide table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import fingerprint
from tillstar.functions.measures import total
from tillstar.incremental.merge import FeedMerge
from tillstar.quality.star_checks import find_rows_with_missing_keys
from tillstar.schemas import FACT_SALES, RAW_SALES, SALES_FEED
from tillstar.sources import files
from tillstar.sources.batch_tables import AppendTable, open_sales_append_table
from tillstar.sources.csv_files import CsvFiles, CsvOptions
from tillstar.sources.csv_records import (
    QUARANTINE_COLUMNS,
    select_valid_rows,
    select_quarantined_rows,
)
from tillstar.sources.scratch import ScratchDir
from tillstar.streaming.job import StreamJob, advance_state, create_file_stream_reader
from tillstar.warehouse.star import fact_sales

_SALT_BUCKETS = 256


class CsvUploadStream(StreamJob):
    """Append valid records from incoming CSV files to the wide table and quarantine the rest."""

    checkpoint = "checkpoint-uploads"

    def __init__(
        self, spark: SparkSession, folder: str, options: CsvOptions = CsvOptions()
    ):
        super().__init__(spark, folder)
        self.options = options
        self.sales = open_sales_append_table(spark, folder)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_COLUMNS)

    def watch(self, upload_dir: str, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the paths of matching files. Files must be placed in ``upload_dir`` atomically."""
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("pathGlobFilter", self.options.file_pattern)
            .load(files.escape_glob(upload_dir))
            .select("path")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The driver collects at most ``files_per_batch`` paths; executors read the file contents.
        paths = [path for (path,) in batch_df.collect()]
        if not paths:
            return
        with ScratchDir(self.spark, "csv-upload") as scratch:
            records = CsvFiles(self.spark, paths, self.options).records(scratch)
            self.quarantine.append(select_quarantined_rows(records), batch_id)
            self.sales.append(select_valid_rows(records), f"upload-{batch_id}")

    def result(self) -> DataFrame:
        """Aggregate the wide table by sale date."""
        by_date = self.sales.read().groupBy("sale_date")
        return by_date.agg(
            F.count("*").alias("row_count"),
            F.sum("sale_quantity").alias("total_sold"),
            total("sale_total_price").alias("total_revenue"),
        )


class FactStream(StreamJob):
    """Append feed rows to the fact table, routing rows with missing keys to the rejects table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fact = AppendTable(
            spark, f"{folder}/fact_sales", {"feed_id": "bigint", **FACT_SALES}
        )
        self.rejects = AppendTable(
            spark, f"{folder}/rejects", {**SALES_FEED, "missing": "string"}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejects.append(find_rows_with_missing_keys(batch_df), batch_id)
        self.fact.append(fact_sales(batch_df, keep=["feed_id"]), batch_id)

    def result(self) -> DataFrame:
        return self.fact.read()


class MergeStream(StreamJob):
    """Apply an incremental merge to each micro-batch of the live feed.

    The stream must not contain rows that were already merged by ``batch_no``.
    """

    def __init__(self, spark: SparkSession, folder: str, merge: FeedMerge):
        super().__init__(spark, folder)
        self.merge = merge

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: micro-batch scans get no column pruning, and a merge may run many.
        with ScratchDir(self.spark, "micro-batch") as scratch:
            self.merge.apply(scratch.keep(batch_df), f"stream-{batch_id}")

    def result(self) -> DataFrame:
        return self.merge.result()


class DistinctDeliveryStream(StreamJob):
    """Deduplicate sale lines, regardless of how far apart the duplicates arrive.

    State must never expire, so there is no watermark. The state store holds a 32-byte fingerprint
    per line instead of all fifty columns.
    """

    checkpoint = "checkpoint-deliveries"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sales = open_sales_append_table(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Streaming deduplication has no map-side combine, so a heavily duplicated line would skew
        # one task. A salted first pass spreads that work across many tasks. An aggregation would
        # combine map-side, but would also keep all fifty columns of every line in state forever.
        salt = F.pmod(F.xxhash64("feed_id"), F.lit(_SALT_BUCKETS)).alias("salt")
        salted_df = stream_df.select(
            *RAW_SALES, fingerprint(RAW_SALES).alias("fingerprint"), salt
        )
        return salted_df.dropDuplicates(["fingerprint", "salt"]).dropDuplicates(
            ["fingerprint"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sales.has(batch_name := f"delivery-{batch_id}"):
            advance_state(batch_df)
        else:
            self.sales.append(batch_df, batch_name)

    def result(self) -> DataFrame:
        return self.sales.read()
