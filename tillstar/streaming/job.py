"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillstar.schemas import SALES_FEED, to_ddl
from tillstar.session import session_settings
from tillstar.sources import files

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
# These are defaults; values already set on the session take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that picks up files regardless of their age.

    A copied file may keep an old modification time, and by default Spark would ignore it.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the sales feed as a stream from a directory of Parquet files or a single file."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(SALES_FEED)
    )
    if files.is_file(spark, path):
        # Spark only streams from a directory or a glob, so turn the file path into a glob.
        return reader.parquet(f"{files.escape_glob(path[:-1])}[{path[-1]}]")
    return reader.parquet(files.escape_glob(path))


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in a dedicated directory.

    On restart, Spark replays the last micro-batch with the same batch ID. Table writes are
    idempotent per batch ID, so output is exactly-once regardless of batch boundaries or restarts.
    """

    checkpoint = "checkpoint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.write_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/{self.checkpoint}")
            .trigger(**trigger)
        )
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_CONF.items()
        }
        with session_settings(self.spark, conf):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def advance_state(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()
