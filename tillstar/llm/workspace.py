"""Scratch space for tables that can be as large as the corpus."""

from pyspark.sql import DataFrame

from tillstar.session import session_settings
from tillstar.sources.scratch import ScratchDir

_WRITE_CONF = {
    # Shuffle files are no longer needed once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is copied several times during transfer to Python, mostly off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


class Workspace(ScratchDir):
    """Materializes intermediate tables with settings that reduce memory and disk usage."""

    def keep(self, rows: DataFrame, **write_options: str) -> DataFrame:
        with session_settings(self.spark, _WRITE_CONF):
            return super().keep(rows, compression="zstd", **write_options)
