"""Base class for incremental merges of the sales feed."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.batch_tables import Batch, BatchTable

log = logging.getLogger(__name__)


class FeedMerge(ABC):
    """Incrementally merge feed batches into a stored result.

    ``table`` tracks applied batches, so replaying a batch or retrying after an interruption is
    idempotent. A batch must therefore be complete when it is first applied.
    """

    table: BatchTable

    @abstractmethod
    def apply(self, df: DataFrame, *batches: Batch) -> None:
        """Merge the feed rows of one or more batches."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result."""

    def has(self, batch: Batch) -> bool:
        """Return whether a batch has been fully applied."""
        return self.table.has(batch)

    def apply_feed(self, feed_df: DataFrame) -> DataFrame:
        """Apply pending feed batches one at a time in ``batch_no`` order and return the result."""
        feed_batches = sorted(
            batch for (batch,) in feed_df.select("batch_no").distinct().collect()
        )
        for batch in self.table.outstanding(feed_batches):
            self.apply(feed_df.where(F.col("batch_no") == batch), batch)
            log.info("%s applied batch %s", type(self).__name__, batch)
        return self.result()
