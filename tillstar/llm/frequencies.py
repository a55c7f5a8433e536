"""Split a frequency table into a head that is small enough to broadcast and a long tail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS_PER_DOUBLING = 8


def find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return a threshold such that at most ``max_rows`` rows have a ``count`` at or above it.

    The threshold is derived from a log-scale histogram, which has at most 512 rows.
    """
    bucket = F.floor(_BINS_PER_DOUBLING * F.log2("count")).alias("step")
    histogram = counts.groupBy(bucket).agg(F.max("count"), F.count("*"))
    for _, max_count, num_rows in sorted(histogram.collect(), reverse=True):
        max_rows -= num_rows
        if max_rows < 0:
            return max_count + 1
    return 0
