"""A join for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup if its runtime size allows. Otherwise adaptive query execution
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle. A
    lookup that was just aggregated by the join key does not, so a plain join would leave the hot
    key in one task. Null-safe keys hash differently from plain ones, which forces that shuffle on
    the lookup and keeps downstream steps from depending on the join's partitioning.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())
