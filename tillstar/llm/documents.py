"""Helpers for document tables with an integer ``doc_id``, a ``text`` and any other columns.

Operators work on a narrow projection keyed by document id and text hash, so ids may be duplicated
or null, and the other columns may have any name.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join

KEY_COLUMNS = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id long, text_hash long"

# A sort-merge join would sort every text and spill at scale. A hash join streams the texts instead.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the key columns, ``text`` (with nulls as empty strings) and ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def join_selected_texts(texts: DataFrame, selected: DataFrame) -> DataFrame:
    """Inner-join ``texts`` to ``selected`` on the document key columns."""
    return skew_join(texts, selected.hint(_SHUFFLE_HASH_HINT), KEY_COLUMNS)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add or replace the columns from ``derive_columns``.

    ``results`` must have the key columns and one value column, with at most one row per key. The
    value is null for unmatched documents. All rows and other columns of ``docs`` are preserved.
    """
    left_hash, right_id, right_hash, result_col = (
        make_unique_column_name(docs, name)
        for name in ("hash", "found_id", "found_hash", "found")
    )
    join_cond = F.col("doc_id").eqNullSafe(F.col(right_id)) & (
        F.col(left_hash) == F.col(right_hash)
    )
    return (
        docs.withColumn(left_hash, F.xxhash64(text_or_empty()))
        .join(
            results.toDF(right_id, right_hash, result_col).hint(_SHUFFLE_HASH_HINT),
            join_cond,
            "left",
        )
        .withColumns(derive_columns(F.col(result_col)))
        .drop(left_hash, right_id, right_hash, result_col)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the maximum text so that the text is deterministic."""
    selected_row = F.max_by(F.struct("*"), text_or_empty()).alias("row")
    return docs.groupBy("doc_id").agg(selected_row).select("row.*")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
