"""Find and replace text spans with built-in Spark functions, in time linear in the text length.

A span has a ``start`` and an exclusive ``end``, in code points.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.documents import KEY_COLUMNS


def find_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Find the leftmost, non-overlapping matches of each kind's regex in keyed texts.

    Returns one row per match with the document key, ``kind``, ``value``, ``start`` and ``end``.
    """
    match_exprs = [
        F.when(
            F.col("text").rlike(pattern),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
                F.split("text", pattern).alias("gaps"),
            ),
        )
        for kind, pattern in patterns.items()
    ]
    # Spark does not return match offsets, so use a running sum of gap and match lengths.
    matches = texts.select(*KEY_COLUMNS, F.inline(F.array(*match_exprs))).selectExpr(
        *KEY_COLUMNS,
        "kind",
        """inline(transform(values, (value, i) -> struct(
            i AS number, value, length(gaps[i]) + length(value) AS advance)))""",
    )
    end = F.sum("advance").over(
        Window.partitionBy(*KEY_COLUMNS, "kind").orderBy("number")
    )
    spans = matches.distinct().withColumn("end", end).drop("number", "advance")
    return spans.withColumn("start", F.col("end") - F.length("value"))


def merge_overlaps(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return each document's key and sorted ``spans``."""
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("opens", F.col("start") > prev_max_end)
    runs = runs.withColumn("run", F.count_if("opens").over(window))
    merged = runs.groupBy(*KEY_COLUMNS, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged.groupBy(*KEY_COLUMNS).agg(sorted_spans.alias("spans"))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. The text is unchanged if ``spans`` is null.

    Span starts and ends must both be non-decreasing.
    """

    def apply_replacements(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(spans, index - 1)["end"])
            return F.concat(slice_text(prev_end, span["start"]), replacement(span))

        suffix = slice_text(F.element_at(spans, -1)["end"], F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # UTF-32 allows constant-time indexing. Wrapping it in an array makes Spark encode only once.
    return F.when(spans.isNull(), text).otherwise(
        F.transform(F.array(F.encode(text, "UTF-32")), apply_replacements)[0]
    )
