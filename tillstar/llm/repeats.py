"""Deduplicate text across the corpus by hashing lines or paragraphs.

These units are normalised, hashed and grouped by digest over the whole corpus, and only the
earliest occurrence of each is kept. A second pass uses sliding windows of words as units, to catch
duplicate passages that do not align with line boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_selected_texts,
    select_keyed_texts,
    join_document_results,
)
from tillstar.llm.ragged import concat_ranges
from tillstar.llm.spans import merge_overlaps, replace_spans
from tillstar.llm.tasks import Columns, map_batches, map_slices, slices
from tillstar.llm.words import WordBatch
from tillstar.llm.workspace import Workspace
from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize

_UNITS_SCHEMA = f"{KEY_SCHEMA}, rank long, digest long, start int, end int"


@dataclass(frozen=True)
class RepeatRemover:
    """Removes duplicate units of text: lines or paragraphs, and passages.

    Units are lines, or ``paragraphs`` separated by blank lines, of any length. Units with at least
    ``least_words`` words are always deduplicated. The shorter a unit, the more likely it is to
    recur by chance in good text, so shorter units are deduplicated only if they appear in at least
    ``boilerplate_texts / words**2`` distinct texts: by default 50 texts for one word, 13 for two,
    6 for three and 4 for four.

    Unless ``passage_words`` is ``None``, every window of that many words that is not entirely
    within removed lines is also a unit. Matching ignores whitespace between words and ASCII case.
    Units are compared by 63-bit digests, so among 10**11 units about one in 10**8 is a false match
    caused by a hash collision.
    """

    least_words: int = 5
    passage_words: int | None = 50
    paragraphs: bool = False
    boilerplate_texts: int = 50

    def remove(
        self,
        docs: DataFrame,
        rank: str = "doc_id",
        spans_column: str | None = "removed_spans",
    ) -> DataFrame:
        """Remove duplicates from ``text`` and list each ``start`` and ``end`` in ``spans_column``.

        The earliest occurrence is kept, ordered by integer ``rank`` (nulls last), then ``doc_id``,
        then position in the text. A unit is removed with its trailing whitespace, and offsets are
        in code points of the original text. Null and empty texts are unchanged; a fully duplicated
        text keeps only its leading whitespace. Rows with the same id and text count as one document
        and get the same result. Texts are searched in full regardless of length, and empty input
        gives empty output. All rows and other columns are preserved, except that an existing
        ``spans_column`` is overwritten.
        """
        rank_col = F.coalesce(F.col(rank).cast("long"), F.lit(2**63 - 1)).alias("rank")
        texts = select_keyed_texts(docs, rank_col)
        with Workspace(docs.sparkSession, "repeats") as workspace:
            units = map_batches(
                texts, self._first_pass, f"{_UNITS_SCHEMA}, line_words int"
            )
            units = workspace.keep(units)
            lines = self._beyond_chance(units.where("line_words > 0"))
            duplicates = workspace.keep(_find_duplicate_occurrences(lines))
            if self.passage_words:
                candidates = workspace.keep(
                    _collect_candidates_and_removals(
                        _filter_repeated_anchors(units.where("line_words = 0")),
                        duplicates,
                    )
                )
                passages = map_slices(
                    join_selected_texts(texts, candidates),
                    self._passages,
                    _UNITS_SCHEMA,
                )
                duplicates = duplicates.union(
                    _find_duplicate_occurrences(workspace.keep(passages))
                )
            duplicate_spans = materialize(merge_overlaps(duplicates), "repeated-spans")

        def build_output_columns(spans: Column) -> dict[str, Column]:
            text = replace_spans(F.col("text"), spans, lambda _: F.lit(""))
            extra_columns = (
                {spans_column: F.coalesce(spans, F.array())} if spans_column else {}
            )
            return {"text": text, **extra_columns}

        return join_document_results(docs, duplicate_spans, build_output_columns)

    def _first_pass(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield line units and passage anchors.

        Anchors have ``line_words`` of 0 and span the word indices at which their passages start.
        """
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in slices(full_batch["text"])
        ):
            words = WordBatch(batch["text"])
            bounds = words.line_bounds(2 if self.paragraphs else 1)
            yield *_units(batch, words, bounds[:-1], bounds[1:]), np.diff(bounds)
            if self.passage_words:
                anchors, first_word, count = _select_anchors(words, self.passage_words)
                text_idx = words.text_of(first_word)
                start = first_word - words.offsets[text_idx]
                yield *_owners(
                    batch, text_idx
                ), anchors, start, start + count, np.zeros_like(count)

    def _beyond_chance(self, lines: DataFrame) -> DataFrame:
        """Filter to lines that meet the minimum word count or the boilerplate frequency."""
        num_words = F.col("line_words")
        short_lines = lines.where(num_words < self.least_words)
        text_counts = short_lines.groupBy("digest", num_words).agg(
            F.count_distinct("text_hash").alias("texts")
        )
        frequent = text_counts.where(
            F.col("texts") * num_words * num_words >= self.boilerplate_texts
        )
        boilerplate = skew_join(
            short_lines, frequent.select("digest"), ["digest"], "semi"
        )
        return lines.where(num_words >= self.least_words).union(boilerplate)

    def _passages(self, batch: pa.RecordBatch) -> Columns:
        """Return passages with a repeated anchor, except those entirely within removed lines."""
        words = WordBatch(batch["text"])
        text_idx, start, end = _flatten_spans(batch["suspects"])
        first_word = concat_ranges(words.offsets[text_idx] + start, end - start)

        text_idx, start, end = _flatten_spans(batch["removed"])
        removed_start, removed_end = (
            np.searchsorted(words.places, words.text_places[text_idx] + pos)
            for pos in (start, end)
        )
        is_retained = np.ones(len(words.starts) + 1, bool)
        is_retained[concat_ranges(removed_start + 1, removed_end - removed_start)] = (
            False
        )
        retained_cumsum = np.cumsum(is_retained)
        first_word = first_word[
            retained_cumsum[first_word + self.passage_words]
            > retained_cumsum[first_word]
        ]
        return _units(batch, words, first_word, first_word + self.passage_words)


def _select_anchors(
    words: WordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select anchors by winnowing: the minimum half-width n-gram hash per ``width``-word window.

    Identical windows have the same anchor and adjacent windows usually share one, so only about one
    anchor per ``width / 4`` words is shuffled. Returns each anchor's hash, the start of its first
    window and its window count.
    """
    ngram_size = (width + 1) // 2
    positions = np.arange(max(len(words.starts) - ngram_size + 1, 0))
    hashes = words.digests(positions, positions + ngram_size)
    minima = hashes >> 32 << 32 | positions
    window_size = ngram_size
    while window_size < width:
        step = min(window_size - ngram_size + 1, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step

    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
    )
    anchor_positions = minima[window_starts] & 0xFFFFFFFF
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    return (
        hashes[anchor_positions[run_starts]],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def _units(
    batch: pa.RecordBatch, words: WordBatch, start: np.ndarray, end: np.ndarray
) -> Columns:
    """Return each word range's document key, rank, digest and span, with trailing whitespace."""
    text_idx = words.text_of(start)
    text_start = words.text_places[text_idx]
    text_end = words.text_places[text_idx + 1]
    span = (
        words.places[start] - text_start,
        np.minimum(words.places[end], text_end) - text_start,
    )
    return *_owners(batch, text_idx), words.digests(start, end), *span


def _owners(batch: pa.RecordBatch, text_idx: np.ndarray) -> Columns:
    return batch.select([*KEY_COLUMNS, "rank"]).take(text_idx).columns


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, ...]:
    fields = (pc.list_parent_indices(spans), *spans.flatten().flatten())
    return tuple(field.to_numpy() for field in fields)


def _find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    groups = units.groupBy("digest").agg(
        F.min(F.struct("rank", *KEY_COLUMNS, "start")).alias("earliest"),
        F.count("*").alias("units"),
    )
    repeated = skew_join(units, groups.where("units > 1"), ["digest"])
    is_earliest = " AND ".join(
        f"{name} <=> earliest.{name}" for name in (*KEY_COLUMNS, "start")
    )
    return repeated.where(f"NOT ({is_earliest})").select(*KEY_COLUMNS, "start", "end")


def _filter_repeated_anchors(anchors: DataFrame) -> DataFrame:
    repeated = anchors.groupBy("digest").count().where("count > 1")
    return skew_join(anchors, repeated, ["digest"], "semi").select(
        *KEY_COLUMNS, "start", "end"
    )


def _collect_candidates_and_removals(
    candidates: DataFrame, removed: DataFrame
) -> DataFrame:
    """Collect passage start ranges and removed line spans for each document with candidates."""
    candidates = merge_overlaps(candidates).withColumnRenamed("spans", "suspects")
    removed = merge_overlaps(removed).withColumnRenamed("spans", "removed")
    return skew_join(candidates, removed, KEY_COLUMNS, "left")
