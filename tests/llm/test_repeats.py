"""Test line and passage deduplication against a sequential reference implementation."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    extract_words,
)
from tillstar.llm.repeats import RepeatRemover


def split_words_and_lines(text, remover):
    """Return the words, their regex matches, and each line's half-open range of word indices."""
    words = extract_words(text)
    matches = list(re.finditer(r"(?a)\S+\s*", text or ""))
    line_ends = [
        n
        for n, match in enumerate(matches, 1)
        if match[0].count("\n") > remover.paragraphs
    ]
    return words, matches, list(pairwise(sorted({0, *line_ends, len(words)})))


def brute_force_remove_repeats(rows, remover):
    """Map each ``(doc_id, text)`` pair to its deduplicated text and removed spans."""
    seen_lines = set()
    seen_passages = set()
    results = {}
    width = remover.passage_words
    doc_freq = Counter()
    for words, _, lines in (
        split_words_and_lines(text, remover) for text in {text for _, text in rows}
    ):
        doc_freq.update({tuple(words[first:end]) for first, end in lines})
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        (words, matches, lines), dup_line_positions, dup_passage_positions = (
            split_words_and_lines(text, remover),
            set(),
            set(),
        )
        for first, end in lines:
            line = tuple(words[first:end])
            is_boilerplate = (
                doc_freq[line] * len(line) ** 2 >= remover.boilerplate_texts
            )
            if line in seen_lines and (
                end - first >= remover.least_words or is_boilerplate
            ):
                dup_line_positions.update(range(first, end))
            seen_lines.add(line)
        for first in range(len(words) - width + 1 if width else 0):
            if not dup_line_positions.issuperset(range(first, first + width)):
                if (passage := tuple(words[first : first + width])) in seen_passages:
                    dup_passage_positions.update(range(first, first + width))
                seen_passages.add(passage)
        spans = []
        for start, end in (
            matches[n].span()
            for n in sorted(dup_line_positions | dup_passage_positions)
        ):
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
        offsets = [0, *(offset for span in spans for offset in span), None]
        cleaned_text = text and "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        results[doc_id, text] = (cleaned_text, *spans)
    return results


@pytest.mark.parametrize(
    "remover",
    [RepeatRemover(3, 7), RepeatRemover(1, None, paragraphs=True)],
    ids=["lines and passages", "paragraphs"],
)
def test_removal_matches_brute_force(spark, like_a_cluster, remover):
    rng = random.Random(11)
    phrases = [generate_text(seed, rng.randint(1, 9)) for seed in range(60)] + [
        "😀 É",
        "a " * 12,
    ]
    phrases += [phrase.title().replace(" ", "\t ") for phrase in phrases[:20]]
    separators = [" ", " ", "\n", "\r\n", "\n \n"]
    texts = [
        "".join(
            rng.choice(separators) + phrase
            for phrase in rng.choices(phrases, k=rng.randint(1, 12))
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts),
        (199, texts[199]),
        (None, texts[0]),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = remover.remove(documents(spark, rows)).collect()
    expected = brute_force_remove_repeats(rows, remover)
    assert Counter(
        (r.doc_id, r.text, *map(tuple, r.removed_spans)) for r in actual
    ) == Counter((row[0], *expected[row]) for row in rows)
    assert_extra_columns_preserved(actual)


def test_keeps_inline_passage_only_in_top_ranked_document(spark):
    passage = generate_text(1, 51)
    contexts = [
        (
            f"{generate_text(10 + n, 30 + n)} x{n} ",
            f"y{n} {generate_text(99 + n, 40)}\nThanks",
        )
        for n in range(40)
    ]
    docs = documents(
        spark,
        [
            (n, f"{prefix}{passage} {suffix}")
            for n, (prefix, suffix) in enumerate(contexts)
        ],
    )
    ranked_df = docs.withColumn("rank", F.when(F.col("doc_id") >= 7, 1))
    actual = dict(
        RepeatRemover()
        .remove(ranked_df, rank="rank")
        .select("doc_id", "text")
        .collect()
    )
    assert passage in actual.pop(7)
    assert actual == {
        n: prefix + suffix for n, (prefix, suffix) in enumerate(contexts) if n != 7
    }


def test_removes_short_boilerplate_and_keeps_incidental_repeats_by_default(spark):
    # Synthetic footers, each mapped to the number of documents that end with it.
    boilerplate_footers = {
        "Sign up for our letter": 2,
        "All rights reserved.": 6,
        "Advertisement": 50,
    }
    incidental_footers = {"and so it was": 3, "See you soon.": 5, "Yes.": 49}
    texts, expected = [], []
    for footer, doc_count in (boilerplate_footers | incidental_footers).items():
        for n in range(doc_count):
            body = f"{generate_text(len(texts), 12)}\n"
            texts.append(body + footer)
            expected.append(
                body if n and footer in boilerplate_footers else body + footer
            )
    duplicates = ["one text, copied"] * 60
    result_df = RepeatRemover().remove(
        documents(spark, list(enumerate(texts + duplicates)))
    )
    assert dict(result_df.select("doc_id", "text").collect()) == dict(
        enumerate(expected + duplicates)
    )


def test_empty_input_returns_no_rows(spark):
    assert RepeatRemover().remove(documents(spark, [])).collect() == []
