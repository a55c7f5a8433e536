"""Small test corpora and helpers. All texts, addresses and numbers in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.tokenizing import resolve_tokenizer_path

Document = tuple[int | None, str | None]

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash hash found found_id row node size rank start end word id piece place count digest "
    "kind score length _slice"
).split()
_SYLLABLES = "ka lo mi ne su ta ri vo pe du é ßa".split()
_LOWER_CASE = {
    code_point: code_point + 32 for code_point in range(ord("A"), ord("Z") + 1)
}


def generate_text(seed: int, num_words: int, line_words: int = 10**9) -> str:
    """Generate ``num_words`` random words. Texts from different seeds share no five-word shingle."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + " \n"[n % line_words == 0] for n, word in enumerate(words, 1)
    ).strip()


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{position}x{suffix}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "ONE"),
    (
        9006,
        "\ufeffÉcole  école\u00a0 e\u0301 \u3000 東京 😀\x00\x1c İΣ. it's\r\n\r\n  12345 ",
    ),
    (9007, "a <|endoftext|> b<|endoftext|><|startoftext|>,  <|endoftext"),
    (9008, "x" * 30_000),
    (9009, generate_text(9009, 40_000, line_words=90)),
    (9010, "the same row twice, and a few more words"),
    (9010, "the same row twice, and a few more words"),
    (9011, "one id with this text"),
    (9011, "and with quite another one"),
    (None, "a text that has no id at all"),
    (-(2**62), "a very low id"),
]


def documents(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with all ``CONFLICTING_COLUMNS`` and a null ``lang`` column."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).withColumn("lang", F.lit(None).cast("string"))


def assert_extra_columns_preserved(rows: Sequence) -> None:
    """Assert that the extra columns added by ``documents`` are unchanged in the result rows."""
    assert all(
        row[name] == name and row["lang"] is None
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def extract_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace, as the operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def extract_shingles(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    """Return a text's distinct shingles."""
    words = extract_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each text in full with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
