"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, regardless of column names or null values. Texts
are never truncated, and empty input produces an empty result.

    spark-submit corpus_pipeline.py TABLES SEQUENCES
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import packing
from tillstar.llm.documents import deduplicate_by_id
from tillstar.llm.jaccard_join import JaccardJoin
from tillstar.llm.pii import Sanitiser
from tillstar.llm.quality import fit_quality_model
from tillstar.llm.queries import QUALITY_THRESHOLD, WORD_TOKENIZER
from tillstar.llm.repeats import RepeatRemover
from tillstar.llm.tokenizing import resolve_tokenizer_path
from tillstar.llm.workspace import Workspace
from tillstar.session import build_session
from tillstar.sources.stores import FileStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Null texts, empty texts and duplicate rows are scored normally. Without labels, all rows are kept.
    """
    model = fit_quality_model(docs, FileStore(spark, sf_dir).read("labels"))
    return docs.where(model.score("text") >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Texts with no words never match other texts and are kept. Rows are also deduplicated by ID, and
    rows with a null ID are dropped.
    """
    canonical_ids = (
        JaccardJoin().groups(docs).where("doc_id = component_id").select("doc_id")
    )
    return deduplicate_by_id(
        docs.join(canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "semi")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cut out the lines and passages that occurred before. Every row stays, even if left empty.

    Null texts stay null, and rows equal in id and text take nothing from each other.
    """
    return _recompute_char_counts(RepeatRemover().remove(docs, spans_column=None))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. All rows are kept, and null texts stay null."""
    return _recompute_char_counts(Sanitiser().sanitise(docs, spans_column=None))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk a position in a 2,048-token sequence.

    Every row is packed; a null or empty text produces only the end token.
    """
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    return packing.assign_chunks_to_sequences(chunks).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = FileStore(spark, sf_dir).read("documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return Workspace(spark, "sequences").keep(packing_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write its padded sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("sequences", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    chunks = run(spark or build_session("corpus pipeline"), args.tables)
    packing.assemble_sequences(chunks).write.parquet(args.sequences)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
