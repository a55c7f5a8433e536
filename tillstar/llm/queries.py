"""Queries that run each corpus operator over a full table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import neighbours, packing, token_files
from tillstar.llm.bpe import BpeCodec
from tillstar.llm.jaccard_join import JaccardJoin
from tillstar.llm.language_model import LanguageModel
from tillstar.llm.quality import fit_quality_model
from tillstar.llm.repeats import RepeatRemover
from tillstar.llm.tokenizing import resolve_tokenizer_path
from tillstar.llm.workspace import Workspace
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.stores import FileStore

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for every fiftieth id."""
    embeddings = FileStore(spark, data_dir).read("embeddings")
    queries = embeddings.where(F.col("vec_id") % 50 == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries, count=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (5-word shingles, Jaccard similarity >= 80%)."""
    return JaccardJoin().groups(_read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BpeCodec(resolve_tokenizer_path(BYTE_TOKENIZER))
    digests = codec.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
    return Workspace(spark, "digests").keep(digests)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = packing.chunk_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = fit_quality_model(
        docs, FileStore(spark, data_dir).read("labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    docs = _read_documents(spark, data_dir)
    output_dir = ScratchDir(spark, "tokens").path
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the documents."""
    return LanguageModel().score(
        _read_documents(spark, data_dir), held_out=_in_fold(1, folds=5)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines and passages that occurred before, and where those were."""
    deduplicated = RepeatRemover().remove(_read_documents(spark, data_dir))
    removed_chars = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.withColumn("removed_chars", removed_chars.cast("long"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileStore(spark, data_dir).read("documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` of ``folds`` even folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
