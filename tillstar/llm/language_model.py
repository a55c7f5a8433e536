"""Score documents with a language model trained on the same corpus.

A text is tokenised into its words (see ``words``) plus an end token. The most frequent tokens each
have a dedicated symbol in a log-bilinear model. All others map to one shared symbol, whose
probability is split among them and one unknown token according to their training counts.
Probabilities therefore sum to 1 over a vocabulary of any size, while the model and all broadcast
data stay bounded in size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import text_or_empty
from tillstar.llm.frequencies import find_count_threshold
from tillstar.llm.log_bilinear import LogBilinear
from tillstar.llm.ragged import Ragged
from tillstar.llm.tasks import (
    Columns,
    map_slices,
    slices,
    sum_over_partitions,
    make_text_udf,
)
from tillstar.llm.words import WordBatch
from tillstar.llm.workspace import Workspace
from tillstar.sources.scratch import materialize

# Word hashes are never negative, so this cannot collide with one.
_END_TOKEN = -1
_SYMBOL_DTYPE = np.uint16
_SMOOTHING = 0.5


@dataclass(frozen=True)
class _Vocabulary:
    """Total and distinct training token counts, and the most common tokens by descending count."""

    total: int
    distinct: int
    common: np.ndarray
    counts: np.ndarray

    @property
    def mass(self) -> float:
        """The sum of the smoothed counts of all tokens, including the unknown token."""
        return self.total + _SMOOTHING * (self.distinct + 1)

    def unigram(self, num_symbols: int) -> np.ndarray:
        """Return unigram probabilities for the shared symbol 0, then the dedicated symbols."""
        smoothed_counts = self.counts[: num_symbols - 1] + _SMOOTHING
        return (
            np.concatenate([[self.mass - smoothed_counts.sum()], smoothed_counts])
            / self.mass
        )


@dataclass(frozen=True)
class LanguageModel:
    """Model and training hyperparameters.

    Training runs for one epoch, with documents hashed into ``mixings`` rounds. In each round, all
    tasks start from the same parameters and train on their own partition, and the results are
    averaged. Counts for up to ``broadcast_tokens`` tokens are broadcast; the rest are joined.
    """

    symbols: int = 4096
    dimensions: int = 16
    context: int = 3
    noise_samples: int = 16
    learning_rate: float = 0.2
    mixings: int = 4
    broadcast_tokens: int = 2**18
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.symbols <= np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("the model can have from 1 to 65,535 symbols")

    def score(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Train on documents where ``held_out`` is false or null, then score all documents.

        Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``train_tokens``, the text's log10 probability under the smoothed unigram
        baseline (``base_score``) and the model (``score``), and the model's ``perplexity``.

        A null or empty text consists of just the end token, and long texts are not truncated. Every
        row is included, even if its id is null or duplicated. Other columns are ignored, and empty
        input produces empty output. Without training text, the unknown token has probability 1 and
        all scores are 0.
        """
        is_held_out = held_out.eqNullSafe(True).alias("held_out")
        texts = docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text"), is_held_out
        )
        with Workspace(docs.sparkSession, "language-model") as workspace:
            counts = workspace.keep(_count_tokens(texts.where("NOT held_out")))
            vocabulary = self._vocabulary(counts)
            encoded = workspace.keep(self._coded(texts, vocabulary))
            network = LogBilinear(
                vocabulary.unigram(self.symbols),
                self.dimensions,
                self.context,
                self.noise_samples,
                self.learning_rate,
            )
            parameters = self._trained(network, encoded.where("NOT held_out"))
            scored = _with_rare_counts(
                _compute_network_scores(encoded, network, parameters), encoded, counts
            )
            return materialize(
                _build_score_report(scored, vocabulary, network.unigram[0]), "scores"
            )

    def _vocabulary(self, counts: DataFrame) -> _Vocabulary:
        total, distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        min_count = find_count_threshold(counts, self.broadcast_tokens)
        common = counts.where(F.col("count") >= min_count).toArrow()
        common = common.sort_by([("count", "descending"), ("token", "ascending")])
        return _Vocabulary(
            total, distinct, common["token"].to_numpy(), common["count"].to_numpy()
        )

    def _coded(self, texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
        """Encode texts as symbols, sum the log counts of common tokens, and list rare tokens."""
        hash_order = np.argsort(vocabulary.common)
        # Append a sentinel entry for rare tokens. Its hash never matches a real token.
        ranks = np.append(hash_order, len(hash_order))
        hashes = np.append(vocabulary.common[hash_order], _END_TOKEN - 1)
        log_counts = np.append(np.log10(vocabulary.counts + _SMOOTHING), 0)
        num_dedicated = min(self.symbols - 1, len(hash_order))

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            tokens = _tokenize(batch["text"])
            dict_encoded = pa.array(tokens.values).dictionary_encode()
            distinct = dict_encoded.dictionary.to_numpy()
            idx = np.searchsorted(hashes[:-1], distinct)
            rank = ranks[np.where(hashes[idx] == distinct, idx, -1)][
                dict_encoded.indices.to_numpy()
            ]
            symbols = np.where(rank < num_dedicated, rank + 1, 0).astype(_SYMBOL_DTYPE)
            return (
                batch["doc_id"],
                batch["held_out"],
                tokens.lengths,
                tokens.where(symbols == 0).lengths,
                tokens.holding(symbols).to_bytes(),
                tokens.holding(log_counts[rank]).sums(),
                tokens.holding(log_counts[rank]).where(symbols > 0).sums(),
                tokens.where(rank == ranks[-1]).to_lists(),
            )

        schema = """doc_id long, held_out boolean, n_tokens long, n_shared long, symbols binary,
            common_logs double, symbol_logs double, rare array<long>"""
        return map_slices(texts, encode_batch, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )

    def _trained(self, network: LogBilinear, encoded: DataFrame) -> np.ndarray:
        parameters = network.initial(np.random.default_rng(self.seed))
        bucket = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(self.mixings))
        for round_index in range(self.mixings):
            texts = encoded.where(bucket == round_index).select("symbols")
            parameters = _train_and_average(
                network, parameters, texts, (self.seed, round_index)
            )
        return parameters


def _tokenize(texts: pa.Array) -> Ragged:
    words = WordBatch(texts).shingles(1)
    tokens = np.insert(words.values, words.offsets[1:], _END_TOKEN)
    return Ragged(tokens, words.offsets + np.arange(len(words.offsets)))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        return np.unique(_tokenize(batch["text"]).values, return_counts=True)

    partial_counts = map_slices(
        texts.select("text"), count_batch, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _train_and_average(
    network: LogBilinear,
    parameters: np.ndarray,
    texts: DataFrame,
    seed: tuple[int, ...],
) -> np.ndarray:
    """Train on each partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        chunks = (
            batch["symbols"][span]
            for batch in batches
            for span in slices(batch["symbols"])
        )
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        symbol_batches = (Ragged.from_bytes(chunk, _SYMBOL_DTYPE) for chunk in chunks)
        trained, num_tokens = network.train(parameters, symbol_batches, rng)
        return num_tokens * np.append(trained, 1.0)

    *weighted_sums, num_tokens = sum_over_partitions(
        texts, train_partition, len(parameters) + 1
    )
    return (
        (np.array(weighted_sums) / num_tokens).astype(parameters.dtype)
        if num_tokens
        else parameters
    )


def _compute_network_scores(
    encoded: DataFrame, network: LogBilinear, parameters: np.ndarray
) -> DataFrame:
    def score_batch(symbol_bytes: pa.Array) -> pa.Array:
        texts = Ragged.from_bytes(symbol_bytes, _SYMBOL_DTYPE)
        log_probs = texts.holding(network.log_probabilities(parameters, texts))
        return pa.array(log_probs.sums() / math.log(10))

    return encoded.drop("rare").withColumn(
        "network", make_text_udf(score_batch, "double")("symbols")
    )


def _with_rare_counts(
    scored: DataFrame, encoded: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join the token counts that were not broadcast. None of these tokens is frequent."""
    rare = encoded.select("row", F.explode("rare").alias("token")).join(
        counts, "token", "left"
    )
    rare_totals = rare.groupBy("row").agg(
        F.sum(F.log10(F.zeroifnull("count") + _SMOOTHING)).alias("rare_logs"),
        F.count_if(F.col("count").isNull()).alias("unseen"),
    )
    return scored.join(rare_totals, "row", "left").fillna(0, ["rare_logs", "unseen"])


def _build_score_report(
    scored: DataFrame, vocabulary: _Vocabulary, shared_probability: float
) -> DataFrame:
    log_count_sum = F.col("common_logs") + F.col("rare_logs")
    log_shared_mass = math.log10(shared_probability * vocabulary.mass)
    score = (
        F.col("network")
        + log_count_sum
        - F.col("symbol_logs")
        - F.col("n_shared") * log_shared_mass
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("unseen")).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * math.log10(vocabulary.mass)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )
