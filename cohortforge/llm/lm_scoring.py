"""Score documents with a GRU language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token per document. Each token is identified by
a 64-bit code combining the word's hash and its last byte. The most frequent tokens each get their own symbol.
Out-of-vocabulary (OOV) words are bucketed by last byte, and share their bucket's probability in proportion to count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from cohortforge.functions.arrays import seeded_rng
from cohortforge.llm.batches import (
    Words,
    limit_arrow_batch_bytes,
    iter_text_chunks,
    list_column,
    lengths_to_offsets,
    rechunk_texts,
    to_utf8_bytes,
    with_text_columns,
)
from cohortforge.llm.columns import unused_column_names
from cohortforge.llm.gru import END, GatedLanguageModel
from cohortforge.llm.learning import Adam
from cohortforge.operators.tasks import Batches, map_partitions, reduce_partitions
from cohortforge.session import store, store_with_metrics

PRIOR_COUNT = 0.5
ENDINGS = 256
# No word ends in a space, so the end token's code can't collide with a word's.
END_CODE = ord(" ")
STREAM_BYTES = 1 << 24


@dataclass(frozen=True)
class LanguageModelOptions:
    """Model options. ``vocabulary`` tokens get their own symbol; at most ``shipped_counts`` counts are broadcast.

    Backpropagation is truncated to ``window`` tokens. Training runs for one epoch, split across ``rounds`` rounds.
    """

    vocabulary: int = 2048
    classes: int = 24
    embedding: int = 16
    hidden: int = 16
    window: int = 16
    rounds: int = 3
    rate: float = 0.02
    shipped_counts: int = 1 << 19
    seed: int = 0


def _token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token codes of all texts, and the token count of each text."""
    words = Words(texts)
    codes = (words.hashes().view(np.int64) & -ENDINGS) | words.last_bytes()
    return np.insert(codes, words.offsets[1:], END_CODE), np.diff(words.offsets) + 1


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[dict]:
        for stream in rechunk_texts((batch["text"] for batch in batches), STREAM_BYTES):
            codes = np.concatenate(
                [_token_codes(chunk)[0] for chunk in iter_text_chunks(stream)]
            )
            yield dict(zip(("token", "count"), np.unique(codes, return_counts=True)))

    partial_counts = map_partitions(texts, count_partition, "token long, count long")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent tokens and their counts, with the end token first and the rest by descending count.

    The first ``named`` tokens have their own symbol. ``frequencies`` holds each symbol's smoothed count; for an OOV
    bucket, this is summed over the whole corpus.
    """

    codes: np.ndarray
    counts: np.ndarray
    named: int
    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, options: LanguageModelOptions) -> _Lexicon:
        words = counts.where(col("token") != END_CODE)
        top_words = words.where(
            col("count") > _count_cutoff(words, options.shipped_counts)
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])
        bucket_totals = np.zeros(ENDINGS)
        smoothed_total = F.sum(col("count") + PRIOR_COUNT)
        for last_byte, total in (
            counts.groupBy(pmod("token", lit(ENDINGS))).agg(smoothed_total).collect()
        ):
            bucket_totals[last_byte] = total

        codes = np.append(END_CODE, top_words["token"].to_numpy())
        token_counts = np.append(
            int(bucket_totals[END_CODE]), top_words["count"].to_numpy()
        )
        vocab_size = min(options.vocabulary, len(codes))
        vocab_freqs = token_counts[:vocab_size] + PRIOR_COUNT
        bucket_totals[END_CODE] = vocab_freqs[END]
        # Each OOV bucket gets an extra pseudocount for unseen words with that last byte.
        oov_freqs = (
            bucket_totals
            - np.bincount(codes[:vocab_size] % ENDINGS, vocab_freqs, ENDINGS)
            + PRIOR_COUNT
        )
        return cls(
            codes, token_counts, vocab_size, np.concatenate([vocab_freqs, oov_freqs])
        )

    def shipped(self, spark: SparkSession) -> Callable[[], _Lexicon]:
        """Broadcast the arrays and return a function that rebuilds the lexicon from them inside a task."""
        broadcast = spark.sparkContext.broadcast(
            (self.codes, self.counts, self.named, self.frequencies)
        )
        return lambda: _Lexicon(*broadcast.value)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.codes)

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol, code and lexicon rank (-1 if absent), and each text's token count."""
        codes, lengths = _token_codes(texts)
        ranks = self._index.get_indexer(codes)
        symbols = np.where(
            (ranks >= 0) & (ranks < self.named),
            ranks,
            self.named + (codes & ENDINGS - 1),
        )
        return symbols.astype(np.int32), codes, ranks, lengths


def _count_cutoff(counts: DataFrame, top_k: int) -> int:
    """Return the smallest count threshold exceeded by at most ``top_k`` tokens."""
    hist = (
        counts.groupBy(col("count").alias("level"))
        .count()
        .orderBy(desc("level"))
        .limit(top_k + 1)
        .toArrow()
    )
    over_limit = np.cumsum(hist["count"].to_numpy()) > top_k
    return int(hist["level"].to_numpy()[over_limit].max(initial=0))


def _train_round(
    model: GatedLanguageModel,
    texts: DataFrame,
    get_lexicon: Callable[[], _Lexicon],
    window: int,
    learning_rate: float,
) -> GatedLanguageModel:
    """Train a model replica on each partition, then average the parameters weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[tuple]:
        replica, lexicon, n_tokens = model.copy(), get_lexicon(), 0
        # A large epsilon keeps updates small for rare symbols, which have little training signal.
        optimiser = Adam(replica.parameters, epsilon=1e-4)
        for stream in rechunk_texts((batch["text"] for batch in batches), STREAM_BYTES):
            symbols = np.concatenate(
                [lexicon.read(chunk)[0] for chunk in iter_text_chunks(stream)]
            )
            replica.learn(symbols, window, optimiser, learning_rate)
            n_tokens += len(symbols)
        if n_tokens:
            yield n_tokens, *(
                n_tokens * value.astype(np.float64)
                for value in replica.parameters.values()
            )

    sums = reduce_partitions(texts, texts.rdd.getNumPartitions(), train_partition)
    if sums is None:
        return model
    averaged_params = {
        name: (total / sums[0]).astype(np.float32)
        for name, total in zip(model.parameters, sums[1:])
    }
    return GatedLanguageModel(averaged_params, model.class_starts)


def _train(
    texts: DataFrame, get_lexicon: Callable[[], _Lexicon], options: LanguageModelOptions
) -> GatedLanguageModel:
    """Train in rounds that double in document count, because replicas diverge fastest early in training."""
    sizes = (options.classes, options.embedding, options.hidden)
    model = GatedLanguageModel.from_frequencies(
        get_lexicon().frequencies, *sizes, seeded_rng(options.seed)
    )
    hash_bucket = (
        pmod(xxhash64(lit(options.seed), "doc_id"), lit(2**options.rounds - 1)) + 1
    )
    for round_index in range(options.rounds):
        round_texts = texts.where(
            hash_bucket.between(2**round_index, 2 ** (round_index + 1) - 1)
        ).select("text")
        model = _train_round(
            model,
            round_texts,
            get_lexicon,
            options.window,
            options.rate / (round_index + 1),
        )
    return model


def _make_scorer(
    model: GatedLanguageModel, lexicon: _Lexicon, rare_col: str
) -> Callable[[pa.Array], dict]:
    """Build a scoring function that treats tokens outside the lexicon as unseen and lists them in ``rare_col``."""
    counts = np.append(lexicon.counts, 0)
    log_counts = np.log10(counts + PRIOR_COUNT)
    log_frequencies = np.log10(lexicon.frequencies)

    def encode_chunk(texts: pa.Array) -> tuple[np.ndarray, ...]:
        symbols, codes, ranks, lengths = lexicon.read(texts)
        token_stats = (
            log_counts[ranks],
            log_frequencies[symbols],
            counts[ranks] > 0,
            ranks < 0,
        )
        starts = lengths_to_offsets(lengths)[:-1]
        return (
            symbols,
            codes[ranks < 0],
            lengths,
            *(np.add.reduceat(values, starts) for values in token_stats),
        )

    def score(texts: pa.Array) -> dict:
        parts = zip(*map(encode_chunk, iter_text_chunks(texts)))
        (
            symbols,
            rare_codes,
            lengths,
            token_log_counts,
            symbol_log_counts,
            n_known,
            n_rare,
        ) = map(np.concatenate, parts)
        model_log_probs = model.log_likelihoods(
            symbols, lengths_to_offsets(lengths)
        ) / math.log(10)
        return {
            "n_tokens": lengths,
            "n_known": n_known,
            "base_score": token_log_counts,
            "score": model_log_probs + token_log_counts - symbol_log_counts,
            rare_col: list_column(rare_codes, lengths_to_offsets(n_rare)),
        }

    return score


def score_documents(
    docs: DataFrame,
    training: Column,
    keep: Sequence[str] = ("doc_id",),
    options: LanguageModelOptions = LanguageModelOptions(),
) -> DataFrame:
    """Train on the rows matching the ``training`` predicate, then score the full text of every row.

    Returns the ``keep`` columns plus ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (the model's log10 probability of the text), ``perplexity`` and ``base_score`` (the log10 probability under a
    unigram baseline with add-0.5 smoothing). Both the counts and the network use all training rows. Only the counts of
    the most frequent tokens are broadcast; rare tokens are looked up with a join. Model parameters are averaged across
    partitions, so ``score`` varies slightly with partitioning.

    A null text is treated as empty and has only the end token. A null ``training`` is treated as false. Ids may be null
    or duplicated, and duplicate rows are each counted. With no training rows, every token is unseen and the network is
    untrained. Empty input gives empty output.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    train_texts = docs.where(training).select("doc_id", to_utf8_bytes().alias("text"))
    counts, metrics = store_with_metrics(
        _count_tokens(train_texts), tokens=F.sum("count"), distinct=count("*")
    )
    train_tokens = metrics["tokens"] or 0
    get_lexicon = _Lexicon.of(counts, options).shipped(docs.sparkSession)
    model = _train(train_texts, get_lexicon, options)

    id_col, rare_col, matched_col, delta_col = unused_column_names(
        docs, "row", "rare", "found", "gain"
    )
    schema = f"n_tokens long, n_known long, base_score double, score double, {rare_col} array<long>"
    inputs = docs.select(*dict.fromkeys([*keep, "text"]))
    scored = with_text_columns(
        inputs,
        lambda: _make_scorer(model, get_lexicon(), rare_col),
        schema,
        chunk_bytes=STREAM_BYTES,
    )
    scored = store(
        scored.drop(*{"text"} - set(keep)).withColumn(
            id_col, monotonically_increasing_id()
        )
    )

    # Only unseen tokens can be hot keys in this join. Both sides are materialized, so Spark splits skewed partitions.
    matches = scored.select(id_col, explode(rare_col).alias("token")).join(
        counts, "token"
    )
    log_ratio = log10(col("count") / PRIOR_COUNT + 1)
    deltas = matches.groupBy(id_col).agg(
        count("*").alias(matched_col), F.sum(log_ratio).alias(delta_col)
    )
    log_total = math.log10(train_tokens + PRIOR_COUNT * (metrics["distinct"] + 1))
    output_cols = {
        "n_known": col("n_known") + zeroifnull(matched_col),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": col("base_score")
        + zeroifnull(delta_col)
        - log_total * col("n_tokens"),
        "score": col("score") + zeroifnull(delta_col),
    }
    result = (
        scored.drop(rare_col)
        .join(deltas, id_col, "left")
        .withColumns(output_cols)
        .drop(id_col, matched_col, delta_col)
    )
    return result.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
