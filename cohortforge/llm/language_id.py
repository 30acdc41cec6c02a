"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from cohortforge.functions.arrays import seeded_rng
from cohortforge.llm.batches import (
    to_lowercase_bytes,
    lengths_to_offsets,
    concat_ranges,
    with_text_columns,
)
from cohortforge.llm.byte_cnn import ByteConvolution
from cohortforge.llm.columns import text_or_empty
from cohortforge.llm.learning import Adam
from cohortforge.session import create_local_df

UNDETERMINED = "und"
MIN_CROP_LENGTH = 8


@dataclass(frozen=True)
class LanguageIdOptions:
    """Model and training options. ``window`` is the input size in bytes; ``filters`` maps width to filter count.

    The training sample has at most ``sample_documents`` documents, split evenly across at most ``most_languages``
    languages. Each document contributes ``excerpt_chars`` characters from a seeded random offset.
    """

    window: int = 128
    filters: dict[int, int] = field(default_factory=lambda: {2: 8, 3: 12, 4: 12})
    embedding: int = 8
    sample_documents: int = 8000
    most_languages: int = 256
    excerpt_chars: int = 1024
    steps: int = 400
    batch: int = 48
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: ByteConvolution | None
    window: int

    def __call__(self, texts: pa.Array) -> dict:
        """Predict by letter-weighted voting over windows, which overlap by a filter width to cover every n-gram."""
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        data, starts, lengths = _pad_texts(texts, self.window)
        stride = self.window - self.network.width + 1
        counts = lengths // stride + 1
        window_starts = np.repeat(starts, counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        windows = sliding_window_view(data, self.window)[window_starts]
        weights = np.count_nonzero(windows >= ord("a"), axis=1) + 1e-6
        votes = np.add.reduceat(
            self.network.probabilities(windows) * weights[:, None],
            lengths_to_offsets(counts)[:-1],
        )
        return {
            "lang_pred": pa.array(self.languages).take(votes.argmax(axis=1)),
            "lang_score": votes.max(axis=1) / votes.sum(axis=1),
        }


def _pad_texts(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts with ``window`` spaces after each. Return the bytes, leading-space offsets and text lengths."""
    data, offsets = to_lowercase_bytes(texts, gap=window)
    return np.roll(data, 1), offsets[:-1], np.diff(offsets) - window


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _training_sample(labelled_docs: DataFrame, options: LanguageIdOptions) -> pa.Table:
    """Return a sorted, stratified sample of ``lang`` and ``excerpt`` from each language's lowest-hash documents."""
    docs = labelled_docs.select(col("lang").cast("string"), "text").where(
        col("lang").isNotNull() & has_letter()
    )
    counts = docs.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    counts = counts.orderBy(desc("texts"), "lang").take(
        min(options.most_languages, options.sample_documents)
    )
    quota = options.sample_documents // max(len(counts), 1)
    # Downsample to about twice the quota before the shuffle, so a dominant language doesn't skew one task.
    fractions = [(lang, (2 * quota + 20) / n_texts) for lang, n_texts in counts]
    fractions = broadcast(
        create_local_df(
            labelled_docs.sparkSession, fractions, "lang string, chance double"
        )
    )

    text_hash = pmod(xxhash64(lit(options.seed), "text"), lit(1 << 52))
    start = (
        col("draw") % greatest(length("text") - options.excerpt_chars + 1, lit(1)) + 1
    )
    excerpt = substring("text", start.cast("int"), options.excerpt_chars).cast("binary")
    sampled = (
        docs.withColumn("draw", text_hash)
        .join(fractions, "lang")
        .where(col("draw") < col("chance") * (1 << 52))
    )
    excerpts = sampled.select("lang", "draw", excerpt.alias("excerpt")).distinct()
    ranked = excerpts.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return (
        ranked.where(col("rank") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )


def fit_language_identifier(
    labelled_docs: DataFrame, options: LanguageIdOptions = LanguageIdOptions()
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang`` only, using a sample bounded by ``options`` and independent of row order.

    Rows with no label or no letters are skipped, and texts are deduplicated. If there are more than ``most_languages``
    labels, only the most frequent are used. With no usable rows, the identifier predicts ``und`` for every text.
    """
    sample = _training_sample(labelled_docs, options)
    if not len(sample):
        return LanguageIdentifier((), None, options.window)
    languages, lang_offsets, lang_counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    data, starts, lengths = _pad_texts(
        sample["excerpt"].combine_chunks(), options.window
    )
    all_windows = sliding_window_view(data, options.window)
    rng = seeded_rng(options.seed)

    network = ByteConvolution.untrained(
        options.filters, options.embedding, len(languages), rng
    )
    optimiser = Adam(network.parameters)
    for step in range(options.steps):
        labels = rng.integers(len(languages), size=options.batch)
        indices = lang_offsets[labels] + rng.integers(lang_counts[labels])
        windows = all_windows[
            starts[indices]
            + rng.integers(np.maximum(lengths[indices] - options.window, 0) + 1)
        ]
        # Randomly truncate about half of the windows to simulate short texts.
        crop_lengths = rng.integers(
            MIN_CROP_LENGTH, 2 * options.window, (options.batch, 1)
        )
        windows[np.arange(options.window) >= crop_lengths] = ord(" ")
        optimiser.step(
            network.gradients(windows, labels)[1],
            options.rate * (1 - step / options.steps),
        )
    return LanguageIdentifier(tuple(languages), network, options.window)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the predicted language's mean probability over all windows of the text.

    Reads only the text and requires no shuffle. Null texts and texts with no letters get ``und`` with score 0. Ties
    are broken by language sort order. Duplicate rows get identical results, and empty input gives empty output. Added
    columns overwrite input columns of the same name; all other columns pass through.
    """
    predictions = with_text_columns(
        docs, lambda: identifier, "lang_pred string, lang_score double"
    )
    return predictions.withColumns(
        {
            "lang_pred": when(has_letter(), col("lang_pred")).otherwise(UNDETERMINED),
            "lang_score": when(has_letter(), col("lang_score")).otherwise(0.0),
        }
    )
