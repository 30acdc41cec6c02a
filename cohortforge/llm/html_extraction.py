"""Extract the main text of web pages by labelling their blocks with a bidirectional LSTM."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from cohortforge.functions.arrays import seeded_rng
from cohortforge.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
    with_text_columns,
)
from cohortforge.llm.bilstm import BidirectionalLstm
from cohortforge.llm.html_blocks import (
    PATH_FEATURE_BITS,
    BOILERPLATE_MASK,
    PATH_FEATURES,
    Block,
    split_blocks,
)
from cohortforge.llm.html_layouts import MAIN_TEXT_MARKER, SyntheticLayoutGenerator
from cohortforge.llm.learning import Adam

WORD_BUCKETS = 32
NUM_SHAPE_FEATURES = 11
# Placeholder passage for when there are no training pages.
_FILLER = (
    "This made-up passage has ordinary words, a comma or two, and sentences that come to an end. "
    * 5
)


@dataclass(frozen=True)
class BlockLabellerOptions:
    """Training options. The sample is limited to ``sample_pages`` pages of at most ``most_sample_bytes`` each.

    It is augmented with ``layouts`` synthetic pages that place the sampled passages in different templates.
    """

    sample_pages: int = 200
    most_sample_bytes: int = 200_000
    layouts: int = 1000
    hidden: int = 16
    steps: int = 300
    batch: int = 32
    rate: float = 0.03
    seed: int = 0


def _shape_features(blocks: list[Block]) -> Iterator[tuple]:
    """Yield features for each block's length, link density, and how its section compares with the rest of the page."""
    section_chars = Counter()
    for block in blocks:
        if not block.element.path & BOILERPLATE_MASK:
            section_chars[block.element.container] += len(block.text) * (
                1 - block.link_share
            )
    total_chars = max(section_chars.total(), 1)
    prev_container = None
    largest_section = max(section_chars, key=section_chars.get, default=None)
    titled_sections = [
        section
        for section in section_chars
        if section.holds & PATH_FEATURE_BITS["headline"]
    ]
    innermost_titled = max(
        titled_sections, key=lambda section: section.number, default=None
    )
    for block in blocks:
        container = block.element.container
        yield (
            1.0,
            math.log1p(min(len(block.text), 1000)) / 3 - 1,
            block.link_share,
            block.text[-1] in ".!?…",
            section_chars[container] / total_chars,
            section_chars[container.parent] / total_chars,
            container is prev_container,
            container.holds & PATH_FEATURE_BITS["headline"] > 0,
            *(
                section is not None and section.contains(container)
                for section in (largest_section, innermost_titled)
            ),
            block.element.path & BOILERPLATE_MASK > 0,
        )
        prev_container = container


def block_vectors(pages: Sequence[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature vector per block (tag path, hashed bag of words, shape) and each page's block count."""
    blocks = [block for page in pages for block in page]
    paths = (
        np.array([block.element.path for block in blocks], np.int64)[:, None]
        >> np.arange(len(PATH_FEATURES))
        & 1
    )
    term_freqs = np.zeros((len(blocks), WORD_BUCKETS))
    if blocks:
        words = Words(pa.array([block.text.encode() for block in blocks]))
        lengths = np.diff(words.offsets)
        bins = (
            np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, lengths)
            + words.hashes().view(np.int64) % WORD_BUCKETS
        )
        # Smooth the denominator so the few words in a short block don't outweigh its markup features.
        term_freqs = np.bincount(bins, minlength=term_freqs.size).reshape(
            term_freqs.shape
        ) / (lengths[:, None] + 8)
    shapes = np.array([row for page in pages for row in _shape_features(page)]).reshape(
        -1, NUM_SHAPE_FEATURES
    )
    return np.hstack([paths, term_freqs, shapes], dtype=np.float32), np.array(
        [len(page) for page in pages]
    )


def _labels_from_markup(blocks: list[Block]) -> list[bool] | None:
    """Label non-boilerplate blocks in ``article``, falling back to ``main``, as main text.

    The header role is ignored for headlines. Return None if no block qualifies.
    """

    def is_main(path: int, region_bit: int) -> bool:
        exempt_bits = (
            PATH_FEATURE_BITS["header"] if path & PATH_FEATURE_BITS["headline"] else 0
        )
        return bool(path & region_bit) and not path & BOILERPLATE_MASK & ~exempt_bits

    by_region = (
        [is_main(block.element.path, PATH_FEATURE_BITS[region]) for block in blocks]
        for region in ("article", "main")
    )
    return next(filter(any, by_region), None)


def _sample_pages(
    df: DataFrame, options: BlockLabellerOptions, label_col: str | None
) -> list[tuple[str, str | None]]:
    """Sample the pages with the lowest hashes, pre-filtering on a generous hash threshold to keep the sort small."""
    fraction = min(4 * options.sample_pages / max(df.count(), 1), 1.0)
    page_hash = pmod(xxhash64(lit(options.seed), "html"), lit(1 << 52))
    sample_df = df.select(
        to_utf8_bytes("html").alias("html"),
        (col(label_col) if label_col else lit(None)).alias("truth"),
    )
    sample_df = sample_df.where(
        (page_hash < fraction * (1 << 52))
        & length("html").between(1, options.most_sample_bytes)
    )
    rows = sample_df.distinct().orderBy(page_hash).take(options.sample_pages)
    return [(bytes(html).decode(errors="replace"), text) for html, text in rows]


@dataclass(frozen=True)
class BlockLabeller:
    network: BidirectionalLstm

    @classmethod
    def learned_from(
        cls, sample: Sequence[tuple[str, str | None]], options: BlockLabellerOptions
    ) -> BlockLabeller:
        """Train on ``(html, main_text)`` pairs, inferring labels from the markup when ``main_text`` is None."""
        pages, labels = [], []
        for html, text in sample:
            blocks = split_blocks(html)
            page_labels = (
                _labels_from_markup(blocks)
                if text is None
                else _labels_from_text(blocks, text)
            )
            if page_labels:
                pages.append(blocks)
                labels += page_labels
        passages = [
            block.text
            for block in compress((block for page in pages for block in page), labels)
        ]
        generator = SyntheticLayoutGenerator(
            [passage for passage in passages if MAIN_TEXT_MARKER not in passage]
            + [_FILLER],
            options.seed,
        )
        for blocks in filter(
            None, (split_blocks(generator.page()) for _ in range(options.layouts))
        ):
            pages.append(blocks)
            for block in blocks:
                labels.append(block.text.startswith(MAIN_TEXT_MARKER))
                block.text = block.text.removeprefix(MAIN_TEXT_MARKER)

        (vectors, lengths), labels, rng = (
            block_vectors(pages),
            np.array(labels),
            seeded_rng(options.seed),
        )
        network = BidirectionalLstm.untrained(vectors.shape[1], options.hidden, rng)
        optimiser = Adam(network.parameters)
        offsets = lengths_to_offsets(lengths)
        for step in range(options.steps):
            batch_indices = rng.integers(len(pages), size=options.batch)
            rows = concat_ranges(offsets[batch_indices], lengths[batch_indices])
            _, gradients = network.gradients(
                vectors[rows], lengths[batch_indices], labels[rows]
            )
            optimiser.step(gradients, options.rate * (1 - step / options.steps))
        return cls(network)

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        pages = [split_blocks(html) for html in htmls]
        vectors, lengths = block_vectors(pages)
        is_main = self.network.logits(vectors, lengths) > 0
        return [
            " ".join(block.text for block in compress(blocks, is_main[start:stop]))
            for blocks, (start, stop) in zip(
                pages, pairwise(lengths_to_offsets(lengths))
            )
        ]


def _labels_from_text(blocks: list[Block], text: str) -> list[bool]:
    """Label blocks by matching them in order against the ground-truth main text."""
    text = " ".join(text.split()) + " "
    offset = 0
    labels = []
    for block in blocks:
        labels.append(text.startswith(block.text + " ", offset))
        offset += labels[-1] * (len(block.text) + 1)
    return labels


def fit_block_labeller(
    pages_df: DataFrame,
    options: BlockLabellerOptions = BlockLabellerOptions(),
    label_col: str | None = None,
) -> BlockLabeller:
    """Train a labeller on a sample of the ``html`` column, bounded by ``options`` and independent of row order.

    Labels come from ``label_col``, the page's ground-truth main text, when it is provided and not null. Otherwise they
    are inferred from ``article`` or ``main`` elements, and pages with neither are skipped. If no page is usable, the
    labeller trains on synthetic layouts only.
    """
    return BlockLabeller.learned_from(
        _sample_pages(pages_df, options, label_col), options
    )


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` labelled as main text, joined by spaces.

    Scripts, styles and hidden elements are ignored. Each block is classified with all preceding and following blocks
    as context. No shuffle is required. Pages that are null, empty or have no article produce an empty string, and
    malformed HTML is parsed on a best-effort basis. Duplicate rows get identical results, and empty input produces
    empty output. An existing ``text`` column is overwritten; all other columns pass through.
    """

    def extract(htmls: pa.Array) -> dict:
        return {
            "text": labeller.main_texts(
                [html.decode("utf-8-sig", "replace") for html in htmls.to_pylist()]
            )
        }

    return with_text_columns(pages_df, lambda: extract, "text string", source="html")
