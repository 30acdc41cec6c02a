"""Mix sources to target weights by sampling whole documents to fit each source's word budget."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortforge.llm.columns import (
    salt_count,
    unused_column_names,
    text_or_empty,
    split_words,
)
from cohortforge.llm.knapsack import fit_budget
from cohortforge.operators.joins import fits_broadcast
from cohortforge.operators.ordering import add_running_total
from cohortforge.session import create_local_df, store, store_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

# Broadcast the sampling plan up to this size regardless of the session threshold, to avoid shuffling every text.
MAX_SHARES_BYTES = 64 << 20

# Source keys are never null and preserve the sort order of the sources, with the null source last.
_NAMED, _UNNAMED = "+", "~"
_DRAW_BITS = 40
# Documents are counted and sampled per length group: same source and same word count.
_LENGTH_GROUP_KEYS = ["source", "size"]


def _source_key(source: Column) -> Column:
    return coalesce(concat(lit(_NAMED), source.cast("string")), lit(_UNNAMED))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df.withColumn("source", _source_key(col("source"))),
            "source",
            "left",
        ).fillna(0.0)
    ranked = add_running_total(sources, ["source"], lit(1), "rank").frame
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked.withColumn(
        "weight", weight_array[(col("rank") - 1) % len(weights)]
    ).drop("rank")


def _allocate_source_targets(
    sources: DataFrame, scale: float, most_passes: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its limit."""
    limit = most_passes * col("source_size")
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = limit <= words_per_weight * weight
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(limit, words_per_weight * weight).alias("target"),
            )
        words_per_weight = max(
            words_per_weight,
            (scale * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_capped_count = capped_count


def _compute_sample_counts(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute each length group's full ``passes`` over the source and number of extra documents (``picks``)."""

    def fit_source_budget(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source, source_size, target = (
            table[name][0].as_py() for name in ("source", "source_size", "target")
        )
        passes, budget = divmod(round(target), max(source_size, 1))
        sizes = table["size"].to_numpy()
        counts = table["documents"].to_numpy()
        sample_counts = np.zeros_like(counts)
        has_words = sizes > 0
        rng = np.random.default_rng([seed, zlib.crc32(source.encode())])
        sample_counts[has_words] = fit_budget(
            sizes[has_words], counts[has_words], budget, rng
        )
        passthrough_cols = {
            name: table[name] for name in ("source", "size", "source_size", "target")
        }
        return pa.table(
            passthrough_cols
            | {"passes": np.full_like(sample_counts, passes), "picks": sample_counts}
        )

    schema = "source string, size long, source_size long, target double, passes long, picks long"
    return histogram.groupBy("source").applyInArrow(fit_source_budget, schema)


def _distribute_sample_counts(subgroups: DataFrame, order_col: str) -> DataFrame:
    """Reduce each subgroup's ``picks`` by the documents that precede it in its length group, by ``order_col``."""
    preceding_count = F.sum("documents").over(
        Window.partitionBy(_LENGTH_GROUP_KEYS).orderBy(order_col)
    ) - col("documents")
    return subgroups.withColumn("picks", col("picks") - preceding_count)


def _compute_sampling_cutoffs(
    draws: DataFrame, bands: DataFrame, sample_counts: DataFrame
) -> DataFrame:
    """Return each sampled length group's ``cutoff`` draw, the rows ``tied`` at it and how many of those to sample.

    The band counts identify which band contains the cutoff, so only that band's distinct draws are sorted.
    """
    contains_cutoff = col("picks").between(1, col("documents"))
    cutoff_bands = _distribute_sample_counts(
        bands.join(
            sample_counts.select(*_LENGTH_GROUP_KEYS, "picks"), _LENGTH_GROUP_KEYS
        ),
        "band",
    ).where(contains_cutoff)
    draw_counts = draws.groupBy(*_LENGTH_GROUP_KEYS, "band", "draw").agg(
        count("*").alias("documents")
    )
    cutoff_draws = _distribute_sample_counts(
        draw_counts.join(cutoff_bands.drop("documents"), [*_LENGTH_GROUP_KEYS, "band"]),
        "draw",
    ).where(contains_cutoff)
    return cutoff_draws.selectExpr(
        *_LENGTH_GROUP_KEYS,
        "draw AS cutoff",
        "documents AS tied",
        "picks AS tied_picks",
    )


def _break_ties(tied_rows: DataFrame) -> DataFrame:
    """Mark ``tied_picks`` of each length group's tied rows as ``picked``, ranking them per input partition."""
    rows = store(tied_rows.withColumn("part", spark_partition_id()))
    partition_counts = rows.groupBy(*_LENGTH_GROUP_KEYS, "part").agg(
        count("*").alias("documents"), first("tied_picks").alias("picks")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_LENGTH_GROUP_KEYS, "part").orderBy("draw")
    )
    return rows.join(
        _distribute_sample_counts(partition_counts, "part"),
        [*_LENGTH_GROUP_KEYS, "part"],
    ).withColumn("picked", row_number <= col("picks"))


def _with_plan(
    docs: DataFrame,
    weights: Weights,
    scale: float,
    most_passes: int,
    seed: int,
    plan_col: str,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, scale, most_passes) < 0:
        raise ValueError(
            "give at least one weight; weights, scale and passes can't be negative"
        )
    hashed_docs = docs.select(
        _source_key(col("source")).alias("source"),
        size(split_words(text_or_empty())).cast("long").alias("size"),
        shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        ).alias("draw"),
        struct("*").alias("row"),
    ).withColumn("band", shiftright(col("draw") * salt_count(docs), _DRAW_BITS))

    draws = store(hashed_docs.drop("row"))
    bands = store(
        draws.groupBy(*_LENGTH_GROUP_KEYS, "band").agg(count("*").alias("documents"))
    )
    sources = bands.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    targets = _allocate_source_targets(
        store(_with_source_weights(sources, weights)), scale, most_passes
    )
    histogram = (
        bands.groupBy(_LENGTH_GROUP_KEYS)
        .agg(F.sum("documents").alias("documents"))
        .join(targets, "source")
    )
    sample_counts = store(_compute_sample_counts(histogram, seed))
    sampling_plan, metrics = store_with_metrics(
        sample_counts.drop("picks").join(
            _compute_sampling_cutoffs(draws, bands, sample_counts),
            _LENGTH_GROUP_KEYS,
            "left",
        ),
        rows=count("*"),
        split_ties=count_if(col("tied_picks") < col("tied")),
    )

    # The sampling plan has one row per length group. Broadcast it if it fits, to avoid shuffling the texts;
    # otherwise, salt the join key with the band.
    if fits_broadcast(sampling_plan, metrics["rows"], allowance=MAX_SHARES_BYTES):
        joined = hashed_docs.join(broadcast(sampling_plan), _LENGTH_GROUP_KEYS, "left")
    else:
        joined = hashed_docs.join(
            store(bands.drop("documents").join(sampling_plan, _LENGTH_GROUP_KEYS)),
            [*_LENGTH_GROUP_KEYS, "band"],
            "left",
        )
    marked = joined.withColumn("picked", expr("(draw <= cutoff) IS TRUE"))
    if metrics["split_ties"]:
        needs_tiebreak = expr("(draw = cutoff AND tied_picks < tied) IS TRUE")
        marked = marked.where(~needs_tiebreak).union(
            _break_ties(joined.where(needs_tiebreak)).select(marked.columns)
        )
    copies = (col("passes") + col("picked").cast("long")).alias("copies")
    return marked.select(
        "row.*", struct("size", "source_size", "target", copies).alias(plan_col)
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each document appears in a mix, adding ``size``, ``source_size``, ``target`` and ``copies``.

    The total budget is ``scale`` times the corpus word count. ``weights`` maps sources to weights (0 if absent), or is
    a sequence cycled over the sources in code point order. No source is used more than ``most_passes`` times; the
    excess is redistributed to the others by weight. Each source is repeated in full as often as its target allows. For
    the remainder, documents are counted by exact length, a knapsack solver fits those counts to the remaining budget,
    and a seeded hash samples that many documents of each length. Only a source's length histogram is collected in a
    single task, and a source of n words has at most sqrt(2n) distinct lengths. The result doesn't depend on row order
    or partitioning.

    Null is treated as a separate source and sorts last. Null and blank texts have size 0 and are only included in full
    passes. Ids may be null or duplicated. Rows with the same source, id and text count separately; if only some are
    needed, which ones are sampled is unspecified. Documents are never split, so a few very long ones can make a source
    miss its target. Empty input returns an empty result. Added columns overwrite input columns of the same name; all
    other columns pass through.
    """
    (plan_col,) = unused_column_names(docs, "plan")
    output_cols = {
        name: col(plan_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    return (
        _with_plan(docs, weights, scale, most_passes, seed, plan_col)
        .withColumns(output_cols)
        .drop(plan_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` unchanged as many times as ``plan_mix`` specifies."""
    plan_col, copy_col = unused_column_names(docs, "plan", "copy")
    copies = explode(array_repeat(lit(0), col(plan_col)["copies"].cast("int")))
    return (
        _with_plan(docs, weights, scale, most_passes, seed, plan_col)
        .withColumn(copy_col, copies)
        .drop(plan_col, copy_col)
    )
