"""Prepare raw features for modelling: filter customers, cap and log-transform, and weight by target correlation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, stddev_pop

from cohortforge.config import PreparationOptions
from cohortforge.functions.literals import number_literal
from cohortforge.operators.feature_table import FeatureTable
from cohortforge.operators.ordering import grouped_quantiles

# Long-tailed features that are always log-transformed.
SPREAD_FEATURES = (
    "mean_gap_days",
    "std_gap_days",
    "cv_gap",
    "invoice_amount_std",
    "avg_items_std",
    "avg_ticket_std",
)

# Floating-point tolerance for comparing sums and correlations.
ROUNDING_TOLERANCE = 1e-9
# Correlation is not meaningful for features with a population standard deviation below this.
MIN_STDDEV = 1e-8


@dataclass(frozen=True)
class PreparedFeatures:
    """Unscaled model input, the filtered-out customers, and the caps and correlations used to prepare it."""

    table: FeatureTable
    filtered_out: FeatureTable
    caps: dict[str, float]
    boosted: dict[str, float]

    def describe(self, options: PreparationOptions) -> dict:
        return {
            "kept_customers": self.table.rows,
            "filter": describe_filter(options, self.filtered_out.rows),
            "caps": self.caps if self.table.rows else {},
            "target_weighting": describe_weighting(options, self.boosted),
        }


def describe_filter(options: PreparationOptions, filtered_out_count: int) -> dict:
    return {
        "min_frequency": options.min_frequency,
        "drop_bottom_monetary_quantile": options.drop_bottom_monetary_quantile,
        "filtered_out_count": filtered_out_count,
    }


def describe_weighting(
    options: PreparationOptions, correlations: Mapping[str, float]
) -> dict:
    features = [{"feature": name, "r": r} for name, r in correlations.items()]
    return {
        "target": options.target,
        "multiplier": 1.0 + options.target_weight,
        "features": features,
    }


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    row_count: int,
) -> dict[str, list[float]]:
    """Compute exact quantiles of ``columns`` in a DataFrame of ``row_count`` rows. Empty input yields NaN."""
    long_df = df.unpivot([], list(columns), "column", "value")
    quantiles = dict(
        grouped_quantiles(
            long_df, "column", "value", probabilities, row_count
        ).collect()
    )
    return {
        column: quantiles.get(column, [math.nan] * len(probabilities))
        for column in columns
    }


def log_scale_sql(expr: str) -> str:
    return f"log1p(greatest({expr}, 0D))"


def cap_sql(expr: str, cap: float) -> str:
    return f"least({expr}, {number_literal(cap)})"


def build_filter_conditions(
    table: FeatureTable, options: PreparationOptions
) -> dict[str, str]:
    """Build the SQL expressions for the customer filter. The spending threshold is computed before any filtering."""
    quantile = options.drop_bottom_monetary_quantile
    threshold = -math.inf
    if quantile > 0:
        (threshold,) = column_quantiles(
            table.frame, ["monetary"], [quantile], table.counted().rows
        )["monetary"]
    low_frequency = (
        f"frequency < {options.min_frequency}" if options.min_frequency > 1 else "false"
    )
    low_spend = f"monetary < {number_literal(threshold - ROUNDING_TOLERANCE)}"
    is_kept = f"NOT ({low_frequency} OR {low_spend})"
    return {
        "threshold": number_literal(threshold),
        "too_rare": low_frequency,
        "too_small": low_spend,
        "kept": is_kept,
    }


def cap_and_log_scale(
    table: FeatureTable, options: PreparationOptions
) -> tuple[FeatureTable, dict[str, float]]:
    """Cap spending at an upper percentile and log-transform long-tailed features. Return the table and the caps."""
    table = table.counted()
    percentiles = {
        "monetary": (
            options.log_cap_percentile
            if options.log_monetary
            else options.cap_percentile
        )
    }
    if options.log_avg_ticket:
        percentiles["avg_ticket"] = options.log_cap_percentile
    quantiles = column_quantiles(
        table.frame,
        list(percentiles),
        [p / 100 for p in percentiles.values()],
        table.rows,
    )
    caps = {name: quantiles[name][i] for i, name in enumerate(percentiles)}

    exprs = {name: name for name in SPREAD_FEATURES} | {
        name: cap_sql(name, cap) for name, cap in caps.items()
    }
    cap_only = () if options.log_monetary else ("monetary",)
    return (
        table.updated(
            {
                name: sql if name in cap_only else log_scale_sql(sql)
                for name, sql in exprs.items()
            }
        ),
        caps,
    )


def _is_flag(name: str) -> bool:
    return name.startswith(("gender_", "topcat_")) and name != "topcat_other"


def _rank_by_abs_correlation(correlations: Mapping[int, float]) -> list[int]:
    """Sort feature positions by descending absolute correlation, breaking ties within tolerance by lowest position."""
    tie_groups: list[list[int]] = []
    for position in sorted(correlations, key=lambda p: -abs(correlations[p])):
        if (
            not tie_groups
            or abs(correlations[tie_groups[-1][-1]]) - abs(correlations[position])
            > ROUNDING_TOLERANCE
        ):
            tie_groups.append([])
        tie_groups[-1].append(position)
    return [position for group in tie_groups for position in sorted(group)]


def target_correlations(table: FeatureTable, target: str) -> dict[str, float]:
    """Return Pearson correlations with ``target``, strongest first, excluding flags and constant features."""
    moments = (
        table.long(col(table.column(target)).alias("target"))
        .groupBy("position")
        .agg(covar_pop("value", "target"), stddev_pop("value"), stddev_pop("target"))
        .collect()
    )
    correlations = {
        position: max(-1.0, min(1.0, covariance / (stddev * target_stddev)))
        for position, covariance, stddev, target_stddev in moments
        if MIN_STDDEV < stddev < math.inf
        and MIN_STDDEV < target_stddev < math.inf
        and not _is_flag(table.names[position])
    }
    return {
        table.names[position]: correlations[position]
        for position in _rank_by_abs_correlation(correlations)
    }


def weight_correlated_features(
    table: FeatureTable, options: PreparationOptions
) -> tuple[FeatureTable, dict[str, float]]:
    """Upweight the features most correlated with the target. Return the table and those features' correlations."""
    if options.target is None or options.target_weight <= 0 or options.target_topk <= 0:
        return table, {}
    top_correlations = dict(
        list(target_correlations(table, options.target).items())[: options.target_topk]
    )
    multiplier = number_literal(1 + options.target_weight)
    return (
        table.updated(
            {name: f"{table.column(name)} * {multiplier}" for name in top_correlations}
        ),
        top_correlations,
    )


def prepare_model_input(
    raw: FeatureTable, options: PreparationOptions = PreparationOptions()
) -> PreparedFeatures:
    """Filter, transform and weight, in that order, so caps and correlations reflect only the retained customers."""
    raw = raw.counted()
    is_kept = F.expr(build_filter_conditions(raw, options)["kept"])
    has_filter = options.min_frequency > 1 or options.drop_bottom_monetary_quantile > 0
    transformed, caps = cap_and_log_scale(
        raw.where(is_kept) if has_filter else raw, options
    )
    table, correlations = weight_correlated_features(transformed, options)
    return PreparedFeatures(
        table,
        replace(raw.where(~is_kept), rows=raw.rows - table.rows),
        caps,
        correlations,
    )
