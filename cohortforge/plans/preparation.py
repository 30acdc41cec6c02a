"""Jobs that turn raw features into model input: filtering, capping, weighting and scaling."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx

from cohortforge.config import RECIPES, TARGETS, PreparationOptions, RunOptions
from cohortforge.operators import feature_blocks as blocks
from cohortforge.operators import preparation, scaling
from cohortforge.operators.feature_table import lookup_by_feature
from cohortforge.operators.features import build_features
from cohortforge.operators.preparation import (
    PreparedFeatures,
    cap_sql,
    log_scale_sql,
    prepare_model_input,
)
from cohortforge.operators.retail import Retail
from cohortforge.plans.features import compute_buyer_features
from cohortforge.plans.inputs import default_model_input, read_retail
from cohortforge.session import (
    run_concurrently,
    materialize_with_count,
    create_local_df,
)
from cohortforge.sources.results import ResultFolder

DEFAULT_OPTIONS = PreparationOptions()
FILTERED_RECIPE = RECIPES["neighbor_minibatch"]

# Quantiles used by the customer filter, robust scaling and the two winsorization caps.
SPEND_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.985, 0.995)
# The sketch's rank error is at most the number of customers divided by this.
SKETCH_ACCURACY = 10_000


def _load_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = compute_buyer_features(
        read_retail(spark, data_dir), blocks.spending(), blocks.basket_sizes()
    )
    return customers.select("customer_id", "monetary", "avg_ticket")


def filter_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag customers with fewer than two visits or in the bottom spend decile, and write their features."""
    options = FILTERED_RECIPE.preparation
    raw_features = build_features(read_retail(spark, data_dir)).table
    filter_columns = {
        name: expr(sql)
        for name, sql in preparation.build_filter_conditions(
            raw_features, options
        ).items()
    }
    filtered_out = raw_features.where(~filter_columns["kept"]).counted()
    results = ResultFolder.at(spark, out_dir, "filter_customers")
    results.write_if_any("filtered_out", filtered_out.frame, filtered_out.rows)
    results.write_document(
        "customer_filter", preparation.describe_filter(options, filtered_out.rows)
    )
    return raw_features.frame.selectExpr(
        "customer_id", "bigint(frequency) AS frequency", "monetary"
    ).withColumns(filter_columns)


def winsorize_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap total spend at an upper percentile, and add capped, log-transformed total spend and average ticket."""
    spend, row_count = materialize_with_count(_load_customer_spend(spark, data_dir))
    probabilities = [
        DEFAULT_OPTIONS.cap_percentile / 100,
        DEFAULT_OPTIONS.log_cap_percentile / 100,
    ]
    caps = preparation.column_quantiles(
        spend, ["monetary", "avg_ticket"], probabilities, row_count
    )
    log_exprs = (
        f"{log_scale_sql(cap_sql(name, log_cap))} AS {name}_log"
        for name, (_, log_cap) in caps.items()
    )
    return spend.selectExpr(
        "*",
        f"{cap_sql('monetary', caps['monetary'][0])} AS monetary_capped",
        *log_exprs,
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of total spend and average ticket, using a mergeable sketch to avoid a sort."""
    names = ("monetary", "avg_ticket")
    quantile_exprs = (
        percentile_approx(name, SPEND_PROBABILITIES, SKETCH_ACCURACY).alias(name)
        for name in names
    )
    row_exprs = (
        f"struct('{name}' AS feature, {probability}D AS probability, customers, {name}[{i}] AS value)"
        for name in names
        for i, probability in enumerate(SPEND_PROBABILITIES)
    )
    summary = _load_customer_spend(spark, data_dir).agg(
        count("*").alias("customers"), *quantile_exprs
    )
    return summary.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def write_model_input(results: ResultFolder, prepared: PreparedFeatures) -> None:
    """Write the prepared features, and the raw features of the customers who were filtered out."""
    run_concurrently(
        results.spark,
        lambda: results.write_table("features", prepared.table.frame),
        lambda: results.write_if_any(
            "filtered_out", prepared.filtered_out.frame, prepared.filtered_out.rows
        ),
    )


def log_smoothed_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop infrequent and low-spend customers, log-transform skewed features, and write the model input."""
    prepared = prepare_model_input(
        build_features(read_retail(spark, data_dir)).table, FILTERED_RECIPE.preparation
    )
    write_model_input(
        ResultFolder.at(spark, out_dir, "log_smoothed_features"), prepared
    )
    return prepared.table.long().drop("position")


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by correlation with each recent-spend target and flag those selected for upweighting."""
    table = default_model_input(spark, data_dir)
    rows = (
        (target, feature, r, rank, rank <= DEFAULT_OPTIONS.target_topk)
        for target in TARGETS
        for rank, (feature, r) in enumerate(
            preparation.target_correlations(table, target).items(), start=1
        )
    )
    return create_local_df(
        spark,
        rows,
        "target string, feature string, r double, rank int, selected boolean",
    )


def export_features(
    retail: Retail, results: ResultFolder, options: RunOptions
) -> PreparedFeatures:
    """Run the feature stage: write the model input and weighting metadata, and log records dropped by cleaning."""
    build = build_features(retail, options.features)
    prepared, _ = run_concurrently(
        results.spark,
        lambda: prepare_model_input(build.table, options.preparation),
        lambda: results.log_issues(build.issues()),
    )
    write_model_input(results, prepared)
    results.write_document(
        "target_weighting",
        preparation.describe_weighting(options.preparation, prepared.boosted),
    )
    return prepared


def export_weighted_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = RECIPES["target_weighted"],
) -> DataFrame:
    """Write a run's features, upweighting those most correlated with recent spend, and record the selection."""
    results = ResultFolder.at(
        spark, out_dir, "export_weighted_features", options.output_format
    )
    prepared = export_features(read_retail(spark, data_dir), results, options)
    weight = float(options.preparation.target_weight)
    multiplier = lookup_by_feature(
        [
            1 + weight if name in prepared.boosted else 1.0
            for name in prepared.table.names
        ]
    )
    return prepared.table.long().select(
        "customer_id", "feature", multiplier.alias("multiplier"), "value"
    )


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model input before and after standardizing each feature to zero mean and unit variance."""
    table = default_model_input(spark, data_dir)
    return (
        scaling.fit_standard_scaler(table)
        .long(table)
        .select("customer_id", "feature", "value", "scaled")
    )


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the default model input by median and interquartile range, which are robust to outliers."""
    table = default_model_input(spark, data_dir)
    return (
        scaling.fit_robust_scaler(table)
        .long(table)
        .select("customer_id", "feature", "center", "scale", "scaled")
    )


def write_feature_config(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = FILTERED_RECIPE,
) -> DataFrame:
    """Write the config needed to reproduce a run's model input: dates, bin edges, filter, caps and scaler."""
    build = build_features(read_retail(spark, data_dir), options.features)
    prepared = prepare_model_input(build.table, options.preparation)
    scaler = scaling.fit_scaler(prepared.table, options.preparation)
    config = {
        "options": asdict(options),
        **build.describe(),
        **prepared.describe(options.preparation),
        "scaler": asdict(scaler),
    }
    ResultFolder.at(spark, out_dir, "write_feature_config").write_document(
        "feature_config", config
    )

    caps = (prepared.caps.get(name) for name in ("monetary", "avg_ticket"))
    run_metadata = (
        build.reference_date,
        prepared.table.rows,
        prepared.filtered_out.rows,
        *caps,
    )
    scaler_params = (
        zip(scaler.names, scaler.centres, scaler.scales) if prepared.table.rows else []
    )
    return create_local_df(
        spark,
        (
            (name, position, centre, scale, *run_metadata)
            for position, (name, centre, scale) in enumerate(scaler_params)
        ),
        "feature string, position int, scaler_center double, scaler_scale double, reference_date date, "
        "kept_customers bigint, filtered_out_count bigint, monetary_cap double, avg_ticket_cap double",
    )
