"""Jobs that compute customer features, by feature group or as a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit

from cohortforge.config import FeatureOptions
from cohortforge.operators import feature_blocks as blocks
from cohortforge.operators import features, snapshots
from cohortforge.operators.feature_table import FeatureTable
from cohortforge.operators.retail import Retail, baskets
from cohortforge.plans.inputs import load_baskets_with_reference_date, read_retail
from cohortforge.session import run_concurrently, materialize
from cohortforge.sources.results import ResultFolder

DEFAULT_OPTIONS = FeatureOptions()


def _compute_visitor_features(
    spark: SparkSession, data_dir: str, block: blocks.FeatureBlock
) -> DataFrame:
    """Compute a feature block for every customer with an invoice flagged as ``counted``."""
    return blocks.aggregate_customer_features(
        baskets(read_retail(spark, data_dir), block.measures).where("counted"), block
    )


def compute_buyer_features(
    retail: Retail, *feature_blocks: blocks.FeatureBlock
) -> DataFrame:
    """Compute the given feature blocks for every customer with at least one line item."""
    measures = {
        name: measure
        for block in feature_blocks
        for name, measure in block.measures.items()
    }
    return blocks.aggregate_customer_features(
        baskets(retail, measures), *feature_blocks
    )


def _buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    retail = read_retail(spark, data_dir)
    buyers = baskets(retail).where("item_count > 0").select("customer_id").distinct()
    return buyers.join(
        features.profile_features(retail, DEFAULT_OPTIONS), "customer_id"
    )


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, tenure, visit count and total spend per customer."""
    invoices, reference_date = load_baskets_with_reference_date(spark, data_dir)
    return blocks.aggregate_customer_features(
        invoices.where("counted"), blocks.recency(reference_date), blocks.spending()
    )


def recent_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend in the last 90 days and that window's share of their spend and visits."""
    invoices, reference_date = load_baskets_with_reference_date(spark, data_dir)
    block = blocks.recent_activity(reference_date, DEFAULT_OPTIONS.recent_days)
    return blocks.aggregate_customer_features(invoices.where("counted"), block)


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each customer's invoice amounts and item counts."""
    return _compute_visitor_features(spark, data_dir, blocks.basket_sizes())


def purchase_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variability of the gaps between each customer's purchase dates."""
    return _compute_visitor_features(spark, data_dir, blocks.purchase_gaps())


def mall_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of visits per configured mall."""
    shares = _compute_visitor_features(
        spark, data_dir, blocks.mall_shares(DEFAULT_OPTIONS)
    )
    return shares.toDF(
        "customer_id", *(f"{mall.lower()}_share" for mall in DEFAULT_OPTIONS.malls)
    )


def seasonality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of visits by month, by weekday and on weekends, in long format."""
    block = blocks.seasonality()
    return _compute_visitor_features(spark, data_dir, block).unpivot(
        "customer_id", list(block.features), "feature", "value"
    )


def category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's category group shares, top category and category entropy."""
    category_mix = compute_buyer_features(
        read_retail(spark, data_dir), blocks.category_mix(DEFAULT_OPTIONS)
    )
    decoded_df = category_mix.withColumn(
        "top_category_no", lit(list(DEFAULT_OPTIONS.categories))[col("top_category_no")]
    )
    return decoded_df.withColumnRenamed("top_category_no", "top_category")


def top_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each customer's top category, grouping all but the three most common as "other"."""
    category_mix = compute_buyer_features(
        read_retail(spark, data_dir), blocks.category_mix(DEFAULT_OPTIONS)
    )
    top_categories = materialize(category_mix.select("customer_id", "top_category_no"))
    flags = features.top_category_flag_exprs(
        features.count_customers_by(top_categories, "top_category_no"), DEFAULT_OPTIONS
    )
    return FeatureTable.select(top_categories, flags).long().drop("position")


def payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cash, credit card and non-cash shares for each customer with a purchase."""
    return _buyer_profiles(spark, data_dir).drop("gender", "age")


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age and one-hot encoded gender for each customer with a purchase, in long format."""
    buyers = materialize(
        _buyer_profiles(spark, data_dir).select("customer_id", "gender", "age")
    )
    genders = buyers.agg(collect_set("gender")).scalar()
    flags = buyers.withColumn("genders", genders).withColumn("flag", explode("genders"))
    ages = buyers.selectExpr("customer_id", "'age' AS feature", "double(age) AS value")
    return ages.union(
        flags.selectExpr(
            "customer_id", "concat('gender_', flag)", "double(gender = flag)"
        )
    )


def customer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the wide raw feature table, log records dropped by cleaning, and return the features in long format."""
    results = ResultFolder.at(spark, out_dir, "customer_features")
    build = features.build_features(read_retail(spark, data_dir), DEFAULT_OPTIONS)
    run_concurrently(
        spark,
        lambda: results.write_table("customer_features", build.table.frame),
        lambda: results.log_issues(build.issues()),
    )
    return build.table.long()


def monthly_rfm_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, months: int = 12
) -> DataFrame:
    """Backfill every customer's recency, frequency and spend as of the last ``months`` month ends.

    The table is partitioned by snapshot date, and each run overwrites only the partitions it computes.
    """
    invoices, reference_date = load_baskets_with_reference_date(spark, data_dir)
    snapshot_dates = snapshots.month_ends(reference_date, months)
    history = snapshots.rfm_snapshots(
        invoices, snapshot_dates, DEFAULT_OPTIONS.recent_days
    )
    results = ResultFolder.at(spark, out_dir, "monthly_rfm_snapshots")
    table = results.replace_partitions("rfm_snapshots", history, "snapshot_date")
    return table.where(col("snapshot_date").isin(snapshot_dates))
