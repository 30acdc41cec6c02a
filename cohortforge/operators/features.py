"""Build the complete customer feature table in a single pass over the sales feed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, expr, min_by, when

from cohortforge.config import FeatureOptions
from cohortforge.functions.literals import text_literal
from cohortforge.operators import feature_blocks as blocks
from cohortforge.operators import pricing, quality
from cohortforge.operators.feature_table import FeatureTable
from cohortforge.operators.retail import Retail, baskets, store_with_latest_date
from cohortforge.session import materialize

# Every flag becomes a column of the wide table, and Spark can't plan many more columns than this.
MAX_FLAG_GROUPS = 5000

# The first features of every feature table, in order. Shares and flags that depend on options or data follow.
LEADING_FEATURES = (
    "recency_days",
    "tenure_days",
    "frequency",
    "monetary",
    "invoice_amount_std",
    "avg_ticket",
    "avg_ticket_std",
    "avg_items",
    "avg_items_std",
    "age",
    "mean_gap_days",
    "std_gap_days",
    "cv_gap",
    "monetary_recent_ratio",
    "freq_recent_ratio",
    "recent_90d_monetary",
    "durable_share",
    "fmcg_share",
    "clothing_share",
    "top_category_share",
    "category_entropy",
    "pay_cash_share",
    "pay_credit_share",
    "noncash_share",
)
PRICE_RANK_FEATURES = ("price_quantile_median", "price_quantile_iqr")


@dataclass(frozen=True)
class FeatureBuildResult:
    """Raw features for every customer with a purchase, plus build metadata and intermediate data."""

    table: FeatureTable
    reference_date: date | None
    price_edges: list[float]
    sales: DataFrame
    baskets: DataFrame

    def issues(self) -> DataFrame:
        """Return a data quality report of what each cleaning rule dropped."""
        return quality.build_issue_report(self.sales, self.baskets)

    def describe(self) -> dict:
        return {
            "reference_date": self.reference_date,
            "features": self.table.names,
            "price_edges": self.price_edges,
        }


def profile_features(retail: Retail, options: FeatureOptions) -> DataFrame:
    """Return gender, age and payment shares for every customer with a complete profile.

    For duplicate customer ids, gender and age come from the first record and payment shares from all records.
    """
    method = col("payment_method")
    is_known_method = method.isin(*options.payment_methods)
    shares = {
        "pay_cash_share": when(
            is_known_method, (method == options.cash_method).cast("double")
        ),
        "pay_credit_share": when(
            is_known_method, (method == options.credit_method).cast("double")
        ),
    }
    if retail.repeated_ids:
        profiles = retail.profiles.groupBy("customer_id").agg(
            *(min_by(name, "row_seq").alias(name) for name in ("gender", "age")),
            *(avg(share).alias(name) for name, share in shares.items()),
        )
    else:
        profiles = retail.profiles.withColumns(shares).select(
            "customer_id", "gender", "age", *shares
        )
    return profiles.fillna(0.0, list(shares)).withColumn(
        "noncash_share", 1.0 - col("pay_cash_share")
    )


def count_customers_by(customers: DataFrame, *columns: str) -> list[Row]:
    """Group by ``columns`` and collect each group's count (``customers``) and lowest customer id (``first``)."""
    groups = customers.groupBy(*columns).agg(
        expr("count(*) AS customers"), expr("min(customer_id) AS first")
    )
    rows = groups.take(MAX_FLAG_GROUPS + 1)
    if len(rows) > MAX_FLAG_GROUPS:
        raise ValueError(
            f"{' and '.join(columns)} take over {MAX_FLAG_GROUPS} values, which are too many for flags"
        )
    return rows


def gender_flag_exprs(groups: Sequence[Row]) -> dict[str, str]:
    """Return SQL expressions that one-hot encode the ``gender`` values in ``groups``."""
    genders = sorted({group.gender for group in groups})
    return {
        f"gender_{gender}": f"gender = {text_literal(gender)}" for gender in genders
    }


def top_category_flag_exprs(
    groups: Sequence[Row], options: FeatureOptions
) -> dict[str, str]:
    """Return SQL expressions that one-hot encode the most common ``top_category_no`` values, plus an "other" flag."""
    customer_counts = Counter()
    for group in sorted(groups, key=lambda group: group.first):
        customer_counts[group.top_category_no] += group.customers
    top_indices = [
        index for index, _ in customer_counts.most_common(options.flagged_categories)
    ]
    flags = {
        f"topcat_{options.categories[index]}": f"top_category_no = {index}"
        for index in top_indices
    }
    return {
        **dict(sorted(flags.items())),
        "topcat_other": f"NOT ({' OR '.join(flags.values()) or 'false'})",
    }


def build_features(
    retail: Retail, options: FeatureOptions = FeatureOptions()
) -> FeatureBuildResult:
    """Clean the inputs and compute all features.

    The feed is aggregated once into a materialized table with one row per invoice. The price ranks, issue report and
    per-customer aggregates are all computed from that table.
    """
    retail = replace(retail, payment_per_sale=options.payment_per_sale)
    payments = (
        blocks.payment_mix(options)
        if options.payment_per_sale
        else blocks.FeatureBlock({})
    )
    bands = pricing.compute_price_bands(retail.catalogue, options.price_bins)
    malls = blocks.mall_shares(options)
    categories = blocks.category_mix(options)
    band_shares = blocks.price_band_shares(bands)
    measures = (
        categories.measures
        | band_shares.measures
        | pricing.PRICE_RANK_AGGREGATES
        | quality.ISSUE_AGGREGATES
    )
    invoices, reference_date = store_with_latest_date(baskets(retail, measures))

    aggregates = blocks.aggregate_customer_features(
        invoices,
        blocks.recency(reference_date),
        blocks.spending(),
        blocks.basket_sizes(),
        blocks.recent_activity(reference_date, options.recent_days),
        categories,
        malls,
        band_shares,
        payments,
    )
    # collect_set doesn't support whole-stage codegen, so compute these separately from the simple aggregates.
    gaps = blocks.aggregate_customer_features(invoices, blocks.purchase_gaps())
    ranks = pricing.price_rank_features(invoices, bands.products)
    joined = aggregates.join(gaps, "customer_id").join(ranks, "customer_id", "left")
    customers = materialize(
        joined.join(
            profile_features(retail, options).drop(*payments.features), "customer_id"
        )
    )

    groups = count_customers_by(customers, "gender", "top_category_no")
    features = {
        **{name: name for name in LEADING_FEATURES},
        **dict(zip(options.malls, malls.features)),
        **top_category_flag_exprs(groups, options),
        **{name: name for name in PRICE_RANK_FEATURES},
        **gender_flag_exprs(groups),
        **{name: name for name in band_shares.features},
        # Date and price rank features are null for customers with no counted invoices.
        **{
            name: f"coalesce({name}, 0)"
            for name in ("recency_days", "tenure_days", *PRICE_RANK_FEATURES)
        },
    }
    table = FeatureTable.select(
        customers, features, rows=sum(group.customers for group in groups)
    )
    return FeatureBuildResult(
        table, reference_date, bands.edges, retail.sales, invoices
    )
