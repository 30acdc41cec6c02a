"""Groups of related customer features, each defined as aggregates over the customer's baskets.

Any set of blocks is computed in a single ``groupBy(customer_id)``. All aggregates use map-side partial aggregation
with bounded state, so skew is harmless: an account with a third of the invoices costs no more than any other third.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortforge.config import FeatureOptions
from cohortforge.functions.literals import date_literal, text_literal
from cohortforge.operators.pricing import PriceBands

# Added to denominators so that ratios are 0 for customers with no spend or purchase gaps.
EPSILON = 1e-9

_COUNTED_FILTER = "FILTER (WHERE counted)"
_VISITS = "count_if(counted)"
_SPEND = f"coalesce(sum(invoice_amount) {_COUNTED_FILTER}, 0D)"
_FIRST_DAY = f"min(invoice_date) {_COUNTED_FILTER}"
_LAST_DAY = f"max(invoice_date) {_COUNTED_FILTER}"


@dataclass(frozen=True)
class FeatureBlock:
    """``features`` are SQL aggregates over baskets; ``measures`` are the extra basket columns they depend on."""

    features: dict[str, str]
    measures: dict[str, str] = field(default_factory=dict)


def aggregate_customer_features(baskets: DataFrame, *blocks: FeatureBlock) -> DataFrame:
    """Compute the features of all blocks, returning one row per customer with at least one line item."""
    features = {name: sql for block in blocks for name, sql in block.features.items()}
    aggregates = (expr(sql).alias(name) for name, sql in features.items())
    return baskets.where("item_count > 0").groupBy("customer_id").agg(*aggregates)


def _sum_terms(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0'})"


def _safe_ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _units_where(condition: str) -> str:
    return f"sum(IF({condition}, units, 0))"


def recency(reference_date: date | None) -> FeatureBlock:
    """Days since the last visit and since the first visit."""
    as_of = date_literal(reference_date)
    return FeatureBlock(
        {
            "recency_days": f"datediff({as_of}, {_LAST_DAY})",
            "tenure_days": f"datediff({as_of}, {_FIRST_DAY})",
        }
    )


def spending() -> FeatureBlock:
    """Number of visits and total spend."""
    return FeatureBlock({"frequency": _VISITS, "monetary": _SPEND})


def basket_sizes() -> FeatureBlock:
    """Mean and sample standard deviation of invoice amounts and item counts."""
    amount_stddev = f"coalesce(stddev_samp(invoice_amount) {_COUNTED_FILTER}, 0D)"
    return FeatureBlock(
        {
            "avg_ticket": _safe_ratio(_SPEND, _VISITS),
            "invoice_amount_std": amount_stddev,
            "avg_ticket_std": amount_stddev,
            "avg_items": _safe_ratio(f"sum(item_count) {_COUNTED_FILTER}", _VISITS),
            "avg_items_std": f"coalesce(stddev_samp(item_count) {_COUNTED_FILTER}, 0D)",
        }
    )


def purchase_gaps() -> FeatureBlock:
    """Mean, population standard deviation and coefficient of variation of days between distinct purchase dates.

    Each collected set holds at most one entry per calendar day. The variance uses integer arithmetic, so it is exact.
    """
    days = f"collect_set(unix_date(invoice_date)) {_COUNTED_FILTER}"
    num_gaps = f"greatest(size({days}) - 1, 1)"
    span = f"coalesce(bigint(datediff({_LAST_DAY}, {_FIRST_DAY})), 0)"
    sum_of_squares = f"""aggregate(
        sort_array({days}),
        struct(unix_date({_FIRST_DAY}) AS previous, 0L AS total),
        (seen, today) -> struct(today, seen.total + bigint(today - seen.previous) * (today - seen.previous)),
        seen -> seen.total)"""
    mean = f"({span} / {num_gaps})"
    stddev = f"(sqrt({num_gaps} * {sum_of_squares} - {span} * {span}) / {num_gaps})"
    return FeatureBlock(
        {
            "mean_gap_days": mean,
            "std_gap_days": stddev,
            "cv_gap": f"{stddev} / ({mean} + {EPSILON})",
        }
    )


def recent_activity(reference_date: date | None, lookback_days: int) -> FeatureBlock:
    """Spend in the lookback window, and the window's share of total spend and visits."""
    is_recent = f"counted AND datediff({date_literal(reference_date)}, invoice_date) <= {lookback_days}"
    recent_spend = f"coalesce(sum(invoice_amount) FILTER (WHERE {is_recent}), 0D)"
    return FeatureBlock(
        {
            "recent_90d_monetary": recent_spend,
            "monetary_recent_ratio": _safe_ratio(recent_spend, f"{_SPEND} + {EPSILON}"),
            "freq_recent_ratio": _safe_ratio(
                f"count_if({is_recent})", f"{_VISITS} + {EPSILON}"
            ),
        }
    )


def mall_shares(options: FeatureOptions) -> FeatureBlock:
    """``mall_share_<i>``: the i-th configured mall's share of visits to all configured malls."""
    visits = [
        f"count_if(counted AND shopping_mall = {text_literal(mall)})"
        for mall in options.malls
    ]
    return FeatureBlock(
        {
            f"mall_share_{i}": _safe_ratio(count, _sum_terms(visits))
            for i, count in enumerate(visits)
        }
    )


def category_mix(options: FeatureOptions) -> FeatureBlock:
    """Category group shares, category entropy and ``top_category_no``, the index of the most purchased category."""
    units = {
        name: f"sum(category_units_{i})" for i, name in enumerate(options.categories)
    }
    total_units = _sum_terms(units.values())
    counts = f"array({', '.join(units.values())})"

    def group_share(group: tuple[str, ...]) -> str:
        return _safe_ratio(
            _sum_terms(units[name] for name in group if name in units), total_units
        )

    entropy_terms = (
        f"IF({count} > 0, {count} * ln({total_units} / {count}), 0D)"
        for count in units.values()
    )
    return FeatureBlock(
        {
            "durable_share": group_share(options.durable_categories),
            "fmcg_share": group_share(options.fmcg_categories),
            "clothing_share": group_share(options.clothing_categories),
            "top_category_no": f"int(array_position({counts}, array_max({counts}))) - 1",
            "top_category_share": _safe_ratio(f"array_max({counts})", total_units),
            "category_entropy": _safe_ratio(_sum_terms(entropy_terms), total_units),
        },
        {
            f"category_units_{i}": _units_where(f"category = {text_literal(name)}")
            for i, name in enumerate(options.categories)
        },
    )


def payment_mix(options: FeatureOptions) -> FeatureBlock:
    """Cash, credit card and non-cash shares of line items, for baskets with a per-sale payment method."""

    def count_items(*methods: str) -> str:
        conditions = (
            f"payment_method = {text_literal(name)}"
            for name in methods
            if name in options.payment_methods
        )
        return f"sum(IF({' OR '.join(conditions) or 'false'}, item_count, 0))"

    total = count_items(*options.payment_methods)
    cash = _safe_ratio(count_items(options.cash_method), total)
    credit = _safe_ratio(count_items(options.credit_method), total)
    return FeatureBlock(
        {
            "pay_cash_share": cash,
            "pay_credit_share": credit,
            "noncash_share": f"1 - {cash}",
        }
    )


def price_band_shares(bands: PriceBands) -> FeatureBlock:
    """Share of purchased units in each price band."""
    return FeatureBlock(
        {
            f"price_bin_{i}": _safe_ratio(f"sum(band_units_{i})", "sum(priced_units)")
            for i in range(bands.count)
        },
        {
            f"band_units_{i}": _units_where(f"{bands.band} = {i}")
            for i in range(bands.count)
        },
    )


def seasonality() -> FeatureBlock:
    """Share of visits in each calendar month, on each weekday (Monday is 1) and at weekends."""
    periods = {
        **{
            f"month_{month}": f"month(invoice_date) = {month}" for month in range(1, 13)
        },
        **{f"weekday_{day + 1}": f"weekday(invoice_date) = {day}" for day in range(7)},
        "weekend": "weekday(invoice_date) >= 5",
    }
    return FeatureBlock(
        {
            name: _safe_ratio(f"count_if(counted AND {period})", _VISITS)
            for name, period in periods.items()
        }
    )
