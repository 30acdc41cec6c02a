"""Catalogue price bands and percentile ranks of invoice prices among all units sold."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cohortforge.functions.literals import number_literal
from cohortforge.operators.joins import join_dimension
from cohortforge.operators.ordering import (
    grouped_quantiles,
    find_large_groups,
    add_running_total,
    small_group_quantiles,
)

# Increment that keeps band edges strictly increasing when many products share a price.
EDGE_STEP = 1e-6

_PRICED_ITEMS_SQL = (
    "collect_list(struct(price, units)) FILTER (WHERE price IS NOT NULL)"
)


def _unit_price_at_sql(index_sql: str) -> str:
    """Build SQL for the price of an invoice's unit at a zero-based index, in ascending price order."""
    scan_sql = f"""aggregate(
        sort_array({_PRICED_ITEMS_SQL}),
        struct(0D AS price, 0L AS units),
        (passed, item) -> IF(passed.units > {index_sql}, passed, struct(item.price, passed.units + item.units AS units)))"""
    return f"IF(max(units) = 1, sort_array(({_PRICED_ITEMS_SQL}).price)[int({index_sql})], {scan_sql}.price)"


# Basket aggregates required by ``with_price_rank``. The median is computed from each invoice's collected items,
# which is much cheaper than a ``percentile`` buffer per invoice.
PRICE_RANK_AGGREGATES = {
    "sold": _PRICED_ITEMS_SQL,
    "median_price": f"({_unit_price_at_sql('(sum(units) - 1) DIV 2')} + {_unit_price_at_sql('sum(units) DIV 2')}) / 2",
}


@dataclass(frozen=True)
class PriceBands:
    """Equal-frequency bins of product prices. ``edges`` is empty if the catalogue has no prices."""

    count: int
    edges: list[float]
    products: int

    @property
    def band(self) -> str:
        """SQL for the zero-based band index of ``price``. A price equal to an edge falls in the lower band."""
        return " + ".join(
            [
                "0",
                *(f"int(price > {number_literal(edge)})" for edge in self.edges[1:-1]),
            ]
        )


def compute_price_bands(catalogue: DataFrame, num_bands: int) -> PriceBands:
    """Bin a catalogue of ``(price, units)`` rows into ``num_bands`` quantile bands with strictly increasing edges."""
    products = catalogue.count()
    if not products:
        return PriceBands(num_bands, [], 0)
    prices = catalogue.select(lit("catalogue").alias("scope"), "price", "units")
    probabilities = [i / num_bands for i in range(num_bands + 1)]
    quantiles = (
        grouped_quantiles(
            prices, "scope", "price", probabilities, products, col("units")
        )
        .first()
        .quantiles
    )
    edges = accumulate(
        quantiles,
        lambda previous, edge: edge if edge > previous else previous + EDGE_STEP,
    )
    return PriceBands(num_bands, list(edges), products)


def price_distribution(prices: DataFrame) -> tuple[DataFrame, int]:
    """Return the exact cumulative distribution of ``(price, lines)`` rows and the number of distinct prices."""
    line_counts = prices.groupBy("price").agg(expr("sum(lines) AS lines"))
    cumulative, num_prices, total_lines = add_running_total(
        line_counts, ["price"], col("lines"), "lines_at_or_below"
    )
    return (
        cumulative.selectExpr(
            "*", f"lines_at_or_below / {total_lines or 1} AS share_at_or_below"
        ),
        num_prices,
    )


def with_price_rank(baskets: DataFrame) -> DataFrame:
    """Return non-empty baskets with ``price_rank``, the fraction of all lines priced at or below the basket's median.

    Medians are added to the price distribution with zero weight, which replaces a non-equi join with one running
    sum and an equi-join. ``baskets`` must be materialized and include the ``PRICE_RANK_AGGREGATES`` columns.
    """
    non_empty = baskets.where("item_count > 0")
    zero_weight_median_sql = "struct(median_price AS price, 0L AS units)"
    prices = non_empty.selectExpr(
        "profile_copies", f"inline(array_append(sold, {zero_weight_median_sql}))"
    )
    distribution, num_prices = price_distribution(
        prices.selectExpr("price", "units * profile_copies AS lines")
    )
    ranks = distribution.selectExpr(
        "price AS median_price", "share_at_or_below AS price_rank"
    )
    medians = non_empty.select("invoice_no", "customer_id", "counted", "median_price")
    return join_dimension(medians, ranks, "median_price", rows=num_prices)


def price_rank_features(baskets: DataFrame, products: int) -> DataFrame:
    """Compute the median and interquartile range of price ranks over each customer's ``counted`` invoices.

    ``products``, the catalogue size, is an upper bound on the number of distinct ranks. Only skewed keys (the few
    customers with very many invoices) are split across multiple tasks.
    """
    ranked = with_price_rank(baskets).where("counted")
    skewed_keys = find_large_groups(baskets.where("counted"), "customer_id")
    is_skewed = col("customer_id").isin(skewed_keys)
    quantile_args = ("customer_id", "price_rank", [0.25, 0.5, 0.75])
    quartiles = small_group_quantiles(ranked.where(~is_skewed), *quantile_args)
    if skewed_keys:
        quartiles = quartiles.union(
            grouped_quantiles(ranked.where(is_skewed), *quantile_args, products)
        )
    return quartiles.selectExpr(
        "customer_id",
        "quantiles[1] AS price_quantile_median",
        "quantiles[2] - quantiles[0] AS price_quantile_iqr",
    )
