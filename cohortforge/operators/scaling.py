"""Standard and robust scaling of a feature table.

Spark ML's scalers use the sample standard deviation and approximate quartiles; these use the population standard
deviation and exact quartiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, expr, stddev_pop, when

from cohortforge.config import PreparationOptions
from cohortforge.functions.literals import number_literal
from cohortforge.operators.feature_table import (
    FeatureTable,
    column_names,
    lookup_by_feature,
)
from cohortforge.operators.ordering import grouped_quantiles
from cohortforge.operators.points import Points

# A scale below this is treated as floating-point noise on a constant feature.
MIN_SCALE = 1e-12


def _scale_sql(column: str, centre: str, scale: str) -> str:
    """Build SQL to centre and scale a column. Overflow yields 0, so models only receive finite values."""
    scaled = f"(`{column}` - {centre}) / {scale}"
    return f"IF(abs({scaled}) < double('inf'), {scaled}, 0D)"


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(value - centre) / scale``. Features marked ``constant`` map to 0."""

    names: list[str]
    centres: list[float]
    scales: list[float]
    constant: list[bool]

    def vector(self) -> Column:
        """Return the scaled features of a wide-format row as an array column."""
        scale_args = zip(
            column_names(self.names),
            map(number_literal, self.centres),
            map(number_literal, self.scales),
        )
        exprs = (
            "0D" if is_constant else _scale_sql(*args)
            for args, is_constant in zip(scale_args, self.constant)
        )
        return expr(f"array({', '.join(exprs)})")

    def vectors(self, table: FeatureTable) -> DataFrame:
        """Return ``customer_id`` and the scaled ``vector`` for each row."""
        return table.frame.select("customer_id", self.vector().alias("vector"))

    def points(self, table: FeatureTable) -> Points:
        return Points.of(self.vectors(table), len(self.names), table.rows)

    def long(self, table: FeatureTable, *extra_cols: str) -> DataFrame:
        """Return the table in long format with ``center``, ``scale`` and ``scaled`` columns."""
        statistics = {
            "center": lookup_by_feature(self.centres),
            "scale": lookup_by_feature(self.scales),
        }
        scaled = when(lookup_by_feature(self.constant), 0.0).otherwise(
            expr(_scale_sql("value", "center", "scale"))
        )
        return (
            table.long(*extra_cols).withColumns(statistics).withColumn("scaled", scaled)
        )


def fit_standard_scaler(table: FeatureTable) -> Scaler:
    """Fit a scaler using each feature's mean and population standard deviation."""
    moments_df = (
        table.long().groupBy("position").agg(array(avg("value"), stddev_pop("value")))
    )
    moments = dict(moments_df.collect())
    means, stddevs = zip(
        *(moments.get(position, (0.0, 0.0)) for position in range(len(table.names)))
    )
    constant_mask = [
        not MIN_SCALE * max(1.0, abs(mean)) < stddev < math.inf
        for mean, stddev in zip(means, stddevs)
    ]
    scales = [
        1.0 if is_constant else stddev
        for is_constant, stddev in zip(constant_mask, stddevs)
    ]
    return Scaler(list(table.names), list(means), scales, constant_mask)


def fit_robust_scaler(table: FeatureTable) -> Scaler:
    """Fit a scaler using each feature's median and interquartile range. Features with near-zero IQR are only centred."""
    row_count = table.counted().rows
    by_position = dict(
        grouped_quantiles(
            table.long(), "position", "value", [0.25, 0.5, 0.75], row_count
        ).collect()
    )
    quartiles = [
        by_position.get(position, (0.0, 0.0, 0.0))
        for position in range(len(table.names))
    ]
    scales = [
        upper - lower if upper - lower >= MIN_SCALE else 1.0
        for lower, _, upper in quartiles
    ]
    return Scaler(
        list(table.names),
        [median for _, median, _ in quartiles],
        scales,
        [False] * len(scales),
    )


def fit_scaler(table: FeatureTable, options: PreparationOptions) -> Scaler:
    """Fit a robust scaler if ``options.robust_scale`` is set, otherwise a standard scaler."""
    return (
        fit_robust_scaler(table) if options.robust_scale else fit_standard_scaler(table)
    )
