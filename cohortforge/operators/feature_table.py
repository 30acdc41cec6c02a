"""A wide table of numeric customer features, with its ordered feature names."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode


def column_names(names: Sequence[str]) -> list[str]:
    """Return a sanitized, unique column name for each feature.

    Flags are named after data values, which may contain any character or differ only in case. Such names have
    non-word characters replaced with underscores and their position appended; all other names are unchanged.
    """
    used_names = {"customer_id"}
    columns = []
    for position, name in enumerate(names):
        column = re.sub(r"\W", "_", name, flags=re.ASCII)
        if column != name:
            column += f"_{position}"
        while column.lower() in used_names:
            column += f"_{position}"
        used_names.add(column.lower())
        columns.append(column)
    return columns


@dataclass(frozen=True)
class FeatureTable:
    """``frame`` has ``customer_id`` and a double column for each of ``names``. ``rows`` is the row count, if known."""

    frame: DataFrame
    names: tuple[str, ...]
    rows: int | None = None

    @classmethod
    def select(
        cls, frame: DataFrame, features: Mapping[str, str], rows: int | None = None
    ) -> FeatureTable:
        """Build the table from one SQL expression per feature."""
        exprs = (
            f"double({sql}) AS `{name}`"
            for name, sql in zip(column_names(features), features.values())
        )
        return cls(frame.selectExpr("customer_id", *exprs), tuple(features), rows)

    def counted(self) -> FeatureTable:
        """Return the table with ``rows`` populated, running a count if needed."""
        return self if self.rows is not None else replace(self, rows=self.frame.count())

    @property
    def columns(self) -> list[str]:
        return column_names(self.names)

    def column(self, name: str) -> str:
        """Return the backtick-quoted column name for a feature."""
        return f"`{self.columns[self.names.index(name)]}`"

    def values(self) -> Column:
        """Return all features as a single array column."""
        return expr(f"array(`{'`, `'.join(self.columns)}`)")

    def where(self, condition: Column) -> FeatureTable:
        return replace(self, frame=self.frame.where(condition), rows=None)

    def updated(self, features: Mapping[str, str]) -> FeatureTable:
        """Return a table with the given features replaced by SQL expressions."""
        unchanged = {
            name: f"`{column}`" for name, column in zip(self.names, self.columns)
        }
        return FeatureTable.select(self.frame, {**unchanged, **features}, self.rows)

    def long(self, *extra_cols: Column | str) -> DataFrame:
        """Unpivot to one row per customer and feature: ``customer_id, feature, position, value`` and ``extra_cols``."""
        exploded = self.frame.select(
            "customer_id",
            posexplode(self.values()).alias("position", "value"),
            *extra_cols,
        )
        return exploded.select(
            "customer_id",
            lookup_by_feature(self.names).alias("feature"),
            *exploded.columns[1:],
        )


def lookup_by_feature(constants: Sequence) -> Column:
    """Look up the element of ``constants`` for each row's feature in a long-format table."""
    return lit(list(constants))[col("position")]
