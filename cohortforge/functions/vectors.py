"""Column expressions for ``array<double>`` vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, forall, size

from cohortforge.functions.text import is_finite


def is_valid_vector(vector: Column, num_dims: int) -> Column:
    """Check that the vector has exactly ``num_dims`` elements, all finite. Never returns null."""
    return (
        (size(vector) == num_dims) & forall(vector, lambda x: is_finite(x))
    ).eqNullSafe(True)


def is_nonzero_vector(vector: Column) -> Column:
    """Check that the vector is nonzero, as angular distances require."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)
