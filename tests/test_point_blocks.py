"""Tests for the block storage format read by every pass over the points."""

import numpy as np

from tests.builders import make_points


def test_low_cardinality_features_are_compressed_losslessly(spark):
    rng = np.random.default_rng(0)
    flags = rng.choice([-0.0, 0.0, 1 / 3], (16_000, 10))
    days = rng.integers(300, size=16_000) / 7
    vectors = np.column_stack([np.arange(16_000) / 9, days, flags])
    points = make_points(spark, vectors)
    (decoded,) = points.reduce(
        lambda _, block: (block,), lambda left, right: (np.vstack([*left, *right]),)
    )
    assert decoded[np.argsort(decoded[:, 0])].tobytes() == vectors.tobytes()
    assert (
        points.blocks.selectExpr("sum(length(vectors))").first()[0] < vectors.nbytes / 3
    )
