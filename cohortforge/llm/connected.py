"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from cohortforge.session import store, store_with_metrics


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to a smaller node by the ``(a, b)`` edges in ``pairs_df``.

    The component id is its smallest node. Edges point from the larger node to the smaller. Each iteration redirects
    a node's edge from its minimum parent to that parent's minimum parent (pointer jumping), and hooks its other
    parents onto the minimum one. Path lengths halve, the edge count never grows, and each component converges to a
    star. Every iteration starts from a table materialised in shared storage. Both sides of each join are
    materialised, which lets adaptive query execution split the skewed partitions of high-degree nodes.
    """
    edges_df = store(
        pairs_df.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while True:
        parents_df = store(edges_df.groupBy("node").agg(F.min("parent").alias("least")))
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("parent", "grandparent"), "parent", "left"
        )
        updated_df = joined_df.selectExpr(
            "IF(parent = least, node, parent) AS node",
            "IF(parent = least, coalesce(grandparent, parent), least) AS parent",
            "parent != least OR grandparent IS NOT NULL AS moved",
        )
        deduped_df = updated_df.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        edges_df, metrics = store_with_metrics(deduped_df, moves=count_if("moved"))
        edges_df = edges_df.drop("moved")
        if not metrics["moves"]:
            return edges_df.toDF("node", "component")
