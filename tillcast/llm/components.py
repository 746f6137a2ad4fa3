"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import Materializer, salted_join


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Reduce edges from ``high`` to a smaller ``low`` id to one edge from each non-root id to its component's minimum.

    In each iteration, every node takes its smallest neighbour as parent, edges to parents are shortcut to
    grandparents, and all other edges move to the parents of their endpoints (Liu and Tarjan 2019). The number
    of iterations is logarithmic in component size. Minima are pre-aggregated and high-degree nodes are salted
    to handle skew, so a component may contain any fraction of the nodes.
    """
    while True:
        edges = materialize(edges)
        endpoints = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, smaller)"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("smaller").alias("parent"),
                F.expr(
                    "min(smaller) < max(smaller) OR count(smaller) BETWEEN 1 AND count(*) - 1"
                ).alias("unsettled"),
                F.count("*").alias("count"),
            )
        )
        if not nodes.filter("unsettled").count():
            return nodes.filter("parent IS NOT NULL").selectExpr(
                "node AS high", "parent AS low"
            )

        joined = salted_join(
            edges, nodes.selectExpr("node AS high", "parent", "count"), ["high"]
        ).drop("count")
        joined = salted_join(
            joined, nodes.selectExpr("node AS low", "parent AS above", "count"), ["low"]
        )
        new_endpoints = F.expr("IF(low = parent, high, parent)"), F.coalesce(
            "above", "low"
        )
        edges = joined.select(
            F.greatest(*new_endpoints).alias("high"),
            F.least(*new_endpoints).alias("low"),
        )
        edges = edges.filter("high > low").distinct()


def with_component(
    df: DataFrame, components: DataFrame, node_column: str = "doc_id"
) -> DataFrame:
    """Add ``component_id``, defaulting to the node's own id for isolated nodes."""
    labels = components.select(
        F.col("high").alias(node_column), F.col("low").alias("component_id")
    )
    return df.join(labels, node_column, "left").withColumn(
        "component_id", F.coalesce("component_id", node_column)
    )
