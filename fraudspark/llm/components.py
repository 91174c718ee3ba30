"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from fraudspark.llm.tables import checkpoint_step, materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the edge list ``(node, other)``.

    The root is the smallest node of a component. Each iteration links every node to its smallest neighbour, moves its
    other edges to that parent, and then replaces parents with grandparents (Liu and Tarjan, SOSA 2019). The edge
    count never grows, and the number of iterations is logarithmic in the longest path. Skew from roots with many
    children is handled by partial aggregation or skew join splitting.
    """
    oriented_cols = greatest("node", "other").alias("node"), least(
        "node", "other"
    ).alias("other")
    # Size estimates for checkpointed joins would be squared on every iteration; writing to Parquet resets them.
    edges = materialize_parquet(
        edges.filter("node != other").select(*oriented_cols), "edges"
    )
    while True:
        parents = checkpoint_step(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        grandparents = parents.toDF("parent", "grandparent")
        relinked_edges = (
            edges.join(parents, "node")
            .filter("other != parent")
            .selectExpr("other", "parent", "true")
        )
        shortcuts = parents.join(grandparents, "parent", "left").selectExpr(
            "node",
            "coalesce(grandparent, parent) AS other",
            "grandparent IS NOT NULL AS moved",
        )
        edges = materialize_parquet(shortcuts.union(relinked_edges), "edges")
        if not edges.filter("moved").count():
            return parents.toDF("node", "root")
