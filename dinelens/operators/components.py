"""Connected components of an edge list, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import (
    is_broadcastable,
    materialize,
    materialize_with_metrics,
    release,
    share,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes get no row of their own. In each iteration, a node moves its edges to its smallest
    lower-id neighbor and takes that neighbor's smallest neighbor as its parent. This halves path lengths
    until only star graphs remain. Every iteration is materialized, and no task has to hold a whole component.
    """
    src, dst = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(oriented_edges.where("node != root"))
    while True:
        parents = share(edges.groupBy("node").agg(F.min("root").alias("parent")))
        ancestors = join_lookup(
            parents, parents.toDF("parent", "grandparent"), ["parent"], "left"
        )
        updated_edges = join_lookup(edges, ancestors, ["node"]).selectExpr(
            "if(root = parent, node, root) as node",
            "coalesce(grandparent, parent) as root",
            "root != parent or grandparent is not null as moved",
        )
        # Duplicate edges are harmless, so deduplicating a small edge list is not worth a shuffle.
        previous_edges, (edges, changed_count) = edges, materialize_with_metrics(
            updated_edges if is_broadcastable(edges) else updated_edges.distinct(),
            "count_if(moved)",
        )
        release(previous_edges, parents)
        if not changed_count:
            return edges.select("node", "root").distinct()
