"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never exceeds that of the input, and a long path converges in logarithmically many steps.
"""

import itertools

from pyspark.sql import DataFrame

from yardcast.operators.frames import aggregate_by_key
from yardcast.operators.groups import salted_join
from yardcast.sources.workspace import Workspace


def connected_components(
    edges: DataFrame, workspace: Workspace, table_prefix: str
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``parent``.

    The smallest node itself gets no row. ``edges`` has the same two columns, with each parent less
    than its node. Every step is materialized in a workspace table prefixed with ``table_prefix``.
    """
    for step in itertools.count():
        edges = workspace.settle(f"{table_prefix}_{step}", edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _large_star(edges) if step % 2 else _small_star(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, is_child)")
    degrees = aggregate_by_key(
        endpoints, ["member"], {"links": "count(*)", "is_child": "max(is_child)"}
    )
    return degrees.filter("is_child = 1 AND links > 1").count() == 0


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = aggregate_by_key(edges, ["node"], {"least": "min(parent)"})
    joined = salted_join(edges, min_parents, ["node"], "parent")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's smallest parent."""
    min_parents = aggregate_by_key(
        edges, ["node"], {"least": "min(parent)"}
    ).withColumnRenamed("node", "parent")
    joined = salted_join(edges, min_parents, ["parent"], "node", "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")
