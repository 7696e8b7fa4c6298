"""Connected components by star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, and no iteration collects a whole component in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize


def _find_min_neighbours(edges: DataFrame) -> Lookup:
    """Find each node's minimum neighbour (``lowest``). ``unsettled`` is zero once the graph is a star forest."""
    node_stats = edges.groupBy("node").agg(
        expr("min(neighbour) AS lowest"), expr("count(*) AS degree")
    )
    return Lookup(
        node_stats,
        frequency="degree",
        unsettled="count_if(lowest < node AND degree > 1)",
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every linked non-root node; the root is the component's smallest node.

    ``links`` has two columns of the same orderable type. For struct nodes, the leading fields
    determine which member represents the component.
    """
    # Orient every edge from the larger node to the smaller one.
    edges = materialize(
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    while True:
        reversed_edges = edges.selectExpr("neighbour AS node", "node AS neighbour")
        minima = _find_min_neighbours(edges.union(reversed_edges))
        if not minima.stats["unsettled"]:
            return edges.withColumnRenamed("neighbour", "root")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large = minima.join_to(reversed_edges, ["node"]).selectExpr(
            "neighbour AS node", "least(node, lowest) AS neighbour"
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        large_minima = _find_min_neighbours(large)
        small = large_minima.join_to(large, ["node"]).selectExpr(
            "if(neighbour = lowest, node, neighbour)", "lowest"
        )
        edges = materialize(small.toDF("node", "neighbour").distinct())


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_size`` to every row, including isolated nodes. ``node`` must be unique."""
    roots = find_component_roots(links)
    sizes = Lookup(
        roots.groupBy("root").agg(expr("count(*) + 1 AS component_size")),
        frequency="component_size",
    )
    members = sizes.join_to(roots, ["root"]).unionByName(
        sizes.table.selectExpr("root AS node", "*")
    )
    return nodes.join(members, "node", "left").withColumns(
        {
            "root": coalesce("root", "node"),
            "component_size": expr("coalesce(component_size, 1L)"),
        }
    )
