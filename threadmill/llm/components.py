"""Connected components of an edge list, using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star around its minimum node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows,
and even a long chain converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.selection import join_groups
from threadmill.operators.skew import KeySalter, lookup_join
from threadmill.sizing import estimate_partition_count
from threadmill.sources.scratch import create_snapshot


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node that has an edge ``(a, b)`` to another node.

    The root is the minimum node of the component. Edges are undirected and may be duplicated.
    """
    oriented_edges = edge_list.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    )
    edges = create_snapshot(oriented_edges.filter("node != lower").distinct())
    n_partitions = estimate_partition_count(edges.rows)
    while True:
        nodes = create_snapshot(
            _aggregate_neighbors(edges.rows).coalesce(n_partitions),
            n_unsettled=F.count_if(F.expr("root < node AND degree > 1")),
        )
        if not nodes.measures["n_unsettled"]:
            edges.folder.discard()
            return nodes.rows.select("node", "root")
        previous_edges = edges
        edges = create_snapshot(
            _rewire_edges(edges.rows, nodes.rows).coalesce(n_partitions)
        )
        previous_edges.folder.discard()
        nodes.folder.discard()


def min_per_component(
    nodes: DataFrame, components: DataFrame, value_column: str
) -> DataFrame:
    """Return ``(node, least)``: each node in ``components`` and its component's minimum value."""
    members = components.join(nodes.select("node", value_column), "node")
    component_minima = members.groupBy("root").agg(F.min(value_column).alias("least"))
    return join_groups(components, component_minima, "root").select("node", "least")


def _aggregate_neighbors(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and ``root``, the minimum of itself and its neighbors."""
    endpoints = edges.select(F.explode(F.array("node", "lower")).alias("node"), "lower")
    return endpoints.groupBy("node").agg(
        F.min("lower").alias("root"), F.count("*").alias("degree")
    )


def _rewire_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    # Large-star: reconnect each node's larger neighbors to its root.
    roots = nodes.select(F.col("node").alias("lower"), "root")
    large_star_edges = lookup_join(edges, roots, "lower").select(
        "node", F.col("root").alias("lower")
    )
    # Small-star: connect each node and its other smaller neighbors to its minimum neighbor.
    min_neighbors = large_star_edges.groupBy("node").agg(F.min("lower").alias("root"))
    source_node = F.when(F.col("lower") == F.col("root"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = KeySalter(edges, "node").join(large_star_edges, min_neighbors)
    return joined.select(
        source_node.alias("node"), F.col("root").alias("lower")
    ).distinct()
