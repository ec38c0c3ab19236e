"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Both sides of every join are materialized, so adaptive query execution handles skew from hub nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reviewlens.execution import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its members.

    ``edges`` holds undirected edges in columns ``a`` and ``b``, of any sortable type. Each
    iteration gives the nodes a new pseudo-random order and merges every node into the first one
    within two hops. This shrinks the graph by at least a constant factor, so even a long chain
    takes a logarithmic number of iterations, and a star takes one.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mappings.append(_min_within_two_hops(edges, seed=len(mappings)))
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = contracted.join(
                mappings[-1].toDF(endpoint, "component"), endpoint
            )
            contracted = contracted.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        previous = edges
        edges = _deduplicate_edges(contracted)
        release(previous)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        final_component = coalesce("final", "component").alias("component")
        previous = components
        components = materialize(joined.select("node", final_component))
        release(previous, mapping)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    without_loops = edges.filter(col("a") != col("b"))
    ordered = without_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to the lowest-hash node within two hops, including itself."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_component = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    candidates = directed_edges.select(
        "node", explode(array("node", "neighbour")).alias("component")
    )
    one_hop_min = materialize(candidates.groupBy("node").agg(min_component))
    propagated = directed_edges.join(
        one_hop_min.toDF("neighbour", "component"), "neighbour"
    )
    two_hop_min = materialize(propagated.groupBy("node").agg(min_component))
    release(one_hop_min)
    return two_hop_min
