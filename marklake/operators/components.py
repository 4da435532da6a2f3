"""Connected components by iterative graph contraction."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from marklake.operators.keyed import join_unique
from marklake.operators.large_groups import get_large_group_threshold
from marklake.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node id in its ``component``.

    Each iteration merges the nodes that are connected within a partition. Nodes that appear in
    several partitions link their local roots, and those links form the next, smaller graph. A path
    loses at least about a third of its nodes per iteration, so the iteration count is logarithmic.
    The partition count shrinks with the graph until the remaining edges fit in one partition.
    """
    min_root = F.min("root").over(Window.partitionBy("node"))
    edges_per_partition = get_large_group_threshold(edges.sparkSession)
    levels = []
    edges = checkpoint(edges)
    while (num_partitions := math.ceil(edges.count() / edges_per_partition)) > 1:
        roots = _merge_within_partitions(
            _partition_edges_by_endpoint(edges, seed=len(levels)).coalesce(
                num_partitions
            )
        )
        # A node has at most one row per partition, regardless of its degree.
        roots = checkpoint(roots.withColumn("component", min_root))
        levels.append(roots.select("node", "component").distinct())
        root_links = roots.filter(col("root") != col("component"))
        edges = checkpoint(
            root_links.select("root", "component").distinct().toDF("a", "b")
        )

    labels = checkpoint(_merge_within_partitions(edges.coalesce(1)))
    for level in reversed(levels):
        joined = join_unique(level, labels.toDF("component", "final"), ["component"])
        labels = checkpoint(joined.select("node", coalesce("final", "component")))
    return labels.toDF("node", "component")


def _partition_edges_by_endpoint(edges: DataFrame, seed: int) -> DataFrame:
    """Repartition edges by one endpoint, splitting partitions skewed by high-degree nodes."""
    a, b = col("a"), col("b")
    partition_key = when(xxhash64(a, lit(seed)) > xxhash64(b, lit(seed)), a).otherwise(
        b
    )
    return edges.withColumn("hub", partition_key).hint("rebalance", "hub").select(a, b)


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id reachable within the same partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_roots(batches):
        import numpy as np
        import pyarrow as pa

        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            # Union-find: attach each edge's larger endpoint to the smaller, then compress paths.
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield from pa.table({"node": nodes, "root": nodes[parent]}).to_batches(100_000)

    return edges.mapInArrow(find_roots, "node bigint, root bigint")
