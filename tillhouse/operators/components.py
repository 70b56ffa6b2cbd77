"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps rewire
edges toward smaller node ids, preserve connectivity and never increase the edge count. A chain of
any length converges in a logarithmic number of iterations. A node's neighbors are only aggregated
to their minimum and never collected, so there is no limit on node degree.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.storage import scratch_warehouse


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that is connected to a node with a smaller id.

    ``edges`` must have two node id columns. A component is identified by its smallest node, which has
    no row in the output. Each iteration is written to the shared checkpoint directory to truncate
    lineage and let the job survive executor loss.
    """
    scratch = scratch_warehouse(edges.sparkSession)
    edges = edges.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    previous_fingerprint = None
    for iteration in count():
        table = scratch.table(f"edges/{iteration}")
        fingerprint = table.write(edges, checksum="bit_xor(xxhash64(high, low))")
        if fingerprint == previous_fingerprint:
            break
        previous_fingerprint = fingerprint
        edges = _small_star(_large_star(table.read()))
    return table.read().toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_lookup(edges, min_neighbors, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_lookup(edges, min_neighbors, "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
