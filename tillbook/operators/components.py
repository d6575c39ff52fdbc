"""Connected components using alternating large-star and small-star operations.

Implements the algorithm from "Connected Components in MapReduce and Beyond" (Kiveris et al., 2014). The edge
count never grows, and the number of iterations is roughly logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import LookupTable
from tillbook.operators.shaping import estimate_file_count, limit_output_partitions
from tillbook.storage import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the component's smallest node."""
    endpoints = (
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(input_edges.select(*endpoints).where("high != low"))
    n_partitions = estimate_file_count(edges)
    while True:
        nodes = LookupTable(
            limit_output_partitions(_neighbour_ranges(edges), n_partitions)
        )
        # Converged once the graph is a star forest: any node with a smaller neighbour has no other neighbours.
        if nodes.rows.where("lowest < node AND lowest != highest").isEmpty():
            return nodes.rows.select(
                "node", F.least("node", "lowest").alias("component")
            )
        edges = materialize(
            limit_output_partitions(
                _small_star(_large_star(edges, nodes)), n_partitions
            )
        )


def _neighbour_ranges(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    return symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )


def _large_star(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = nodes.join(edges.withColumnRenamed("low", "node"), ["node"], salt="high")
    return joined.select("high", F.least("node", "lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    min_neighbours = LookupTable(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        min_neighbours.join(edges, ["high"], salt="low")
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )
