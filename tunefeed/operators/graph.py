"""Connected components of an undirected graph held as DataFrames.

The graph is contracted round by round. Every node gets a random but fixed
priority (a hash) and merges into the neighbour that comes first, or stays if
it comes first itself; edges then join the merged nodes, and those inside one
node vanish. A long chain halves each round in expectation, whatever order its
ids come in, and a star is gone after two, so the number of rounds grows with
the logarithm of the graph and the edges left shrink all the time. Each round
is checkpointed to the shared checkpoint folder, which cuts the lineage and
makes a lost executor cost one round, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefeed.session import checkpointed


def _ranked(node: str | Column) -> Column:
    return F.struct(F.xxhash64(node).alias("priority"), F.col(node).alias("node"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has a column ``node`` (any orderable type); ``edges`` has
    ``src`` and ``dst`` of the same type. Returns ``node`` and ``component``.

    Joins between data-sized sides are pinned to sort-merge: a hub with very
    many edges then streams through its join partition, and adaptive skew
    handling can split it.
    """

    def both_ways(pairs: DataFrame) -> DataFrame:
        turned = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        return checkpointed(pairs.unionByName(turned).where(F.col("src") != F.col("dst")).distinct())

    left = both_ways(edges.select("src", "dst"))
    merged = left.select(F.col("src").alias("node")).distinct().withColumn("root", F.col("node"))
    while not left.isEmpty():
        first = F.least(F.min(_ranked("dst")), _ranked("src"))
        into = left.groupBy("src").agg(first.alias("first")).select("src", F.col("first.node").alias("into"))
        merged = checkpointed(
            merged.join(into.withColumnRenamed("src", "root").hint("merge"), "root", "left").select(
                "node", F.coalesce("into", "root").alias("root")
            )
        )
        left = both_ways(
            left.join(into.hint("merge"), "src")
            .select(F.col("into").alias("from"), F.col("dst").alias("src"))
            .join(into.hint("merge"), "src")
            .select(F.col("from").alias("src"), F.col("into").alias("dst"))
        )
    # Stored, so that adaptive execution can split the join when one component is huge.
    smallest = checkpointed(merged.groupBy("root").agg(F.min("node").alias("component")))
    linked = merged.join(smallest.hint("merge"), "root").select("node", "component")
    return (
        nodes.select("node")
        .distinct()
        .join(linked.hint("merge"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
