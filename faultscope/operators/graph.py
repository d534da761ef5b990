"""Connected components of an undirected graph held as an edge DataFrame.

Labels start as each node's own id and repeatedly take the smallest label
among a node and its neighbours, followed by one pointer-jumping step (a node
adopts its label's label), which shortens long chains geometrically. The loop
ends when no label changes; each round is a few joins over the edges, and
lineage is cut with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.session import shared_dir


def star_edges(memberships: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node.

    Connects the same nodes as all pairs within the group, with one edge per
    member instead of a quadratic number.
    """
    members = memberships.where(F.col(node).isNotNull()).select(group, node).distinct()
    smallest = members.groupBy(group).agg(F.min(node).alias("hub"))
    edges = members.join(smallest, group).where(F.col(node) != F.col("hub"))
    return edges.select(F.col(node).alias("src"), F.col("hub").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node id in its component) for every node on an edge."""
    spark = edges.sparkSession
    shared_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offered = both.join(labels, both["dst"] == labels["node"]).select(both["src"].alias("node"), labels["label"])
        smallest = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = smallest.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        jumped = smallest.join(hop, smallest["label"] == hop["via"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("via_label"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
