"""Connected components of an edge list by minimum labels with pointer jumping.

Each round (1) gives every node the smallest label among itself and its
neighbours and (2) replaces a node's label by its label's own label (labels
are nodes of the same component), which shortens long chains geometrically.
It ends when no label changes.

Both steps are checkpointed to the folder named by spark.checkpoint.dir, so a
lost executor recomputes at most one step. It also leaves plain scans on both
sides of each join: adaptive execution can then split the partition of a node
with very many neighbours, or of the label of a very large component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """edges: (src, dst) of any ordered type. Returns (node, component), component being its smallest node."""
    both = edges.select("src", "dst").union(edges.select("dst", "src")).distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("dst")).select(
        "node", F.least("node", "dst").alias("component")).checkpoint()
    while True:
        near = both.join(labels, both.src == labels.node).select(
            F.col("dst").alias("node"), "component", F.lit(None).cast(labels.schema["node"].dataType).alias("old"))
        spread = (near.unionByName(labels.withColumn("old", F.col("component")))
                  .groupBy("node").agg(F.min("component").alias("component"), F.max("old").alias("old")).checkpoint())
        roots = spread.select(F.col("node").alias("parent"), F.col("component").alias("root"))
        jumped = spread.join(roots, F.col("component") == F.col("parent")).select(
            "node", F.col("root").alias("component"), "old").checkpoint()
        labels = jumped.select("node", "component")
        if jumped.where(F.col("component") != F.col("old")).isEmpty():
            return labels
