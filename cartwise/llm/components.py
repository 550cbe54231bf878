"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes, most of them only once.

    Each node keeps the link to its least neighbour, which all its other
    neighbours are linked to instead.  Where many links lead to few nodes, as in
    a large group of alike texts, about one link for each node is left.
    """
    directed = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    nearest = directed.withColumn("least", F.min("other").over(W.partitionBy("node")))
    ends = F.explode(F.array("node", "other"))
    return nearest.select(ends.alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``component``, the least node connected to it, for each ``node`` of links (a, b).

    Each round every node takes the least label among itself and its
    neighbours and then the label of that label, which halves long chains.
    Labels are written to the shared folder between rounds and never reach
    the driver.
    """
    both = materialize(
        _stars(links).select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                       F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("link"))
        .select("link.node", "link.other").distinct(),
        "graph",
    )
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node").agg(F.min("component").alias("near"))
        )
        ahead = labels.select(F.col("node").alias("near"), F.col("component").alias("next"))
        following = materialize(
            labels.join(near.join(ahead, "near"), "node").select(
                "node", F.least("component", "near", "next").alias("component"), F.col("component").alias("before")
            ),
            "labels",
        )
        labels = following.select("node", "component")
        if following.where("component < before").isEmpty():
            return labels
