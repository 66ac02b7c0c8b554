"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstream.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Each pass gives a node the smallest label among its own and its neighbours', then
    the label of that label, which halves the distance to the smallest one.  Hot nodes
    are merged by partial aggregation before the shuffle."""
    both = links.select("a", "b").unionByName(links.selectExpr("b AS a", "a AS b")).distinct()
    both = materialize(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = materialize(
        labels.select("node", F.least("node", "near").alias("component")), "labels"
    )
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("to"), F.col("component").alias("was")
        )
        next_label = labels.selectExpr("node AS to", "component AS further")
        lower = materialize(
            lower.join(next_label, "to", "left").select(
                "node", "was", F.least("to", "further").alias("component")
            ),
            "labels",
        )
        labels = lower.select("node", "component")
        if lower.where("component < was").isEmpty():
            return labels
