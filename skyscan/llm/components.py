"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyscan.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Each round every node takes the smallest label among its neighbours and then
    the label of that label, so chains shorten by half; the labels are written once
    per round.  Null nodes are ignored; a link of a node to itself makes it a component.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        nearest = offered.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("_parent"))
        new = written(nearest.join(parents, "component").select(
            "node", F.least("component", "_parent").alias("component")), "labels")
        moved = new.join(labels.withColumnRenamed("component", "_old"), "node").where(F.col("component") != F.col("_old"))
        labels = new
        if moved.isEmpty():
            return labels
