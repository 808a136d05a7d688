"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it is connected to.

    Every node takes the smallest label among its neighbours, then the label
    of its label, until nothing changes; the second step halves the distances,
    so a chain of n nodes takes about log n steps.  Minima are combined before
    each shuffle, and a node with very many neighbours is a skewed join side
    that adaptive execution splits.  No links give no rows; nulls must not occur.
    """
    both = written(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        nearest = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        of_label = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        stepped = written(
            nearest.join(of_label, "next").select("node", F.least("next", "further").alias("component"),
                                                  (F.least("next", "further") != F.col("component")).alias("changed")),
            "labels",
        )
        labels = stepped.select("node", "component")
        if stepped.filter("changed").isEmpty():
            return labels
