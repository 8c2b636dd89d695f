"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (smallest node reachable) for edges ``a``-``b``.

    In each pass every node takes the smallest label among its neighbours, and
    then the label of the node that its label names, so distances halve. Passes
    end when no label changes.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")
    links = stored(edges.select(ends).select("x.a", "x.b").distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        closer = stored(
            labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")),
            "labels",
        )
        named = closer.select(F.col("node").alias("label"), F.col("label").alias("far"))
        labels = stored(closer.join(named, "label").select("node", "old", F.least("label", "far").alias("label")), "labels")
        if labels.filter("label < old").isEmpty():
            return labels.select("node", "label")
        labels = labels.drop("old")
