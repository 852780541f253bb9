"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the least node it is joined to.

    Each step gives a node the least label among its neighbours, then the label of
    that label, so long chains halve. Links and labels stay distributed.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        heads = labels.select(F.col("node").alias("via"), F.col("label").alias("head"))
        stepped = stored(lower.join(heads, "via", "left").select(
            "node", "old", F.least("via", F.coalesce("head", "via")).alias("label")), "labels")
        labels = stepped.select("node", "label")
        if stepped.where("old <> label").isEmpty():
            return labels
