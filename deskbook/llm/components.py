"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node, component``. Each turn points every node at its smallest
    neighbour, follows the pointers to their ends, and replaces the links'
    nodes by where they arrived; it ends when no link joins two groups. Only
    minima are aggregated, so a node with very many links costs one row per
    task. Links with a null end and links of a node to itself are ignored.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("to")), "pointers")
        while True:
            onward = to.select(F.col("node").alias("to"), F.col("to").alias("next"))
            to = stored(to.join(onward, "to").select("node", F.col("next").alias("to"),
                                                     (F.col("next") != F.col("to")).alias("moved")), "pointers")
            if to.where("moved").isEmpty():
                break
            to = to.drop("moved")
        to = to.select("node", "to")
        if labels is None:
            labels = to.withColumnRenamed("to", "component")
        else:
            onward = to.select(F.col("node").alias("component"), "to")
            labels = stored(labels.join(onward, "component", "left")
                            .select("node", F.coalesce("to", "component").alias("component")), "labels")
        a, b = to.toDF("a", "a_to"), to.toDF("b", "b_to")
        links = stored(links.join(a, "a").join(b, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                       .where("a <> b").distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
