"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silokit.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the edges (``a``, ``b``); root is the smallest node.

    In each step a node takes the smallest label around it, and then that label's own label, so
    that chains shorten by half. Labels are written out after each step; nothing is collected.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "labels")
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                  .agg(F.min("root").alias("near")))
        nearest = (labels.join(around, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("root").alias("next"))
        after = stored(nearest.join(jump, "near").select("node", "old", F.least("near", "next").alias("root")), "labels")
        if after.where("root <> old").isEmpty():
            return after.select("node", "root")
        labels = after.select("node", "root")
