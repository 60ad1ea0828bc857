"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``).

    Returns ``node`` and ``component``. Each round points every node at the smallest
    label around it and then at that label's own label, so paths halve each time.
    Only counts and flags reach the driver. Self-links keep lone nodes in the result.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = saved(both, "component-links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("component")
    )
    labels = saved(labels, "component-labels")
    while True:
        around = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        nearer = labels.join(around, "node").select(
            "node", "component", F.least("component", "near").alias("near")
        )
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("further"))
        step = saved(
            nearer.join(jump, "near").select(
                "node", F.least("near", "further").alias("component"), F.col("component").alias("old")
            ),
            "component-labels",
        )
        labels = step.select("node", "component")
        if step.where("component != old").isEmpty():
            return labels
