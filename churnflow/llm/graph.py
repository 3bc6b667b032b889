"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.runtime import Staged


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a``, ``b``) with the smallest node it reaches.

    Every round each node takes the smallest label among its neighbours and
    then its label's label, so distances shrink by half or more per round.
    Only joins and grouped minima are used; no group meets in one task.
    Returns ``node``, ``component``; an empty edge table gives no rows.
    """
    spark = edges.sparkSession
    staged = Staged(spark, "components")
    links = staged.save(
        edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct()
    )
    labels = staged.save(
        links.groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("component"))
        .select("node", F.least("node", "component").alias("component"))
    )
    while True:
        near = (
            links.join(labels, links.b == labels.node)
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        offered = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        moved = staged.save(
            offered.join(roots, "label").select(
                "node", "old", F.least("label", "root").alias("component")
            )
        )
        done = moved.where("component != old").isEmpty()
        labels = moved.select("node", "component")
        if staged.written > 3:
            staged.drop(staged.written - 1)
        if done:
            return labels
