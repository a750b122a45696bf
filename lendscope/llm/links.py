"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import stored


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(a, b)``; the component is its smallest id.

    Each round a vertex takes the smallest label next to it, then that label's own label,
    so chains shorten by more than half per round. Only joins and partial minima are used:
    no vertex's neighbours meet in one task. Each round is a written table.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), f"{folder}/edges")
    labels = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), f"{folder}/labels-0"
    )
    step = 0
    while True:
        step += 1
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("low"))
        above = labels.select(F.col("id").alias("low"), F.col("component").alias("root"))
        moved = lower.join(above, "low").select(
            "id", F.least("low", "root").alias("component"), (F.least("low", "root") < F.col("component")).alias("moved")
        )
        moved = stored(moved, f"{folder}/labels-{step}")
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
