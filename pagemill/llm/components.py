"""Connected components of a large graph, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, rows (a, b) of two longs.

    A component is named after its smallest node.  In each round a node takes the
    smallest label among its neighbours and then that label's own label, so chains
    halve; rounds end when no label changes.  Only counts reach the driver.
    """
    both = written(links.union(links.select("b", "a")).distinct().toDF("node", "near"), "links")
    labels = written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "near"), "near").groupBy("node")
        lower = written(seen.agg(F.min("component").alias("seen")), "seen")
        own = labels.join(lower, "node").select("node", "component", F.least("component", "seen").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = written(own.join(jump, "next").select("node", "component", F.least("next", "far").alias("next")), "moved")
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.filter("next < component").isEmpty():
            return labels
