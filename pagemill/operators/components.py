"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.sources.sinks import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links``, a table with the columns a and b.

    A component is named after its smallest node.  In every round a node takes the
    smallest name among its neighbours, and then the name that node has itself, so long
    chains shorten by half.  The rounds end when no name changes.  A node that is linked
    to nothing is given by a link to itself.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    both = materialized(both.union(both.select("near", "node")).distinct(), "component-links")
    named = both.groupBy("node").agg(F.least("node", F.min("near")).alias("component"))
    named = materialized(named, "component-names")
    while True:
        near = both.join(named.withColumnRenamed("node", "near"), "near")
        lowest = near.groupBy("node").agg(F.min("component").alias("lowest"))
        new = named.join(lowest, "node").select("node", "component", F.least("component", "lowest").alias("next"))
        ahead = named.select(F.col("node").alias("next"), F.col("component").alias("ahead"))
        new = new.join(ahead, "next").select("node", "component", F.least("next", "ahead").alias("next"))
        new = materialized(new, "component-names")
        named = new.select("node", F.col("next").alias("component"))
        if new.where("next < component").isEmpty():
            return named
