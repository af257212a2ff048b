"""Businesses: all directory listings, stored and new, grouped by what they share.

Listings that share a link, a website or a phone belong to one business, directly or
through a chain of others.  The values are the nodes of a graph, and a listing links its
own; so a website shared by a third of all listings is one node, not pairs of listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.operators.components import connected_components
from pagemill.sources.sinks import materialized

SHARED_KEYS = ("url", "domain", "phone")


def business_entities(cards: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per business: its distinct urls, domains, phones and names, and its listings.

    Blank and NULL values link nothing; listings with none of the three keys are left out.
    ``n_stored`` counts the listings of the stored collection: 0 means a new business.
    """
    columns = (*SHARED_KEYS, "name")
    listings = stored.select(*columns, F.lit(1).alias("stored")).unionByName(cards.select(*columns, F.lit(0).alias("stored")))
    # Repeats count, but take part in the grouping once.
    listings = listings.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum("stored").alias("n_stored"))
    keys = F.array(*[F.when(F.col(k) != "", F.concat(F.lit(k + " "), F.col(k))) for k in SHARED_KEYS])
    keyed = listings.withColumn("keys", F.array_compact(keys)).where(F.size("keys") > 0)
    keyed = materialized(keyed.withColumn("home", F.col("keys")[0]), "keyed-listings")
    components = connected_components(keyed.select(F.col("home").alias("a"), F.explode("keys").alias("b")))
    placed = keyed.join(components.withColumnRenamed("node", "home"), "home")
    values = [F.array_sort(F.collect_set(F.nullif(F.col(c), F.lit("")))).alias(c + "s") for c in columns]
    grouped = placed.groupBy("component").agg(*values, F.sum("n").alias("n_listings"), F.sum("n_stored").alias("n_stored"))
    return grouped.drop("component")
