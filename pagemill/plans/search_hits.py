"""Profile search hits: (institution, position) seeds + saved result pages -> the
first five professional profile links per seed.

The per-seed top five is a ``row_number`` window with a ``<= 5`` filter, which
Spark plans with a partial group limit before the shuffle, so a seed with a
third of all result pages still sends at most five rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.nodes import attr, attr_or_empty, has_class, is_tag
from pagemill.operators.structure import structure_pages
from pagemill.sources import sinks

# Result anchors on the search engine's pages: class and jsname attribute.
RESULT_CLASS = "zReHs"
RESULT_JSNAME = "UWckNb"
PROFILE_PATH = "proflink.test/in"
TOP_N = 5


def search_result_links(pages: DataFrame) -> DataFrame:
    structured = structure_pages(pages.select("page_id", "seed_id", "html"), tags=("a",))
    links = F.filter(
        F.col("nodes"),
        lambda n: is_tag(n, "a")
        & has_class(n, RESULT_CLASS)
        & (attr(n, "jsname") == F.lit(RESULT_JSNAME))
        & F.contains(attr_or_empty(n, "href"), F.lit(PROFILE_PATH)),
    )
    hrefs = F.transform(links, lambda a: attr(a, "href"))
    return structured.select("page_id", "seed_id", F.posexplode(hrefs).alias("pos", "href")).select(
        "page_id", "seed_id", (F.col("pos") + 1).cast("int").alias("position"), "href"
    )


def top_hits_per_seed(links: DataFrame, n: int = TOP_N) -> DataFrame:
    w = Window.partitionBy("seed_id").orderBy("page_id", "position")
    ranked = links.where(F.col("seed_id").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("seed_id", F.col("rank").cast("int").alias("rank"), "href")


def profile_search_hits(links: DataFrame, search_seeds: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top links per seed with the seed's institution and position (inner join)."""
    top = top_hits_per_seed(links, n)
    return top.join(search_seeds.select("seed_id", "institution", "position"), "seed_id").select(
        "seed_id", "institution", "position", "rank", F.col("href").alias("profile_url")
    )


def append_hits(hits: DataFrame, path: str) -> None:
    """Create the hits table when absent, else append to it; duplicates are kept."""
    sinks.append_table(hits, path)
