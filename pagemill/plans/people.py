"""People: one contact list over people tables and saved profile searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.urls import canonical_profile_url

_TOLD = ("full_name", "job_title", "company_name")


def people_directory(leads: DataFrame, hits: DataFrame, pages: DataFrame, search_seeds: DataFrame) -> DataFrame:
    """One row per professional profile on any lead or search page.

    ``leads`` is a lead list, ``hits`` the profile links of search pages.  Name, job and
    employer each come from the latest lead page that tells them.  ``institutions`` are
    those whose searches list the profile.  A page counts once, however often it links it.
    """
    on_leads = leads.select("page_id", F.col("linkedin_profile").alias("profile_url"), *_TOLD)
    on_leads = on_leads.withColumn("institution", F.lit(None).cast("string"))
    searched = hits.join(search_seeds.select("seed_id", "institution"), "seed_id", "left")
    found = searched.select(
        "page_id", canonical_profile_url(F.col("href")).alias("profile_url"), *[F.lit("").alias(c) for c in _TOLD], "institution"
    )
    seen = on_leads.unionByName(found.distinct()).where(F.col("profile_url").isNotNull())
    seen = seen.join(pages.select("page_id", "fetched_at"), "page_id")

    def latest_told(c: str) -> Column:
        place = F.when(F.trim(c) != "", F.struct("fetched_at", "page_id"))
        return F.coalesce(F.max_by(F.col(c), place), F.lit("")).alias(c)

    institution = F.when(F.trim("institution") != "", F.col("institution"))
    return seen.groupBy("profile_url").agg(
        *map(latest_told, _TOLD),
        F.array_sort(F.collect_set(institution)).alias("institutions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_pages"),
    )
