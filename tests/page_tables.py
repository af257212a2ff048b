"""Small page tables for tests."""

from __future__ import annotations


def pages_df(spark, rows):
    """A page table from (page_id, source, source_file, html[, url, seed_id, run_no, page_no]) tuples."""
    from pagemill.sources.tables import WEB_PAGES

    full = []
    for r in rows:
        page_id, source, source_file, html = r[:4]
        url = r[4] if len(r) > 4 else None
        seed_id = r[5] if len(r) > 5 else None
        run_no = r[6] if len(r) > 6 else 1
        page_no = r[7] if len(r) > 7 else None
        full.append((page_id, source, source_file, page_no, seed_id, url, run_no, None, html))
    return spark.createDataFrame(full, WEB_PAGES)


def tasks_that_extract(spark, rows) -> int:
    """How many tasks give ``rows``, with small ones not merged."""
    from pyspark.sql import functions as F

    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        return rows.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset(merging)
