"""Page-level jobs: status, order, text, elements, links, archive and capture quality.

These work on the raw page table (or on its parsed structure) and never shuffle
the markup: every operator here is a per-page projection, except the archive
write (partitioned by source and status) and the capture report, whose only
shuffle carries a 32-byte content digest per page instead of the markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.nodes import attr, attr_or_empty, first_of, has_class, is_tag
from pagemill.functions.text import squish
from pagemill.functions.urls import (
    DIRECTORY_ORIGIN,
    PROFILE_PREFIX,
    REGISTRY_ORIGIN,
    SEARCH_ORIGIN,
    acceptable_host,
    canonical_profile_url,
    link_host,
    prefix_if_rooted,
    resolve_against_origin,
)
from pagemill.operators.order import page_order
from pagemill.operators.structure import node_text, structure_pages

# Titles that mark a bot-challenge page instead of content.
CHALLENGE_TITLE = "just a moment..."
# Substrings of a title that mark a block notice; the first is the misspelt marker
# found on saved pages, the second its correct spelling (added by the repair).
BLOCK_MARKER = "unsual activity"
BLOCK_MARKER_REPAIRED = "unusual activity"
# Host a saved detail page must come from to count as on-site.
DETAIL_HOST = "orgindex.test"

# Capture runs are 14-day windows; the first starts at 2026-01-05 00:00 UTC.
FIRST_RUN_START_MICROS = 1_767_571_200_000_000
RUN_DAYS = 14
DAY_MICROS = 86_400_000_000


# ---------------------------------------------------------------- titles and status


def first_title(nodes: Column, text: Column) -> Column:
    """Text of the first ``title`` element; NULL when the page has none."""
    title = first_of(nodes, lambda n: is_tag(n, "title"))
    return F.when(title.isNotNull(), node_text(title, text))


def raw_title(html: Column) -> Column:
    """Title read straight from the markup, without parsing the page.

    Used where only the status is needed (archive, capture report), so the page
    parse can be skipped; '' when there is no title element.  Comments are left out.
    """
    shown = F.when(F.contains(html, F.lit("<!--")), F.regexp_replace(html, r"(?s)<!--.*?-->", "")).otherwise(html)
    return F.regexp_extract(shown, r"(?is)<title\b[^>]*>(.*?)</title", 1)


def is_blocked_title(title: Column, markers: tuple[str, ...]) -> Column:
    low = F.lower(F.coalesce(title, F.lit("")))
    cond = low == F.lit(CHALLENGE_TITLE)
    for marker in markers:
        cond = cond | F.contains(low, F.lit(marker))
    return cond


def detail_status(url: Column, title: Column, repair: bool = True, host: str = DETAIL_HOST) -> Column:
    """``off_site`` unless the url names the registry host; else ``blocked`` or ``ok``."""
    markers = (BLOCK_MARKER, BLOCK_MARKER_REPAIRED) if repair else (BLOCK_MARKER,)
    return (
        F.when(url.isNull() | ~F.contains(url, F.lit(host)), F.lit("off_site"))
        .when(is_blocked_title(title, markers), F.lit("blocked"))
        .otherwise(F.lit("ok"))
    )


def capture_status(source: Column, url: Column, title: Column) -> Column:
    """Archive status: detail pages as ``detail_status``; others ``blocked`` or ``ok``."""
    return F.when(source == F.lit("company_detail"), detail_status(url, title, repair=True)).otherwise(
        F.when(is_blocked_title(title, (BLOCK_MARKER_REPAIRED,)), F.lit("blocked")).otherwise(F.lit("ok"))
    )


def page_status(pages: DataFrame, repair: bool = True) -> DataFrame:
    """page_id, title, status for detail pages (parsed title)."""
    structured = structure_pages(pages.select("page_id", "url", "html"))
    title = first_title(F.col("nodes"), F.col("text"))
    return structured.select(
        "page_id", title.alias("title"), detail_status(F.col("url"), title, repair).alias("status")
    )


# ---------------------------------------------------------------- order, text, elements


def page_order_table(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "source", "source_file", page_order(F.col("source_file")).alias("page_order"))


def page_text(pages: DataFrame) -> DataFrame:
    """Visible text of each page (scripts, styles and comments left out)."""
    structured = structure_pages(pages.select("page_id", "source", "html"))
    return structured.select("page_id", "source", F.col("text"), F.length("text").alias("n_chars"))


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per element: position, nesting, tag, classes, attributes and own text."""
    structured = structure_pages(pages.select("page_id", "source", "html"))
    node = F.col("node")
    return structured.select("page_id", "source", "text", F.explode("nodes").alias("node")).select(
        "page_id",
        "source",
        node["id"].alias("element_id"),
        node["parent_id"].alias("parent_id"),
        node["end_id"].alias("last_descendant_id"),
        node["depth"].alias("depth"),
        node["tag"].alias("tag"),
        node["classes"].alias("classes"),
        node["attrs"].alias("attrs"),
        node_text(node).alias("element_text"),
    )


# ---------------------------------------------------------------- links


def anchors(nodes: Column, predicate=None) -> Column:
    """Anchor elements of a page in document order (optionally filtered)."""
    if predicate is None:
        return F.filter(nodes, lambda n: is_tag(n, "a"))
    return F.filter(nodes, lambda n: is_tag(n, "a") & predicate(n))


def absolute_urls(pages: DataFrame) -> DataFrame:
    """Business links on directory cards and organization links, made absolute."""
    structured = structure_pages(pages.select("page_id", "source", "html"), tags=("a",))
    directory = anchors(F.col("nodes"), lambda n: has_class(n, "business-name"))
    registry = anchors(F.col("nodes"), lambda n: F.contains(attr_or_empty(n, "href"), F.lit("/organization/")))
    picked = F.when(F.col("source") == "directory", directory).when(F.col("source") == "org_search", registry)
    rows = structured.select("page_id", "source", F.posexplode(picked).alias("pos", "a"))
    href = attr(F.col("a"), "href")
    url = F.when(F.col("source") == "directory", resolve_against_origin(href, DIRECTORY_ORIGIN)).otherwise(
        prefix_if_rooted(href, REGISTRY_ORIGIN)
    )
    return rows.select("page_id", (F.col("pos") + 1).alias("position"), href.alias("href"), url.alias("url"))


# Hosts of the sites themselves and of social and professional networks.
OWN_AND_SOCIAL_HOSTS = ("orgindex.test", "friendbook.test", "proflink.test")


def link_hosts(pages: DataFrame, excluded: tuple[str, ...] = OWN_AND_SOCIAL_HOSTS) -> DataFrame:
    """Distinct outbound hosts per profile page, with the position of the first anchor."""
    structured = structure_pages(pages.select("page_id", "html"), tags=("a",))
    rows = structured.select("page_id", F.posexplode(anchors(F.col("nodes"))).alias("pos", "a")).select(
        "page_id", (F.col("pos") + 1).alias("pos"), attr_or_empty(F.col("a"), "href").alias("href")
    )
    low = F.lower(F.col("href"))
    kept = rows.select("page_id", "pos", "href", link_host(F.col("href")).alias("host")).where(
        (F.startswith(low, F.lit("http://")) | F.startswith(low, F.lit("https://")))
        & F.col("host").isNotNull()
        & acceptable_host(F.col("host"))
        & ~F.col("host").isin(*excluded)
    )
    return kept.groupBy("page_id", "host").agg(F.min("pos").cast("int").alias("first_pos"))


def canonical_profile_urls(pages: DataFrame, prefix: str = PROFILE_PREFIX) -> DataFrame:
    """Per page and canonical profile URL, the number of anchors that map to it."""
    structured = structure_pages(pages.select("page_id", "html"), tags=("a",))
    urls = F.transform(anchors(F.col("nodes")), lambda a: canonical_profile_url(attr(a, "href"), prefix))
    rows = structured.select("page_id", F.explode(F.filter(urls, lambda u: u.isNotNull())).alias("profile_url"))
    return rows.groupBy("page_id", "profile_url").agg(F.count(F.lit(1)).alias("n_links"))


def next_page_links(pages: DataFrame) -> DataFrame:
    """Whether each result page links to a next page, and where.

    Directory pages: an ``a.next.ajax-page`` (a ``div.next`` alone means no next
    page).  Registry search pages: the first anchor whose class contains
    ``next``.  Vendor category pages: a link whose text contains ``Next``; the
    next page is the page number plus one.  "Visible" is read as "present".
    """
    structured = structure_pages(pages.select("page_id", "source", "page_no", "html"), tags=("a",))
    nodes = F.col("nodes")
    dir_next = first_of(nodes, lambda n: is_tag(n, "a") & has_class(n, "next") & has_class(n, "ajax-page"))
    org_next = first_of(nodes, lambda n: is_tag(n, "a") & F.contains(attr_or_empty(n, "class"), F.lit("next")))
    vendor_has = F.exists(nodes, lambda n: is_tag(n, "a") & F.contains(node_text(n), F.lit("Next")))
    source = F.col("source")
    has_next = (
        F.when(source == "directory", dir_next.isNotNull())
        .when(source == "org_search", org_next.isNotNull())
        .when(source == "vendor_category", vendor_has)
    )
    next_url = F.when(
        source == "directory", F.when(dir_next.isNotNull(), resolve_against_origin(attr(dir_next, "href"), DIRECTORY_ORIGIN))
    ).when(
        source == "org_search", F.when(org_next.isNotNull(), resolve_against_origin(attr(org_next, "href"), REGISTRY_ORIGIN))
    )
    next_no = F.when((source == "vendor_category") & vendor_has, F.col("page_no") + 1)
    return structured.select(
        "page_id",
        "source",
        has_next.alias("has_next"),
        next_url.cast("string").alias("next_url"),
        next_no.cast("bigint").alias("next_page_no"),
    )


# ---------------------------------------------------------------- crawl frontier

PROFILE_SITE = "proflink.test/in"
CATEGORY_PAGES = "https://www.vendorgrid.test/categories?page="
REGISTRY_PAGES = REGISTRY_ORIGIN + "/discover/organization.companies?page="


def _query_encode(value: Column) -> Column:
    """Form-encode a query value (spaces become ``+``), as the saved search URLs show."""
    return F.url_encode(value)


def category_url(page_no: Column) -> Column:
    """Address of a numbered page of the vendor site's categories."""
    return F.concat(F.lit(CATEGORY_PAGES), page_no.cast("string"))


def address_key(url: Column) -> Column:
    """What two spellings of one address share: ``%20`` or ``+``, and page 1 named or not."""
    plain = F.coalesce(F.try_url_decode(url), url)
    return F.regexp_replace(squish(plain), r"[?&]page=1$", "")


def crawl_frontier(
    city_seeds: DataFrame,
    search_seeds: DataFrame,
    pages: DataFrame,
    term: str = "general contractor",
    category_pages: int = 1,
) -> DataFrame:
    """Requests to fetch next: a directory search per city seed, a site-restricted profile
    search per search seed, the first ``category_pages`` vendor category pages, and every
    next page that saved pages link to; without the addresses already saved.

    A page that was blocked doesn't count as saved.  Registry and category pages are saved
    without their address and known by their number.  This only builds a table of URLs;
    nothing is fetched.
    """
    no_id = F.lit(None).cast("bigint")
    place = F.concat_ws(", ", F.col("city"), F.col("state"))
    city_url = F.concat(
        F.lit(DIRECTORY_ORIGIN + "/search?search_terms="),
        _query_encode(F.lit(term)),
        F.lit("&geo_location_terms="),
        _query_encode(place),
    )
    city_rows = city_seeds.select(F.lit("city_search").alias("kind"), "seed_id", no_id.alias("page_id"), city_url.alias("url"))
    query = F.concat_ws(" ", F.lit("site:" + PROFILE_SITE), F.col("institution"), F.col("position"))
    search_url = F.concat(F.lit(SEARCH_ORIGIN + "/search?q="), _query_encode(query))
    search_rows = search_seeds.select(
        F.lit("profile_search").alias("kind"), "seed_id", no_id.alias("page_id"), search_url.alias("url")
    )
    numbered = pages.sparkSession.range(1, category_pages + 1)
    category_rows = numbered.select(
        F.lit("category_page").alias("kind"), no_id.alias("seed_id"), no_id.alias("page_id"), category_url(F.col("id")).alias("url")
    )
    with_next = pages.where(F.col("source").isin("directory", "org_search", "vendor_category"))
    next_url = F.coalesce("next_url", category_url(F.col("next_page_no")))
    next_rows = (
        next_page_links(with_next)
        .where("has_next")
        .join(with_next.select("page_id", "seed_id"), "page_id")
        .select(F.lit("next_page").alias("kind"), "seed_id", "page_id", next_url.alias("url"))
    )
    requests = city_rows.unionByName(search_rows).unionByName(category_rows).unionByName(next_rows).where("url IS NOT NULL")

    numbered_url = F.when(F.col("source") == "vendor_category", category_url(F.col("page_no"))).when(
        F.col("source") == "org_search", F.concat(F.lit(REGISTRY_PAGES), F.col("page_no").cast("string"))
    )
    saved = with_capture_status(pages).where("status != 'blocked'").select(address_key(F.coalesce("url", numbered_url)).alias("address"))
    # Several seeds or pages may ask for the same address; it is fetched once, for the first.
    first = F.min(F.struct("kind", "seed_id", "page_id", "url")).alias("first")
    wanted = requests.groupBy(address_key(F.col("url")).alias("address")).agg(first)
    return wanted.join(saved, "address", "left_anti").select("first.*")


# ---------------------------------------------------------------- archive and capture quality


def with_capture_status(pages: DataFrame) -> DataFrame:
    return pages.withColumn("status", capture_status(F.col("source"), F.col("url"), raw_title(F.col("html"))))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write every capture once, partitioned by source and status."""
    with_capture_status(pages).write.mode("errorifexists").partitionBy("source", "status").parquet(path)


def read_archive(spark, path: str) -> DataFrame:
    archived = spark.read.parquet(path)
    return archived.select(
        "page_id", "source", "status", "source_file", F.length("html").cast("bigint").alias("n_chars")
    )


def capture_report(pages: DataFrame) -> DataFrame:
    """Per source and run: pages, blocked pages, repeated and late captures, distinct files.

    A repeat is a row whose source, file, url and markup equal those of a row with
    a smaller page_id; markup equality is decided on its SHA-256 digest, so no
    shuffle carries markup.  The pages are read once and first aggregated per
    (capture, run) -- a capture loaded a million times collapses on the map side
    to one row per run -- and only then per capture, where the row holding the
    smallest page_id is the one original; every other row is a repeat.
    """
    digest = F.sha2(F.col("html"), 256)
    run_start = F.timestamp_micros(
        F.lit(FIRST_RUN_START_MICROS) + (F.col("run_no").cast("bigint") - 1) * F.lit(RUN_DAYS * DAY_MICROS)
    )
    keyed = with_capture_status(pages).select(
        "page_id", "source", "run_no", "source_file", "url", digest.alias("digest"),
        (F.col("status") == "blocked").alias("blocked"), (F.col("fetched_at") < run_start).alias("late"),
    )
    capture = ["source", "source_file", "url", "digest"]
    per_run = keyed.groupBy(*capture, "run_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("blocked").alias("n_blocked"),
        F.count_if("late").alias("n_late"),
        F.min("page_id").alias("first_id"),
    )
    original = F.min("first_id").over(Window.partitionBy(*capture))
    flagged = per_run.withColumn(
        "n_repeats", F.col("n") - F.when(F.col("first_id") == original, F.lit(1)).otherwise(F.lit(0))
    )
    return flagged.groupBy("source", "run_no").agg(
        F.sum("n").alias("n_pages"),
        F.sum("n_blocked").alias("n_blocked"),
        F.sum("n_repeats").cast("bigint").alias("n_repeats"),
        F.sum("n_late").alias("n_late"),
        F.countDistinct("source_file").alias("n_distinct_files"),
    )


# ---------------------------------------------------------------- reference SQL
# Plain-SQL statements (DuckDB dialect, tables as views under their names) of
# what some page jobs return; the test suite compares the jobs with them.

PAGE_ORDER_SQL = """
select page_id, source, source_file,
       coalesce(try_cast(nullif(regexp_extract(source_file, '([0-9]+)', 1), '') as bigint), 0) as page_order
from web_pages
"""

_STATUS_SQL = """
case
  when source = 'company_detail' then
    case
      when url is null or position('orgindex.test' in url) = 0 then 'off_site'
      when lower(coalesce(title, '')) = 'just a moment...'
        or position('unsual activity' in lower(coalesce(title, ''))) > 0
        or position('unusual activity' in lower(coalesce(title, ''))) > 0 then 'blocked'
      else 'ok'
    end
  when lower(coalesce(title, '')) = 'just a moment...'
    or position('unusual activity' in lower(coalesce(title, ''))) > 0 then 'blocked'
  else 'ok'
end
"""

_TITLED_PAGES_SQL = """
select *, regexp_extract(html, '(?is)<title\\b[^>]*>(.*?)</title', 1) as title from web_pages
"""

PAGE_ARCHIVE_SQL = f"""
select page_id, source, {_STATUS_SQL} as status, source_file, cast(length(html) as bigint) as n_chars
from ({_TITLED_PAGES_SQL})
"""

CAPTURE_REPORT_SQL = f"""
with t as (
  select page_id, source, run_no, fetched_at, source_file, {_STATUS_SQL} as status,
         min(page_id) over (partition by source, source_file, url, html) as first_id
  from ({_TITLED_PAGES_SQL})
)
select source, run_no,
       cast(count(*) as bigint) as n_pages,
       cast(count(*) filter (where status = 'blocked') as bigint) as n_blocked,
       cast(count(*) filter (where page_id > first_id) as bigint) as n_repeats,
       cast(count(*) filter (
         where fetched_at < timestamp '2026-01-05 00:00:00' + to_days(cast(14 * (run_no - 1) as integer))
       ) as bigint) as n_late,
       cast(count(distinct source_file) as bigint) as n_distinct_files
from t
group by source, run_no
"""
