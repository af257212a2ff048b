"""Column helpers: cleaning, squishing, numbers, page order and URLs."""

import pytest
from pyspark.sql import functions as F

from pagemill.functions.text import clean_text, first_integer, squish
from pagemill.functions.urls import canonical_profile_url, resolve_against_origin, unwrap_redirect
from pagemill.operators.order import page_order


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("<b>Acme</b>  &amp; Co", "Acme & Co"),
        ("A + B", "A  B"),
        (None, ""),
        ("Zoë Café, 5%", "Zoë Café, 5"),
        ("&amp;lt;b&gt;", "b"),
        ("it's 10$", "its 10"),
    ],
)
def test_clean_text(spark, raw, cleaned):
    assert _one(spark, clean_text(F.col("v")), raw) == cleaned


def test_clean_text_keeps_requested_characters(spark):
    assert _one(spark, clean_text(F.col("v"), keep_extra="+$"), "+1 555 $4K") == "+1 555 $4K"


@pytest.mark.parametrize("raw, out", [("  a \n b  ", "a b"), ("   ", None), (None, None), ("\u001ca\u001f", "a")])
def test_squish(spark, raw, out):
    assert _one(spark, squish(F.col("v")), raw) == out


@pytest.mark.parametrize("raw, out", [("1,234 followers", 1234), ("1.5K", 1), ("no digits", None), ("@x 12 3", 123)])
def test_first_integer(spark, raw, out):
    assert _one(spark, first_integer(F.col("v")), raw) == out


def test_page_order_sorts_numerically(spark):
    names = ["orgsearch_page_10.html", "orgsearch_page_2.html", "search.html", None, "p_99999999999999999999.html"]
    rows = spark.createDataFrame([(n,) for n in names], "v string").select("v", page_order(F.col("v")).alias("o"))
    got = {r["v"]: r["o"] for r in rows.collect()}
    assert got["orgsearch_page_2.html"] == 2 and got["orgsearch_page_10.html"] == 10
    assert got["search.html"] == 0 and got[None] == 0
    assert got["p_99999999999999999999.html"] == 0


@pytest.mark.parametrize(
    "href, url",
    [
        ("https://x.test/a", "https://x.test/a"),
        ("//cdn.test/a", "https:" + "//cdn.test/a"),
        ("/mip/a", "https://www.citypages.test/mip/a"),
        ("mip/a", "https://www.citypages.test/mip/a"),
        ("", ""),
    ],
)
def test_resolve_against_origin(spark, href, url):
    assert _one(spark, resolve_against_origin(F.col("v")), href) == url


def test_canonical_profile_url(spark):
    col = canonical_profile_url(F.col("v"))
    assert _one(spark, col, "https://www.proflink.test/in/Ada-Stone-1?x=1") == "https://www.proflink.test/in/Ada-Stone-1/"
    assert _one(spark, col, "http://www.proflink.test/in/ada") is None
    assert _one(spark, col, "https://proflink.test/in/ada") is None


def test_unwrap_redirect(spark):
    wrapped = "https://www.vendorgrid.test/r?secure%5Burl%5D=https%3A%2F%2Fwww.proflink.test%2Fcompany%2Fa%2Bb&t=1"
    direct = "https://www.proflink.test/company/acme"
    opaque = "https://www.vendorgrid.test/r?secure%5Burl%5D=https%3A%2F%2Fsite.test%2Fx%2By&t=1"
    assert _one(spark, unwrap_redirect(F.col("v")), direct) == direct
    assert _one(spark, unwrap_redirect(F.col("v")), wrapped) == wrapped
    assert _one(spark, unwrap_redirect(F.col("v"), repair=True), wrapped) == "https://www.proflink.test/company/a+b"
    assert _one(spark, unwrap_redirect(F.col("v")), opaque) == "https://site.test/x+y"
    assert _one(spark, unwrap_redirect(F.col("v")), "https://www.vendorgrid.test/r?secure%5Burl%5D=%zz") is None
