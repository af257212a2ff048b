"""Jobs that follow businesses, companies and people over many pages."""

import datetime as dt
import random

from page_tables import pages_df
from test_details import DETAIL, ON_SITE
from pagemill.operators.components import connected_components
from pagemill.plans import  people
from pagemill.plans.businesses import business_entities

LISTING = "name string, url string, domain string, phone string"


def day(n):
    return dt.datetime(2026, 1, n)


def timed(spark, rows, days):
    """Pages with capture times: page_id -> day of January 2026."""
    times = spark.createDataFrame([(i, day(n)) for i, n in days.items()], "page_id long, fetched_at timestamp")
    return pages_df(spark, rows).drop("fetched_at").join(times, "page_id")


def serial_businesses(listings):
    """Union of listings that share a value, one after another."""
    groups = []
    for row in listings:
        keys = {(i, v) for i, v in enumerate(row[1:4]) if v}
        if not keys:
            continue
        merged = [keys, [row]]
        for g in [g for g in groups if g[0] & keys]:
            groups.remove(g)
            merged = [merged[0] | g[0], merged[1] + g[1]]
        groups.append(merged)
    values = lambda rows, i: sorted({r[i] for r in rows if r[i]})
    return sorted((values(r, 1), values(r, 2), values(r, 3), values(r, 0), len(r), sum(x[4] for x in r)) for _, r in groups)


def test_businesses_equal_a_serial_union(spark):
    rng = random.Random(4)
    pick = lambda kind, n: rng.choice([f"{kind}{rng.randrange(n)}", f"{kind}{rng.randrange(n)}", "", None])
    rows = [(f"n{i % 50}", pick("u", 150), pick("d", 150), pick("p", 150), rng.randrange(2)) for i in range(200)]
    rows += [("chain", f"x{i}", f"y{i // 2}", f"z{(i + 1) // 2}", 0) for i in range(60)]
    rows += [("same", "d1", "u1", "", 0), ("twice", "", "only", "", 1), ("twice", "", "only", "", 1), ("none", "", None, "", 0)]
    table = spark.createDataFrame(rows, LISTING + ", stored int").repartition(4)
    got = business_entities(table.where("stored = 0"), table.where("stored = 1")).collect()
    assert sorted(tuple(r) for r in got) == serial_businesses(rows)
    assert len(got) < 200


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = list(range(300))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(999, 999)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in chain} | {(999, 999)}
    assert connected_components(links.limit(0)).count() == 0


def detail(year, place="Oakton"):
    return DETAIL.replace("2018", year).replace("Oakton", place)


SHEET = [(1, "Acme", ON_SITE), (2, "OrgIndex", "x"), (3, "B", ON_SITE + "b"), (4, "C", ON_SITE + "c"), (5, "Acme", ON_SITE), (6, "D", "")]


def test_people_join_lead_and_search_pages(spark):
    person = "https://www.proflink.test/in/ann-lee/"
    leads = spark.createDataFrame(
        [(1, person, "Ann", "Chief", "Acme"), (2, person, "Ann Lee", "", " "), (2, person[:-4] + "x/", "", "", "")],
        "page_id long, linkedin_profile string, full_name string, job_title string, company_name string",
    )
    hits = spark.createDataFrame(
        [(3, 7, person[:-1]), (3, 7, person), (4, 8, person), (4, 8, "https://elsewhere.test/in/ann-lee")], "page_id long, seed_id long, href string"
    )
    seeds = spark.createDataFrame([(7, "Oak University"), (8, "")], "seed_id long, institution string")
    pages = spark.createDataFrame([(i, day(i)) for i in range(1, 5)], "page_id long, fetched_at timestamp")
    got = {r.profile_url: tuple(r)[1:] for r in people.people_directory(leads, hits, pages, seeds).collect()}
    assert got == {
        person: ("Ann Lee", "Chief", "Acme", ["Oak University"], day(1), day(4), 4),
        person[:-4] + "x/": ("", "", "", [], day(2), day(2), 1),
    }
