"""Detail pages: status, nine fields, locations, work list and resume."""

from page_tables import pages_df
from pagemill.plans import pages as P
from pagemill.sources.tables import REGISTRY

ON_SITE = "https://www.orgindex.test/organization/acme"
# Made-up detail page.
DETAIL = (
    "<html><head><title>Acme - Company Profile</title></head><body>"
    "<span class='entity-name'> Acme Corp </span>"
    "<span class='expanded-only-content'>Overview text </span>"
    "<span class='component--field-formatter field-type-date_precision'> 2018 </span>"
    "<field-formatter class='hide-external-link-icon'><link-formatter>"
    "<a class='component--field-formatter accent' href='https://acme.example/'>acme</a></link-formatter></field-formatter>"
    "<a class='accent' title=' Oakton ' href='/search/organizations/field/organization/location_identifiers/a'>x</a>"
    "<a class='accent' title='Oakton' href='/search/organizations/field/organization/location_identifiers/a'>x</a>"
    "<a class='accent' title=' ' href='/search/organizations/field/organization/location_identifiers/b'>x</a>"
    "<a class='accent' title='Westland' href='/search/organizations/field/organization/location_identifiers/c'>x</a>"
    "<a class='accent' title='North' href='/search/organizations/field/organization/location_identifiers/d'>x</a>"
    "<a class='accent' title='Earth' href='/search/organizations/field/organization/location_identifiers/e'>x</a>"
    "<a class='component--field-formatter field-type-enum' href='/x/num_employees_enum/c_11'> 11-50 </a>"
    "<a title='View on LinkedIn' href='https://www.proflink.test/company/acme'>in</a>"
    "<field-formatter><span>payments</span></field-formatter>"
    "<field-formatter><span> info@acme.example </span></field-formatter>"
    "<span class='description'>Fallback text</span>"
    "</body></html>"
)
BLOCKED = "<html><head><title>Just a moment...</title></head><body></body></html>"
NOTICE = "<html><head><title>We noticed Unusual Activity</title></head><body></body></html>"


def _pages(spark):
    return pages_df(
        spark,
        [
            (1, "company_detail", "detail_acme.html", DETAIL, ON_SITE),
            (2, "company_detail", "detail_b.html", BLOCKED, ON_SITE),
            (3, "company_detail", "detail_c.html", DETAIL, "https://elsewhere.test/acme"),
            (4, "company_detail", "detail_d.html", NOTICE, ON_SITE),
            (5, "company_detail", "detail_e.html", "<html><body></body></html>", None),
        ],
    )


def test_page_status(spark):
    got = {r["page_id"]: (r["title"], r["status"]) for r in P.page_status(_pages(spark)).collect()}
    assert got[1] == ("Acme - Company Profile", "ok")
    assert got[2][1] == "blocked"
    assert got[3][1] == "off_site"
    assert got[4][1] == "blocked"
    assert got[5] == (None, "off_site")
    unrepaired = {r["page_id"]: r["status"] for r in P.page_status(_pages(spark), repair=False).collect()}
    assert unrepaired[4] == "ok"


def _registry(spark):
    rows = [
        ("OrgIndex", None, "https://www.orgindex.test", 1, ""),
        ("b", "b", "u-b", 2, ""),
        ("a", "a", "u-a", 2, ""),
        ("c", "c", "", 1, ""),
        ("c", "c", "", 1, ""),
    ]
    return spark.createDataFrame(rows, REGISTRY)
