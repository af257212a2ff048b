from __future__ import annotations

from pagemill.llm.url_filter import judge_urls, segment_names


def test_hosts_paths_rules_and_model(spark):
    urls = {
        0: "https://News.EXAMPLE.net/en/1?q=/x",
        1: "http://shop.net/a",
        2: "http://shop.net",
        3: "ftp://planet/",
        4: "http://a.example.com/de/2#x",
        5: "http://x.org/fr/",
        6: None,
        7: "no scheme/en/",
        8: "http://besTcasino.example.com/en/1",
        9: "http://gardennews.example.com/en/1",
    }
    text = "<p>the best garden news of the garden; best news</p><script>casinocasino</script>"
    extra = [(100 + i, f"http://{w}.example.com/en/{i}", text) for i, w in enumerate(["garden", "news", "gardennews"] * 20)]
    extra += [(200 + i, f"http://{w}.example.com/en/{i}", None) for i, w in enumerate(["bestcasino", "casino"] * 4)]
    pages = spark.createDataFrame([(i, u, text) for i, u in urls.items()] + extra, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert len(got) == len(urls) + len(extra)
    assert got[0] == ("news.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("shop.net", "/a", "net/", "block")
    assert got[2][:3] == ("shop.net", "", None)
    assert got[3][:3] == ("planet", "/", None)
    assert got[4] == ("a.example.com", "/de/2", "example.com/de/", "block")
    assert got[5] == ("x.org", "/fr/", "org/fr/", "allow")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8][3] == "block"
    assert got[9][3] == "allow"


def test_words_of_ruled_hosts_judge_hosts_that_no_rule_knows(spark):
    # Made-up trades; none of their words is listed as unwanted.
    good = ["garden", "news", "school", "museum", "recipe", "weather"]
    bad = ["loan", "prize", "miracle", "lottery", "crypto", "detox"]
    pairs = [(a, b, v) for ws, v in ((good, "allow"), (bad, "block")) for a in ws for b in ws if a != b]
    known, held_out = [p for i, p in enumerate(pairs) if i % 3], pairs[::3]
    rules = tuple((f"{a}{b}.test", "/", verdict) for a, b, verdict in known)
    text = " ".join(good + bad)
    rows = [(i, f"https://www.{a}{b}.test/page/{i}", text) for i, (a, b, _) in enumerate(known + held_out)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    right = [got[len(known) + i].verdict == verdict for i, (_, _, verdict) in enumerate(held_out)]
    assert all(got[len(known) + i].rule is None for i in range(len(held_out)))
    commoner = max(sum(v == side for *_, v in held_out) for side in ("allow", "block"))
    assert sum(right) >= 0.9 * len(held_out) > commoner


def test_names_split_into_the_likeliest_words(spark):
    counts = spark.createDataFrame([("garden", 50), ("news", 40), ("new", 60), ("s", 5), ("den", 9)], "word string, n long")
    names = spark.createDataFrame([("gardennews",), ("xnews",)], "name string")
    assert dict(map(tuple, segment_names(names, counts).collect())) == {
        "gardennews": ["garden", "news"],
        "xnews": ["x", "news"],
    }


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
