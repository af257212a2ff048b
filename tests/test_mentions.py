"""Pages that name organizations of the registry."""

import re

import pyarrow as pa
from page_tables import pages_df

from pagemill.functions.mentions import BATCH_RUNS, count_runs, word_runs
from pagemill.plans.mentions import registry_mentions

# Made-up names and pages.
NAMES = ["Oak Labs", "oak  LABS", "Oak Labs Inc", "Acme Inc.", "(Q)", "Zürich 3", "a-b", "  ", None, "Split Name", "Late"]
TEXTS = {
    1: ["Oak Labs", " Oak\n labs inc, Oak Labsters; soak labs Oak Labs", "Split ", "Name"],
    2: ["Acme Inc. is", "Acme Inc", "Acme Inc.x", "at Acme Inc.", "(q)", "x(q) (Q)", "(q)(q)"],
    3: ["ZÜRICH 3 &amp; zürich 33", "a-b a-b-a-b", "_late_"],
    4: [],
}


def test_equals_a_search_for_every_name_in_every_text(spark):
    def page(texts):
        skipped = "<script>Oak Labs</script><!-- Oak Labs --><p title='Oak Labs'></p>"
        return f"<title>Late</title>{skipped}" + "".join(f"<p>{t}</p>" for t in texts)

    registry = spark.createDataFrame([(n,) for n in NAMES], "name string")
    pages = pages_df(spark, [(i, "lead_table", "a.html", page(t)) for i, t in TEXTS.items()] + [(9, "directory", "b.html", None)])
    expected = {}
    for name in {" ".join(n.lower().split()) for n in NAMES if n} - {""}:
        for page_id, texts in TEXTS.items():
            plain = [" ".join(t.replace("&amp;", "&").lower().split()) for t in ["Late", *texts]]
            places = rf"(?<![^\W_])(?={re.escape(name)}(?![^\W_]))"
            if n := sum(len(re.findall(places, t)) for t in plain):
                expected[name, page_id] = n
    rows = registry_mentions(registry, pages).collect()
    assert {(r["name"], r.page_id): r.n_mentions for r in rows} == expected
    assert len(rows) == len(expected) and {r.source for r in rows} == {"lead_table"}


def test_pages_without_an_id_or_text_and_repeated_ids(spark):
    registry = spark.createDataFrame([("Oak Labs",), ("Oak Labs",), (None,)], "name string")
    twice = (1, "directory", "a.html", "<p>Oak Labs</p><p>oak labs</p>")
    rows = [twice, twice, (None, "directory", "b.html", "Oak Labs"), (2, None, "c.html", "Oak Labs"), (3, "directory", "d.html", "")]
    found = registry_mentions(registry, pages_df(spark, rows)).collect()
    assert {(r.page_id, r.source, r.n_mentions) for r in found} == {(1, "directory", 4), (None, "directory", 1), (2, None, 1)}
    assert len(found) == 3


def test_runs_of_words_keep_the_signs_around_them():
    assert [*word_runs(" (Oak  Labs), Inc. ", [1, 3])] == [
        ("oak", "\n(", " "),
        ("labs", " ", "), "),
        ("inc", "), ", ".\n"),
        ("oak labs), inc", "\n(", ".\n"),
    ]
    assert [*word_runs(" - ", [1]), *word_runs("Oak", [2])] == []


def test_empty_registry(spark):
    registry = spark.createDataFrame([], "name string")
    assert registry_mentions(registry, pages_df(spark, [(1, "directory", "a.html", "<p>Oak Labs</p>")])).count() == 0


def test_counts_return_in_small_batches():
    text = " ".join(f"word{i}" for i in range(BATCH_RUNS // 4))
    texts = pa.array([text] * 9 + [None])
    batches = list(count_runs([1, 2])(iter([(texts, pa.array([[0]] * 9 + [None], pa.list_(pa.int32())))])))
    assert [len(b) for b in batches] == [3, 3, 3, 1]
    assert len(batches[0][0]) == BATCH_RUNS // 2 - 1 and batches[-1][0].as_py() == []
