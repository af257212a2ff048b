"""The page parser: tree repair policy, text, anchor text and script bodies."""

import pyarrow as pa

from pagemill.functions.markup import batch_parser, parse_batches, parse_page


def _tags(nodes):
    return [(n["tag"], n["parent_id"], n["end_id"]) for n in nodes]


def test_void_tags_never_open_and_stray_end_tags_are_ignored():
    text, nodes = parse_page("<div>a<br>b</span><img src=x>c</div><p>d")
    assert text == "abcd"
    assert _tags(nodes) == [("div", -1, 2), ("br", 0, 1), ("img", 0, 2), ("p", -1, 3)]


def test_end_tag_closes_up_to_its_open_namesake():
    text, nodes = parse_page("<div><b>bold<p>para</div>after")
    div, b, p = nodes
    assert (div["end_id"], b["parent_id"], p["parent_id"]) == (2, 0, 1)
    assert text == "boldparaafter"
    assert text[div["text_start"] : div["text_end"]] == "boldpara"


def test_scripts_styles_and_comments_are_not_text():
    html = '<head><title>T</title><script>var s = "</p> in a string";</script><style>.x{}</style></head><!-- c --><p>v</p>'
    text, nodes = parse_page(html)
    assert text == "Tv"
    script = [n for n in nodes if n["tag"] == "script"][0]
    assert script["script"] == 'var s = "</p> in a string";'


def test_anchor_text_pieces_are_trimmed_and_joined_with_nothing():
    _, nodes = parse_page('<a href="/organization/x"><b> Upland </b> <i>Energy Inc </i></a>')
    assert nodes[0]["tight_text"] == "UplandEnergy Inc"


def test_unclosed_document_and_offsets():
    html = "<ul><li>one<li>two"
    text, nodes = parse_page(html)
    assert text == "onetwo"
    assert all(n["end_id"] >= n["id"] for n in nodes)
    assert html[nodes[0]["html_start"] : nodes[0]["html_end"]] == html


def test_attributes_and_classes():
    _, nodes = parse_page('<div class="product-card  paper" id=x data-testid="row-1" hidden></div>')
    node = nodes[0]
    assert node["classes"] == ["product-card", "paper"]
    assert dict(node["attrs"]) == {"class": "product-card  paper", "id": "x", "data-testid": "row-1", "hidden": ""}


def test_null_and_empty_pages():
    assert parse_page(None) == (None, None)
    assert parse_page("") == ("", [])


def test_text_after_unknown_sections_is_kept():
    for section in ("<![foo]>", "<![]>", "<![x-data]>", "<![CDATA[ a > b ]]>"):
        text, nodes = parse_page(f"<b>a</b>{section}<i>later</i>")
        assert text == "alater"
        assert [n["tag"] for n in nodes] == ["b", "i"]


def test_unclosed_links_do_not_nest():
    _, nodes = parse_page("<p>" + "<a href='x'>word " * 500 + "</p>")
    assert sum(len(n["tight_text"] or "") for n in nodes) == 4 * 500


def test_pages_return_in_small_batches_with_the_same_elements():
    page = "<div class='card x'><a href='/p'>Oak &amp; Co</a><br><script>a < b</script></div>" * 2000
    # The last page has an unquoted value, which needs the tolerant parser.
    pages = [page] * 40 + [None, "", "<p id=x>end</p>"]
    batches = list(parse_batches(iter([pa.array(pages)])))
    assert len(batches) > 2 and max(map(len, batches)) < len(pages)
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert rows[0] == rows[39] and len(rows) == len(pages)
    assert rows[0]["nodes"][1]["tight_text"] == "Oak & Co" and rows[0]["nodes"][3]["script"] == "a < b"
    assert rows[40] == {"text": None, "nodes": None} and rows[41] == {"text": "", "nodes": []}
    assert rows[42]["nodes"][0]["attrs"] == [("id", "x")]


def test_plain_and_tolerant_parser_agree():
    plain = "<!DOCTYPE html><p>a<a href='x'>b<a>c</a></p><!-- d --><i hidden>&lt;</i><style>e</style><img/>f &amp"
    # A processing instruction is read by the tolerant parser only; it has no text.
    text, nodes = parse_page(plain)
    tolerant_text, tolerant_nodes = parse_page(plain + "<?x>")
    assert text == tolerant_text and nodes == tolerant_nodes


def test_only_named_elements_leave_the_parser():
    pages = pa.array(['<div class="x card"><p>one <a href="/a">two</a></p><b class="n">3</b></div>', None, "<p>none</p>"])
    everything = next(parse_batches(iter([pages]))).to_pylist()
    found = next(batch_parser(tags=("a",), classes=("card",))(iter([pages]))).to_pylist()
    assert [n["tag"] for n in found[0]["nodes"]] == ["div", "a"]
    assert found[0]["nodes"] == [n for n in everything[0]["nodes"] if n["tag"] in ("div", "a")]
    assert found[1] == everything[1] and found[2] == {"text": "none", "nodes": []}
