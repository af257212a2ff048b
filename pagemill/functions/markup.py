"""Turn one HTML string into visible text plus a flat, document-ordered element list.

This is the only place where markup is parsed.  It runs inside Spark tasks (see
``pagemill.operators.structure``); everything downstream works on the returned
arrays with built-in Spark expressions.

Tree policy for broken markup:

* void elements (``br``, ``img``, ...) never open a scope;
* an end tag closes every element up to its nearest open namesake;
* an end tag with no open namesake is ignored;
* the end of input closes whatever is still open.

Elements are numbered in document order (0-based ``id``).  ``end_id`` is the id of
the last descendant, so the descendants of node ``n`` are exactly the ids
``n.id + 1 .. n.end_id``.  ``text_start``/``text_end`` are offsets into the page text
(scripts, styles and comments excluded), so the text of an element is a substring
of the page text.  ``html_start``/``html_end`` are offsets into the raw markup.

Most markup is made of plain tags, which one regular expression per tag reads several times
faster than ``HTMLParser``.  A page with anything else is read by ``HTMLParser`` from its start;
both build the tree through ``_Page``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate, chain

import pyarrow as pa

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))

# Pages are returned in batches of about this many characters of markup, as their elements
# take many times the memory of the markup while they are Python objects.
BATCH_CHARS = 2 << 20

NODE_FIELDS = (
    "id",
    "parent_id",
    "end_id",
    "depth",
    "tag",
    "classes",
    "attrs",
    "text_start",
    "text_end",
    "html_start",
    "html_end",
    "tight_text",
    "script",
)
_END_ID, _TAG, _CLASSES, _TEXT_END, _HTML_END, _TIGHT_TEXT, _SCRIPT = map(
    NODE_FIELDS.index, ("end_id", "tag", "classes", "text_end", "html_end", "tight_text", "script")
)

_ATTRIBUTE = r"""[ \t\n]+([a-zA-Z_][a-zA-Z0-9_:.-]*)(?:="([^"]*)"|='([^']*)'|(?=[ \t\n>]))"""
_PLAIN_ATTRIBUTE = re.compile(_ATTRIBUTE)
_PLAIN_TAG = re.compile(
    r"<(?:/([a-zA-Z][a-zA-Z0-9-]*)|([a-zA-Z][a-zA-Z0-9-]*)((?:" + re.sub(r"\((?=\[)", "(?:", _ATTRIBUTE) + r")*+)[ \t\n]*(/?))>"
)
_COMMENT_END = re.compile(r"--\s*>")
_RAW_TEXT_END = {tag: re.compile(rf"</\s*{tag}", re.IGNORECASE) for tag in RAW_TEXT_TAGS}


class _Page:
    """The elements (values in the order of ``NODE_FIELDS``) and text of one page."""

    def __init__(self, html: str):
        self.html = html
        self.nodes: list[list] = []
        self.text_parts: list[str] = []
        self.text_len = 0
        self.stack: list[int] = []
        # Links don't nest, and neither do scripts.
        self.link, self.link_pieces = -1, []
        self.script_parts: list[str] = []

    def open(self, tag: str, attrs: dict[str, str], start: int, end: int, empty: bool = False) -> None:
        if tag == "a" and self.link >= 0 and not empty:
            # A new link ends the one that is open, and what is open in it.
            self.close_from(self.stack.index(self.link), start, start)
        stack, node_id = self.stack, len(self.nodes)
        classes = attrs.get("class")
        parent = stack[-1] if stack else -1
        at = self.text_len
        self.nodes.append(
            [node_id, parent, node_id, len(stack), tag, classes.split() if classes else (), attrs, at, at, start, end, None, None]
        )
        if empty or tag in VOID_TAGS:
            if tag == "a":
                self.nodes[node_id][_TIGHT_TEXT] = ""
            return
        stack.append(node_id)
        if tag == "a":
            self.link, self.link_pieces = node_id, []
        elif tag == "script":
            self.script_parts = []

    def close(self, tag: str, start: int, end: int) -> None:
        stack, nodes = self.stack, self.nodes
        for depth in range(len(stack) - 1, -1, -1):
            if nodes[stack[depth]][_TAG] == tag:
                self.close_from(depth, start, end)
                return

    def close_from(self, depth: int, start: int, end: int) -> None:
        """End all elements from ``depth`` on: the outermost at ``end``, others at ``start``."""
        stack, last = self.stack, len(self.nodes) - 1
        while len(stack) > depth:
            node_id = stack.pop()
            node = self.nodes[node_id]
            node[_END_ID], node[_TEXT_END] = last, self.text_len
            node[_HTML_END] = end if len(stack) == depth else start
            if node_id == self.link:
                node[_TIGHT_TEXT] = "".join(self.link_pieces)
                self.link = -1
            elif node[_TAG] == "script":
                node[_SCRIPT] = "".join(self.script_parts)

    def add_text(self, data: str) -> None:
        if self.stack and (tag := self.nodes[self.stack[-1]][_TAG]) in RAW_TEXT_TAGS:
            if tag == "script":
                self.script_parts.append(data)
            return
        self.text_parts.append(data)
        self.text_len += len(data)
        if self.link >= 0 and (piece := data.strip()):
            self.link_pieces.append(piece)

    def finish(self) -> tuple[str, list[list]]:
        end = len(self.html)
        self.close_from(0, end, end)
        return "".join(self.text_parts), self.nodes


class _PageParser(HTMLParser):
    """Reads any markup into a ``_Page``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.page = _Page(html)
        self._line_starts = [0, *(m.end() for m in re.finditer("\n", html))]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def _open(self, tag, attrs, empty):
        start = self._offset()
        named = {key: "" if value is None else value for key, value in attrs}
        self.page.open(tag, named, start, start + len(self.get_starttag_text() or ""), empty)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...`` like a comment: CDATA to its end, anything else to the next ``>``."""
        mark = "]]>" if self.rawdata.startswith("<![CDATA[", i) else ">"
        end = self.rawdata.find(mark, i)
        return len(self.rawdata) if end < 0 else end + len(mark)

    def handle_endtag(self, tag):
        start = self._offset()
        close = self.page.html.find(">", start)
        self.page.close(tag, start, len(self.page.html) if close < 0 else close + 1)

    def handle_data(self, data):
        if data:
            self.page.add_text(data)


def _plain_page(html: str) -> _Page | None:
    """A page made of plain tags, text, comments and scripts; None if it holds anything else."""
    page = _Page(html)
    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        if start != at:
            data = html[at:start] if start >= 0 else html[at:]
            page.add_text(unescape(data) if "&" in data else data)
            if start < 0:
                break
        found = _PLAIN_TAG.match(html, start)
        if found is None:
            if html.startswith("<!--", start):
                ending = _COMMENT_END.search(html, start + 4)
                at = ending.end() if ending else -1
            elif html[start : start + 9].lower() == "<!doctype":
                at = html.find(">", start + 9) + 1
            else:
                return None
            if at <= 0:
                return None
            continue
        at = found.end()
        ended, tag, attributes, slash = found.groups()
        if ended:
            page.close(ended.lower(), start, at)
            continue
        tag = tag.lower()
        attrs = {}
        if attributes:
            for name, double, single in _PLAIN_ATTRIBUTE.findall(html, found.start(3), at):
                value = double or single
                attrs[name.lower()] = unescape(value) if "&" in value else value
        page.open(tag, attrs, start, at, bool(slash))
        if tag in RAW_TEXT_TAGS and not slash:
            ending = _RAW_TEXT_END[tag].search(html, at)
            tag_end = ending and _PLAIN_TAG.match(html, ending.start())
            if not tag_end or tag_end[1].lower() != tag:
                return None
            if ending.start() > at:
                page.add_text(html[at : ending.start()])
            at = tag_end.end()
            page.close(tag, ending.start(), at)
    return page


def _parse(html: str | None) -> tuple[str | None, list[list] | None]:
    if html is None:
        return None, None
    page = _plain_page(html)
    if page is None:
        parser = _PageParser(html)
        parser.feed(html)
        parser.close()
        page = parser.page
    return page.finish()


def parse_page(html: str | None) -> tuple[str | None, list[dict] | None]:
    """Return ``(text, nodes)`` for one page; ``(None, None)`` for a NULL page."""
    text, nodes = _parse(html)
    return text, None if nodes is None else [dict(zip(NODE_FIELDS, node, strict=True)) for node in nodes]


_ARROW_NODE = pa.struct(
    [
        ("id", pa.int32()),
        ("parent_id", pa.int32()),
        ("end_id", pa.int32()),
        ("depth", pa.int32()),
        ("tag", pa.string()),
        ("classes", pa.list_(pa.string())),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("text_start", pa.int32()),
        ("text_end", pa.int32()),
        ("html_start", pa.int32()),
        ("html_end", pa.int32()),
        ("tight_text", pa.string()),
        ("script", pa.string()),
    ]
)
_ARROW_PARSED = pa.struct([("text", pa.string()), ("nodes", pa.list_(_ARROW_NODE))])


def _offsets(rows: list) -> pa.Array:
    """Where each row's items start; null where the row is null."""
    starts = [0, *accumulate(0 if row is None else len(row) for row in rows)]
    return pa.array([None if row is None else at for row, at in zip(rows, starts, strict=False)] + starts[-1:], pa.int32())


def _to_arrow(texts: list[str | None], pages: list[list[list] | None]) -> pa.Array:
    nodes = list(chain.from_iterable(page for page in pages if page))
    columns = dict(zip(NODE_FIELDS, zip(*nodes, strict=True) if nodes else [()] * len(NODE_FIELDS), strict=True))
    classes, attrs = columns["classes"], columns["attrs"]
    arrays = {field.name: pa.array(columns[field.name], field.type) for field in _ARROW_NODE if field.name not in ("classes", "attrs")}
    arrays["classes"] = pa.ListArray.from_arrays(_offsets(classes), pa.array(chain.from_iterable(classes), pa.string()))
    values = chain.from_iterable(named.values() for named in attrs)
    arrays["attrs"] = pa.MapArray.from_arrays(
        _offsets(attrs), pa.array(chain.from_iterable(attrs), pa.string()), pa.array(values, pa.string())
    )
    elements = pa.StructArray.from_arrays([arrays[field.name] for field in _ARROW_NODE], fields=list(_ARROW_NODE))
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.ListArray.from_arrays(_offsets(pages), elements)], fields=list(_ARROW_PARSED)
    )


def batch_parser(
    tags: tuple[str, ...] = (), classes: tuple[str, ...] = ()
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """A ``parse_batches`` that returns the elements with one of these tags or classes only.

    Whole pages are parsed, so each element has the same values as among all of them.
    Handing an element over costs about as much as parsing it.
    """
    tags, classes = frozenset(tags), frozenset(classes)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Arrow batches of pages -> smaller Arrow batches of (text, nodes) structs."""
        for batch in batches:
            texts, pages, chars = [], [], 0
            for value in batch:
                html = value.as_py()
                text, nodes = _parse(html)
                if nodes and (tags or classes):
                    nodes = [n for n in nodes if n[_TAG] in tags or not classes.isdisjoint(n[_CLASSES])]
                texts.append(text)
                pages.append(nodes)
                chars += len(html or "")
                if chars >= BATCH_CHARS:
                    yield _to_arrow(texts, pages)
                    texts, pages, chars = [], [], 0
            if texts or not len(batch):
                yield _to_arrow(texts, pages)

    return parse_batches


# All elements of every page.
parse_batches = batch_parser()
