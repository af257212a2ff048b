"""Page structuring: one Arrow-batched Python stage that parses every page once.

``structure_pages`` adds two columns to a page table:

* ``text``  - the visible text of the page (scripts, styles and comments left out);
* ``nodes`` - every element in document order, see ``NODE_TYPE``.

The parse runs inside executor tasks on Arrow batches; no data goes through the
Spark driver.  Every later extraction is a built-in expression over ``nodes`` and
``text`` in the same row, so extraction never shuffles the (large) markup.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import markup, script_json

NODE_TYPE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("end_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("text_start", T.IntegerType()),
        T.StructField("text_end", T.IntegerType()),
        T.StructField("html_start", T.IntegerType()),
        T.StructField("html_end", T.IntegerType()),
        T.StructField("tight_text", T.StringType()),
        T.StructField("script", T.StringType()),
    ]
)

PARSED_TYPE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("nodes", T.ArrayType(NODE_TYPE)),
    ]
)

# The parser modules travel to executors by value, so workers need not have this
# package installed (only pyspark and pyarrow).
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(script_json)


def _parser(parse_batches):
    # Not deterministic to the optimizer, as it would copy the parse into filters on its result
    # and so parse every page twice.
    return F.arrow_udf(parse_batches, PARSED_TYPE).asNondeterministic()


parse_html = _parser(markup.parse_batches)
# The string values in the JSON data of an array of scripts.
script_strings = F.arrow_udf(script_json.strings_batch, T.ArrayType(T.StringType()))


# Session option: the number of tasks that parse pages.  Unset, pages are parsed where they
# are read, which is right for tables of many files.
PARSE_PARTITIONS = "spark.pagemill.parsePartitions"


def deal_pages(pages: DataFrame) -> DataFrame:
    """Spread pages over all tasks before a costly extraction.

    Pages of one site often lie together in a table, so that few tasks read them all.  Where
    extraction takes many times as long as reading, it pays to shuffle their markup once.
    Adaptive execution fits the number of tasks to the size.
    """
    if pages.isStreaming or pages.sparkSession.conf.get(PARSE_PARTITIONS, None):
        return pages
    return pages.repartition("page_id")


def structure_pages(
    pages: DataFrame, html_col: str = "html", tags: tuple[str, ...] = (), classes: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``text`` and ``nodes`` to every page row (one Python stage).

    Jobs that read few elements name their ``tags`` or ``classes``: ``nodes`` then holds those
    with any of them, and the others never leave the parser.  Such a list can't be used with
    ``under``, which counts on every element being in its place.

    A table in one small file is read, and so parsed, by one task.  The session option
    ``PARSE_PARTITIONS`` deals pages to that many tasks by ``page_id`` first, at the price of
    shuffling the markup.  Streams and tables without ``page_id`` stay as they are.
    """
    parsed = "__parsed"
    partitions = pages.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if partitions and "page_id" in pages.columns and not pages.isStreaming:
        pages = pages.repartition(int(partitions), "page_id")
    parse = _parser(markup.batch_parser(tags, classes)) if tags or classes else parse_html
    return (
        pages.withColumn(parsed, parse(F.col(html_col)))
        .withColumn("text", F.col(f"{parsed}.text"))
        .withColumn("nodes", F.col(f"{parsed}.nodes"))
        .drop(parsed)
    )


def page_elements(structured: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Element table: one row per element with its own text, for ad-hoc queries.

    The element text is a substring of the page text, so it is computed without
    copying the page text into every row before the projection.
    """
    node = F.col("node")
    return structured.select(*keep, "text", F.explode("nodes").alias("node")).select(
        *keep,
        node["id"].alias("element_id"),
        node["parent_id"].alias("parent_id"),
        node["end_id"].alias("end_id"),
        node["depth"].alias("depth"),
        node["tag"].alias("tag"),
        node["classes"].alias("classes"),
        node["attrs"].alias("attrs"),
        F.substring(F.col("text"), node["text_start"] + 1, node["text_end"] - node["text_start"]).alias(
            "element_text"
        ),
    )


def node_text(node: Column, text: Column | None = None) -> Column:
    """Text content of an element: its slice of the page text."""
    text = F.col("text") if text is None else text
    return F.substring(text, node["text_start"] + 1, node["text_end"] - node["text_start"])


def node_html(node: Column, html: Column | None = None) -> Column:
    """Raw markup of an element, start tag to end tag."""
    html = F.col("html") if html is None else html
    return F.substring(html, node["html_start"] + 1, node["html_end"] - node["html_start"])
