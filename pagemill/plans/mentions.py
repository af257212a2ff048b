"""Registry mentions: which saved pages name an organization of the registry.

Every run of words of a page that is as long as some name is counted within the page, and
the counts are joined with the names.  So each page is read once however many names there
are, and the names may be a table of any size.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions import mentions
from pagemill.operators.structure import structure_pages

cloudpickle.register_pickle_by_value(mentions)


def registry_mentions(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """name, page_id, source and n_mentions for each name that a page mentions.

    Names are compared in lower case, with single spaces.  A mention is a whole name within
    one text node (the title's too), with no letter or digit directly before or after it; a
    name inside a longer one counts as well.  Null and blank names, and names without any
    letter or digit, are not looked for; a page without markup mentions nothing.  Text that
    only a comment parts counts as one text node.
    """
    split = F.arrow_udf(mentions.split_names, "name string, core string, before string, after string, words int")
    names = registry.select(split("name").alias("n")).select("n.*").filter("words > 0").distinct()
    # As many values as there are different numbers of words in a name.
    lengths = sorted(row.words for row in names.select("words").distinct().collect())
    structured = structure_pages(pages.select("page_id", "source", "html"))
    edges = F.concat(F.transform("nodes", lambda n: n["text_start"]), F.transform("nodes", lambda n: n["text_end"]))
    runs = F.arrow_udf(mentions.count_runs(lengths), "array<struct<core string, before string, after string, n long>>")
    found = structured.select("page_id", "source", F.explode(runs("text", F.array_sort(F.array_distinct(edges)))).alias("run"))
    # Signs of the name's own must be there, and something other than a word beyond them.
    before, after = F.col("run.before"), F.col("run.after")
    stands = ((names["before"] == "") | (F.endswith(before, names["before"]) & (before != names["before"]))) & (
        (names["after"] == "") | (F.startswith(after, names["after"]) & (after != names["after"]))
    )
    return (
        found.join(names, (F.col("run.core") == names["core"]) & stands)
        .groupBy("name", "page_id", "source")
        .agg(F.sum("run.n").alias("n_mentions"))
    )
