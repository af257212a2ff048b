"""Judge URLs by host rules and, where none fits, by the words in their host and path.

Host names often run several words together.  They are split by the likeliest sequence
of words (Viterbi over word frequencies from the pages' own text).  A multinomial naive
Bayes model over host words and path words judges the URLs that no rule decides.  It
learns from those that a rule decides: the words of blocked hosts count against other
hosts that hold them, and the words of allowed ones speak for them.  A rule is one
decision, so it counts once for each word, however many URLs it fits.  Words of unwanted
trades start with a count of their own, for rules that don't cover them yet.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.tables import written

#: (host, path, verdict): fits the host and its subdomains where the path starts so.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Words that count against a URL from the start.
UNWANTED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "malware", "phishing",
    "pills", "poker", "porn", "spam", "torrent", "viagra", "warez", "xxx",
)

#: As many blocking rules as each unwanted word counts for.
UNWANTED_COUNT = 1000

#: How sure the model must be to block a URL.
SURE = 0.95

# No word of a host name is longer; one letter alone is always a possible word.
WORD_LETTERS = 20

_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>", re.DOTALL | re.IGNORECASE)


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``; '' without ``://``."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The fitting rule with the longest host and path, as a struct (rule, verdict), or null."""
    found = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for page in batch.column("html"):
            if page.is_valid:
                counts.update(re.findall(r"[a-z]+", _MARKUP.sub(" ", page.as_py()).lower()))
        words = [w for w in counts if len(w) <= WORD_LETTERS]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"]
        )


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each run of letters occurs in the text of all pages."""
    return pages.select("html").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _best_split(name: str, chances: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words; a run of letters that is no word costs ``unknown`` a letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - WORD_LETTERS), end):
            word = name[start:end]
            options.append((best[start][0] + chances.get(word, unknown * len(word)), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for the distinct letter runs in ``names``.

    Every part of a name is looked up by a join, so the word list may be of any size.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()["total"]
    unknown = -math.log(total + 2.0)
    start = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    ends = F.explode(F.sequence(F.lit(1), F.least(F.lit(WORD_LETTERS), F.length("name") - F.col("start") + 1)))
    parts = names.select("name", start).select("name", "start", ends.alias("letters"))
    parts = parts.select("name", F.substring(F.col("name"), F.col("start"), F.col("letters")).alias("word")).distinct()
    chance = F.log(F.col("n") / F.lit(float(max(total, 1))))
    known = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", chance.alias("p"))).alias("known"))

    def split(name: pa.Array, words: pa.Array) -> pa.Array:
        pairs = zip(name.to_pylist(), words.to_pylist(), strict=True)
        found = [_best_split(n, {w["word"]: w["p"] for w in ws or ()}, unknown) for n, ws in pairs]
        return pa.array(found, pa.list_(pa.string()))

    return names.join(known, "name", "left").select("name", F.arrow_udf(split, "array<string>")("name", "known").alias("words"))


def word_odds(examples: DataFrame, unwanted: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """(token, odds): how much each word speaks for blocking, as a difference of logarithms.

    ``examples`` has one row (rule, verdict, token) for each word that a rule's URLs hold.
    """
    given = examples.sparkSession.createDataFrame([(w, UNWANTED_COUNT) for w in unwanted], "token string, block long")
    counts = examples.select(
        "token",
        (F.col("verdict") == "block").cast("long").alias("block"),
        (F.col("verdict") == "allow").cast("long").alias("allow"),
    ).union(given.withColumn("allow", F.lit(0).cast("long")))
    counts = written(counts.groupBy("token").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow")), "token-counts")
    sums = counts.agg(F.count("*").alias("size"), F.sum("block").alias("block"), F.sum("allow").alias("allow")).first()
    blocked, allowed = (float((sums[side] or 0) + sums["size"]) for side in ("block", "allow"))
    # The allowed side gets as many examples, of other words: the list favours neither side.
    allowed += UNWANTED_COUNT * len(unwanted)
    odds = F.log((F.col("block") + 1) / max(blocked, 1.0)) - F.log((F.col("allow") + 1) / max(allowed, 1.0))
    return counts.select("token", odds.alias("odds"))


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str, str], ...] = RULES,
    unwanted: tuple[str, ...] = UNWANTED_WORDS,
) -> DataFrame:
    """page_id, host, path, rule, verdict, and the score behind the verdict.

    ``score`` is the log odds of being blocked (null where a rule decides).  Both verdicts
    start even, words that no example holds say nothing, and a URL is blocked where the
    model is at least ``SURE``.  A null URL, or one without ``://``, has an empty host and
    path, so nothing speaks against it.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    # All pages of a host and of a kind of path share their words: judge each pair once.
    path_words = F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+|[0-9]+"), F.lit(0))
    kinds = F.transform(path_words, lambda w: F.when(w.rlike("^[0-9]"), F.lit("/0")).otherwise(F.concat(F.lit("/"), w)))
    judged = judged.withColumn("kinds", F.array_join(F.array_distinct(kinds), " "))
    groups = written(judged.select("host", "kinds", "by_rule").distinct(), "url-groups")
    names = groups.select(F.explode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("name")).distinct()
    # The unwanted words are known words too, however rare they are in the pages.
    given = pages.sparkSession.createDataFrame([(w, 100) for w in unwanted], "word string, n long")
    counts = word_counts(pages).union(given).groupBy("word").agg(F.sum("n").alias("n"))
    split = written(segment_names(written(names, "host-names"), written(counts, "word-counts")), "host-words")

    hosts = groups.select("host").distinct()
    host_names = hosts.select("host", F.explode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("name"))
    host_words = host_names.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    words = F.coalesce("words", F.array().cast("array<string>"))
    tokens = F.filter(F.concat(words, F.split("kinds", " ")), lambda t: t != "")
    each = groups.join(written(host_words, "hosts"), "host", "left").select("host", "kinds", "by_rule", F.explode(tokens).alias("token"))
    each = written(each, "url-tokens")

    examples = each.filter("by_rule is not null").select("by_rule.rule", "by_rule.verdict", "token").distinct()
    open_urls = each.filter("by_rule is null").select("host", "kinds", "token")
    scores = open_urls.join(word_odds(examples, unwanted), "token").groupBy("host", "kinds").agg(F.sum("odds").alias("score"))

    score = F.coalesce("score", F.lit(0.0))
    return judged.join(written(scores, "url-scores"), ["host", "kinds"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(score >= math.log(SURE / (1 - SURE)), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("by_rule").isNull(), score).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
