"""Find the licence of every file: from its text, or else from the licence file in the nearest
directory above it.

Three kinds of passages are compared with known wordings by the cosine of sparse TF-IDF
vectors, whose document frequencies are counted over all files:

- sentences and lines, with one-line notices;
- the comment that opens a file, or all of a licence file, with whole licences and headers;
- what follows the opening words of a whole licence or header, anywhere in a file.

Only letters and digits count, so line breaks and comment marks make no difference.  All
steps are built-in DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.license_templates import license_templates
from pagemill.llm.tables import row_key, written

#: (licence, notice)
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
)

SIMILARITY = 0.75

LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"

_TERM = r"[0-9]+(?:\.[0-9]+)*|[a-z]+"
_SENTENCE_END = r"\n|[.!?;]\s+"
_WORD, _GAP = "[a-z0-9]+", "[^a-z0-9]++"

# Words that open a licence or header; fewer would also match mentions of its name.
OPENING_WORDS = 8

# All comments and blank lines at the top.
_OPENING_COMMENT = (
    r"(?i)^(?:<\?php\s++)?(?:\s*+(?:"
    r"/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"\"\"[\s\S]*?\"\"\"|'''[\s\S]*?'''|\{-[\s\S]*?-\}|\(\*[\s\S]*?\*\)"
    r"|(?:#|//|--|;|%|!|\.\.|\.\\\"|rem\b|dnl\b)[^\n]*+))++"
)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _inverse_frequencies(texts: DataFrame, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Weights of the notices' terms by the share of files that hold them, and the weight of
    a term that no file holds.  Only counts for the notices' terms reach the driver."""
    terms = texts.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    known = F.broadcast(texts.sparkSession.createDataFrame([(t,) for t in vocabulary], "term string"))
    found = {r["term"]: r["count"] for r in terms.join(known, "term", "left_semi").groupBy("term").count().collect()}
    total = texts.filter(F.col("text").isNotNull()).count()
    return {t: math.log((total + 1) / (found.get(t, 0) + 1)) + 1 for t in vocabulary}, math.log(total + 1) + 1


def _telling_terms(vectors: list[dict[str, float]], similarity: float) -> set[str]:
    """Terms of which a text must hold one to be as similar as asked for.

    The rest of each notice, its most common terms, is too short a vector to reach the
    similarity without them.
    """
    telling = set()
    for vector in vectors:
        length, rest = sum(w * w for w in vector.values()), 0.0
        for term, weight in sorted(vector.items(), key=lambda x: (x[1], x[0])):
            rest += weight * weight
            if rest >= similarity**2 * length * 0.999:
                telling.add(term)
    return telling


def _best_matches(
    passages: DataFrame, templates: list[tuple[str, dict[str, float]]], weights: dict[str, float], unknown: float, similarity: float
) -> DataFrame:
    """(row_key, license, score) of the passages (row_key, passage), the best for each row."""
    lengths = [math.sqrt(sum(w * w for w in vector.values())) for _, vector in templates]
    terms = sorted({t for _, vector in templates for t in vector})
    rows = [
        (t, weights[t], *(vector.get(t, 0.0) / length for (_, vector), length in zip(templates, lengths, strict=True)))
        for t in terms
    ]
    shares = [f"share{i}" for i in range(len(templates))]
    schema = ", ".join(f"{c} double" for c in ["weight", *shares])
    # The templates are a fixed list, so this table has a few thousand rows at most.
    known = F.broadcast(passages.sparkSession.createDataFrame(rows, f"term string, {schema}"))
    counted = (
        passages.withColumn("place", F.monotonically_increasing_id())
        .select("row_key", "place", F.explode(_terms(F.col("passage"))).alias("term"))
        .groupBy("row_key", "place", "term")
        .agg(F.count("*").alias("n"))
    )
    weighed = counted.join(known, "term", "left").withColumn(
        "weight", (1 + F.log("n")) * F.coalesce("weight", F.lit(unknown))
    )
    scored = weighed.groupBy("row_key", "place").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
        *(F.sum(F.col("weight") * F.col(c)).alias(c) for c in shares),
    )
    matches = F.array(
        *(
            F.struct((-F.round(F.coalesce(c, F.lit(0.0)) / F.col("length"), 9)).alias("score"), F.lit(name).alias("license"))
            for c, (name, _) in zip(map(F.col, shares), templates, strict=True)
        )
    )
    best = scored.select("row_key", F.array_min(matches).alias("best")).groupBy("row_key").agg(F.min("best").alias("best"))
    return best.select("row_key", "best.license", (-F.col("best.score")).alias("score")).filter(F.col("score") >= similarity)


def _long_passages(files: DataFrame, texts: tuple[tuple[str, str], ...]) -> DataFrame:
    """(row_key, passage) of all that may be a whole licence or header."""
    words = [re.findall(_WORD, text.lower()) for _, text in texts]
    openings = sorted({(_GAP.join(w[:OPENING_WORDS]), max(len(w) - OPENING_WORDS, 0)) for w in words})
    rare = {opening: max(opening.split(_GAP), key=len) for opening, _ in openings}

    def holds(words: list[str]) -> Column:
        """A plain search for a word of the opening, as patterns are slow on long texts."""
        return F.exists(F.array(F.lower("text")), lambda text: reduce(or_, (F.contains(text, F.lit(w)) for w in words)))

    # As long as the text that opens so; found by looking ahead, as one may lie in another.
    following = [
        F.when(
            holds([rare[opening]]),
            F.regexp_extract_all("text", F.lit(rf"(?i)(?<![a-z0-9])(?=({opening}(?:{_GAP}{_WORD}+){{0,{n}}}+))"), F.lit(1)),
        ).otherwise(F.array().cast("array<string>"))
        for opening, n in openings
    ]
    candidates = files.filter(holds(sorted(set(rare.values())))).filter(F.col("text").rlike(f"(?i){'|'.join(sorted(rare))}"))
    opened = candidates.select("row_key", F.explode(F.flatten(F.array(*following))).alias("passage"))
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(F.regexp_extract("text", _OPENING_COMMENT, 0))
    return opened.unionByName(files.select("row_key", whole.alias("passage")).filter("passage != ''"))


def find_notices(
    files: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    texts: tuple[tuple[str, str], ...] | None = None,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(row_key, license, score) for files (row_key, path, text) that hold a licence or its notice.

    ``texts`` are whole licences and headers, by default those of ``license_templates``.  They
    go before one-line notices, as several licences share a sentence.  Then the best match
    counts; ties go to the first name.
    """
    texts = license_templates() if texts is None else texts
    split = [(name, re.findall(_TERM, text.lower())) for name, text in (*notices, *texts)]
    weights, unknown = _inverse_frequencies(files, sorted({t for _, terms in split for t in terms}))
    vectors = [(name, {t: (1 + math.log(n)) * weights[t] for t, n in Counter(terms).items()}) for name, terms in split]
    short, long = vectors[: len(notices)], vectors[len(notices) :]
    telling = "|".join(re.escape(t) for t in sorted(_telling_terms([v for _, v in short], similarity)))
    sentences = files.select("row_key", F.explode(F.split("text", _SENTENCE_END)).alias("passage")).filter(
        F.col("passage").rlike(rf"(?i)(?<![a-z0-9])({telling})(?![a-z0-9])")
    )
    by_line = _best_matches(sentences, short, weights, unknown, similarity).withColumn("kind", F.lit(1))
    if long:
        by_text = _best_matches(_long_passages(files, texts), long, weights, unknown, similarity)
        by_line = by_line.unionByName(by_text.withColumn("kind", F.lit(0)))
    best = F.min(F.struct("kind", (-F.col("score")).alias("score"), "license")).alias("best")
    return by_line.groupBy("row_key").agg(best).select("row_key", "best.license", (-F.col("best.score")).alias("score"))


def _directory(path: Column) -> Column:
    """All before the last ``/``; '' for a file at the top."""
    return F.regexp_extract(path, r"^([\s\S]*)/[^/]*$", 1)


def scan_licenses(
    files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_col: str = "doc_id"
) -> DataFrame:
    """One row per file: id, path, license, score and found_in.

    ``files`` has an id, ``path`` and ``text``.  ``found_in`` is the file's own path where
    its text holds a notice, else the licence file it inherits from: the one in the
    nearest directory, of several there the best match.  A file with neither, and one
    with a null path and no notice, has a null license.
    """
    keyed = files.select(F.col(id_col).alias("id"), "path", row_key(id_col, "text").alias("row_key"), "text")
    own = written(find_notices(keyed.select("row_key", "path", "text"), notices), "notices")
    found = written(keyed.select("id", "path", "row_key").join(own, "row_key", "left"), "file-notices")
    directory = _directory(F.col("path"))

    licence_files = found.filter(F.col("license").isNotNull() & F.col("path").rlike(LICENCE_FILE))
    best = F.min(F.struct((-F.col("score")).alias("score"), "path", "license")).alias("best")
    licensed = written(licence_files.groupBy(directory.alias("above")).agg(best), "licensed-directories")

    # Each directory looks upwards once, however many files it holds.
    open_files = found.filter(F.col("license").isNull() & F.col("path").isNotNull())
    directories = open_files.select(directory.alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    ancestors = directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = ancestors.join(licensed, "above").groupBy("directory").agg(F.max_by("best", F.length("above")).alias("near"))
    inherited = found.join(written(nearest, "inherited"), directory == F.col("directory"), "left")
    own_notice = F.col("license").isNotNull()
    return inherited.select(
        F.col("id").alias(id_col),
        "path",
        F.coalesce("license", "near.license").alias("license"),
        F.coalesce("score", -F.col("near.score")).alias("score"),
        F.when(own_notice, F.col("path")).otherwise(F.col("near.path")).alias("found_in"),
    )
