"""String cleaning and pattern-cascade helpers, all built-in Column expressions.

Java regular expressions differ from Python's in a few places; the constants here
pin the behaviour we want:

* ``WS`` is Unicode white space including the separators U+001C..U+001F, which
  Python's ``str.isspace`` counts as white space and Java's ``(?U)\\s`` does not;
* word characters are ``[\\p{L}\\p{N}_]`` (Unicode letters, numbers, underscore).
"""

from __future__ import annotations

import re

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)[\s\x1c-\x1f]+"
EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Entities that profile cleaning decodes, in the order applied (ampersand first).
BASIC_ENTITIES = (
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
)

# Characters that survive cleaning besides letters, digits, underscore and white space.
CLEAN_KEEP_PUNCT = r"\-.,@:/()&"



def strip_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col, EDGE_WS, "")


def squash_ws(col: Column) -> Column:
    """Collapse every white-space run to one space and trim both ends."""
    return strip_ws(F.regexp_replace(col, WS_RUN, " "))


def squish(col: Column) -> Column:
    """Collapse and trim white space; blank or NULL gives NULL."""
    return F.nullif(squash_ws(col), F.lit(""))


def strip_tags(col: Column, replacement: str = "") -> Column:
    return F.regexp_replace(col, r"<[^>]+>", replacement)


def decode_basic_entities(col: Column) -> Column:
    for entity, char in BASIC_ENTITIES:
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def clean_text(col: Column, keep_extra: str = "") -> Column:
    """Profile cleaning: strip tags, decode basic entities, squash white space,
    then delete every character that is not a letter, digit, underscore, white
    space or one of ``- . , @ : / ( ) &``.  NULL gives ``''``.

    ``keep_extra`` lists further characters to keep (``+`` for phones and e-mail
    addresses, ``$`` for amounts) when the repaired behaviour is asked for.
    """
    out = strip_tags(F.coalesce(col, F.lit("")))
    out = decode_basic_entities(out)
    out = squash_ws(out)
    keep = CLEAN_KEEP_PUNCT + "".join("\\" + c for c in keep_extra)
    return F.regexp_replace(out, r"(?U)[^\p{L}\p{N}_\s\x1c-\x1f" + keep + "]", "")


def first_integer(col: Column) -> Column:
    """Remove commas and white space, then read the first digit run as a long."""
    compact = F.regexp_replace(col, r"(?U)[,\s\x1c-\x1f]", "")
    digits = F.regexp_extract(compact, r"(\d+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")



def contains_any(col: Column, words: Sequence[str]) -> Column:
    """True when ``col`` contains any of ``words`` (plain substrings, case as given).

    One alternation of quoted literals instead of a chain of ``contains`` calls:
    the same test, with a far smaller expression tree to build and plan.
    """
    if not words:
        return F.lit(False)
    alternation = "|".join(re.escape(w) for w in words)
    return F.regexp_like(col, F.lit("(?:" + alternation + ")"))


def digit_count(col: Column) -> Column:
    return F.length(F.regexp_replace(col, r"[^0-9]", ""))


@dataclass(frozen=True)
class Rule:
    """One extraction pattern of a cascade.

    ``every`` tries all matches of the pattern before the next rule; otherwise only
    the first match is considered.  ``clean`` maps a raw capture to a candidate
    value and ``valid`` decides whether the candidate is accepted.
    """

    pattern: str
    group: int = 1
    every: bool = True
    clean: Callable[[Column], Column] | None = None
    valid: Callable[[Column], Column] | None = None
    guard: str | None = None


def _candidates(text: Column, rule: Rule) -> Column:
    if rule.every:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    else:
        # Only the first match counts: find just that one (a group that matched
        # nothing reads as no match; every pattern here captures at least one
        # character when it matches).
        first = F.nullif(F.regexp_extract(text, rule.pattern, rule.group), F.lit(""))
        matches = F.when(first.isNotNull(), F.array(first)).otherwise(F.array().cast("array<string>"))
    if rule.clean is not None:
        matches = F.transform(matches, rule.clean)
    if rule.valid is not None:
        matches = F.filter(matches, rule.valid)
    return matches


def apply_rule(text: Column, rule: Rule) -> Column:
    """First accepted candidate of one rule, or NULL.

    ``guard`` names a literal the pattern cannot match without (compared in
    lower case); texts without it skip the regular expression entirely, which
    keeps patterns with unbounded look-ahead from scanning pages they cannot
    match.
    """
    value = F.get(_candidates(text, rule), 0)
    if rule.guard is not None:
        value = F.when(F.contains(F.lower(text), F.lit(rule.guard.lower())), value)
    return value


def cascade(text: Column, rules: Sequence[Rule], default: str | None = "") -> Column:
    """First accepted candidate of the first rule that yields one.

    ``coalesce`` stops evaluating at the first non-NULL rule, so later patterns
    are only run on rows that need them.
    """
    parts = [apply_rule(text, rule) for rule in rules]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)
