"""Greedy uniqueness on several keys at once.

Rows are offered in a fixed order; a row is accepted only when none of its keys
equals the same key of a row accepted before it.  A rejected row reserves
nothing, so the answer is the lexicographically-first maximal independent set of
the "shares a key" graph, not a per-key deduplication:

    (u1, d1, p1), (u2, d1, p2), (u3, d2, p2)  ->  rows 1 and 3

The serial rule is evaluated in parallel rounds (the greedy MIS scheme of
Blelloch, Fineman and Shun, SPAA 2012).  In each round a live row is accepted
when it is the first live row on every one of its keys: every earlier row that
shares one of its keys has already been decided, and none of those was accepted
(else this row would have been removed), so the serial rule accepts it too.
Every live row that shares a key with a newly accepted row comes later on that
key and is rejected.  The first live row is always accepted, so every round
makes progress; rows without conflicts are all accepted in the first round.

Rounds work on a small table of keys and order; the rows themselves are joined once,
at the end.  The first row per key is a plain aggregation, so a key that a third of all
rows hold is one row per task when it is shuffled.  Rejected rows leave by anti-joins on
the keys just taken, which adaptive execution broadcasts or splits by their true sizes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.sources.sinks import materialized

logger = logging.getLogger(__name__)


class RoundCapExceeded(RuntimeError):
    """Raised when the rounds did not settle every row within the cap."""


def accept_unique(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    blank_never_collides: Sequence[str] = (),
    max_rounds: int = 200,
) -> DataFrame:
    """Rows of ``rows`` accepted by the serial rule, in any physical order.

    ``order`` must be a total order (unique per row).  Keys named in
    ``blank_never_collides`` treat ``''`` (and NULL) as colliding with nothing;
    other keys compare ``''`` like any value and NULL never collides.
    Raises ``RoundCapExceeded`` rather than returning a partial answer.
    """
    names = [f"key{i}" for i in range(len(keys))]
    values = [F.nullif(F.col(k), F.lit("")) if k in blank_never_collides else F.col(k) for k in keys]
    place = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order]).alias("place")
    offered = materialized(rows.select(place, F.struct(*[F.col(c) for c in rows.columns]).alias("row"), *[
        v.alias(n) for v, n in zip(values, names, strict=True)
    ]), "offered-rows")
    live = offered.select("place", *names)
    held = sum((F.col(n).isNotNull().cast("int") for n in names), F.lit(0))
    # Rows without any key collide with nothing.
    accepted = [live.where(held == 0).select("place")]
    live = live.where(held > 0)
    for round_no in range(max_rounds):
        if live.isEmpty():
            logger.info("unique-key acceptance settled after %d rounds", round_no)
            break
        firsts = [
            live.where(F.col(n).isNotNull()).groupBy(n).agg(F.min(F.struct("place", *names)).alias("first")).select("first")
            for n in names
        ]
        first_on = reduce(DataFrame.union, firsts).groupBy("first").agg(F.count(F.lit(1)).alias("n_first"))
        taken = materialized(first_on.select("first.*", "n_first").where(F.col("n_first") == held), "taken-keys")
        accepted.append(taken.select("place"))
        for n in names:
            live = live.join(taken.where(F.col(n).isNotNull()).select(n), n, "left_anti")
        live = materialized(live.select("place", *names), "live-keys")
    else:
        if not live.isEmpty():
            raise RoundCapExceeded(f"rows still undecided after {max_rounds} rounds")
    return offered.join(reduce(DataFrame.union, accepted), "place", "left_semi").select("row.*")
