"""Greedy acceptance on several keys: equal to the serial rule, whatever the partitioning."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagemill.operators.unique_keys import RoundCapExceeded, accept_unique

KEYS = ("url", "domain", "phone")


def serial_rule(rows, blank_never_collides=()):
    """The rule as a plain loop over rows already in order."""
    taken = {k: set() for k in KEYS}
    out = []
    for row in rows:
        vals = {k: (None if (row[k] is None or (k in blank_never_collides and row[k] == "")) else row[k]) for k in KEYS}
        if any(v is not None and v in taken[k] for k, v in vals.items()):
            continue
        for k, v in vals.items():
            if v is not None:
                taken[k].add(v)
        out.append(row["i"])
    return sorted(out)


def _frame(spark, rows, partitions=3):
    df = spark.createDataFrame(
        [(r["i"], r["url"], r["domain"], r["phone"]) for r in rows], "i long, url string, domain string, phone string"
    )
    return df.repartition(partitions)


def _accepted(spark, rows, partitions=3, **kw):
    out = accept_unique(_frame(spark, rows, partitions), KEYS, ["i"], **kw)
    return sorted(r["i"] for r in out.collect())


def test_rejected_rows_reserve_nothing(spark):
    rows = [
        {"i": 1, "url": "u1", "domain": "d1", "phone": "p1"},
        {"i": 2, "url": "u2", "domain": "d1", "phone": "p2"},
        {"i": 3, "url": "u3", "domain": "d2", "phone": "p2"},
    ]
    assert _accepted(spark, rows) == [1, 3]


def test_long_chain_alternates(spark):
    # row k shares a domain with row k-1 (odd k) or a phone with row k-1 (even k)
    rows = []
    for k in range(1, 12):
        rows.append({"i": k, "url": f"u{k}", "domain": f"d{(k + 1) // 2}", "phone": f"p{k // 2}"})
    assert _accepted(spark, rows) == serial_rule(rows)


def test_empty_phone_is_an_ordinary_value_unless_repaired(spark):
    rows = [{"i": k, "url": f"u{k}", "domain": f"d{k}", "phone": ""} for k in range(1, 6)]
    assert _accepted(spark, rows) == [1]
    assert _accepted(spark, rows, blank_never_collides=("phone",)) == [1, 2, 3, 4, 5]


def test_a_key_that_a_third_of_all_rows_hold(spark):
    # a third of the rows share one phone, others share domains in chains
    rows = []
    for k in range(1, 31):
        rows.append({"i": k, "url": f"u{k % 25}", "domain": f"d{k // 2}", "phone": "" if k % 3 == 0 else f"p{k}"})
    assert _accepted(spark, rows) == serial_rule(rows)


def test_round_cap_raises_instead_of_partial_answer(spark):
    rows = []
    for k in range(1, 12):
        rows.append({"i": k, "url": f"u{k}", "domain": f"d{(k + 1) // 2}", "phone": f"p{k // 2}"})
    with pytest.raises(RoundCapExceeded):
        accept_unique(_frame(spark, rows), KEYS, ["i"], max_rounds=1)


def test_empty_input(spark):
    assert _accepted(spark, []) == []


row_strategy = st.fixed_dictionaries(
    {
        "url": st.sampled_from(["u1", "u2", "u3", "u4", "u5", "u6"]),
        "domain": st.sampled_from(["d1", "d2", "d3", "d4"]),
        "phone": st.sampled_from(["", "p1", "p2", "p3", None]),
    }
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_matches_serial_rule_for_any_partitioning(spark, raw_rows, partitions):
    rows = [dict(r, i=i) for i, r in enumerate(raw_rows)]
    assert _accepted(spark, rows, partitions) == serial_rule(rows)
    assert _accepted(spark, rows, partitions, blank_never_collides=("phone",)) == serial_rule(rows, ("phone",))
