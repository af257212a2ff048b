"""Column helpers over the ``nodes`` array produced by ``structure_pages``.

Node ids are document-order positions, so containment is an id range and the
descendants of a node are one ``slice`` of the array.  All helpers are built-in
Spark expressions (higher-order functions), evaluated per page row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nodes(nodes: Column | None) -> Column:
    return F.col("nodes") if nodes is None else nodes


def first_of(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """First element of ``array`` passing ``predicate``; NULL when none does."""
    return F.get(F.filter(array, predicate), 0)


def has_class(node: Column, name: str) -> Column:
    """True when the element's class list holds ``name`` (CSS ``.name``)."""
    return F.array_contains(node["classes"], F.lit(name))


def has_classes(node: Column, *names: str) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & has_class(node, name)
    return cond


def attr(node: Column, key: str) -> Column:
    """Attribute value, NULL when the attribute is absent."""
    return F.try_element_at(node["attrs"], F.lit(key))


def attr_or_empty(node: Column, key: str) -> Column:
    return F.coalesce(attr(node, key), F.lit(""))


def is_tag(node: Column, tag: str) -> Column:
    return node["tag"] == F.lit(tag)


def under(node: Column, nodes: Column | None = None) -> Column:
    """Descendants of ``node`` in document order (one contiguous slice)."""
    return F.slice(_nodes(nodes), node["id"] + 2, node["end_id"] - node["id"])




def contains_node(outer: Column, inner: Column) -> Column:
    """True when ``inner`` lies inside ``outer`` (or is ``outer``)."""
    return (outer["id"] <= inner["id"]) & (inner["id"] <= outer["end_id"])


def strict_ancestor(outer: Column, inner: Column) -> Column:
    return (outer["id"] < inner["id"]) & (inner["id"] <= outer["end_id"])





def nearest_enclosing(candidates: Column, node: Column) -> Column:
    """Innermost element of ``candidates`` that contains ``node`` (NULL if none).

    ``candidates`` is a (small) pre-filtered node array in document order, so the
    last container found is the nearest one.
    """
    inside = F.filter(candidates, lambda c: contains_node(c, node))
    return F.try_element_at(inside, F.lit(-1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a bound variable.

    Expressions referenced inside a higher-order function's lambda are evaluated
    for every array element; the optimizer may also fold a column computed in an
    earlier projection back into such a lambda.  Binding the value as the single
    element of an array and transforming that array evaluates it exactly once.
    """
    return F.get(F.transform(F.array(value), body), 0)
