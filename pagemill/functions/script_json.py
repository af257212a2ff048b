"""Read the JSON data that page scripts carry between their code.

Runs inside Spark tasks on Arrow batches, see ``pagemill.operators.structure``.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa

_OPENING = re.compile(r"[\[{]")


def json_values(script: str):
    """Every JSON object and array of a script that lies in no other, in order.

    Code between them is skipped.  Where a bracket opens something that isn't JSON, such
    as a function body or an object literal, the data inside it is still found.
    """
    # Objects become the list of their values, so that repeated keys lose none.
    decoder = json.JSONDecoder(strict=False, object_pairs_hook=lambda pairs: [value for _, value in pairs])
    opening = _OPENING.search(script)
    while opening:
        try:
            value, end = decoder.raw_decode(script, opening.start())
            yield value
        except (ValueError, RecursionError):
            end = opening.end()
        opening = _OPENING.search(script, end)


def json_strings(script: str) -> list[str]:
    """The string values (not the keys) of a script's JSON data, at any depth, in order."""
    found = []
    rest = list(json_values(script))[::-1]
    while rest:
        value = rest.pop()
        if isinstance(value, list):
            rest.extend(reversed(value))
        elif isinstance(value, str):
            # Half of a surrogate pair can't be stored as UTF-8.
            found.append(value.encode("utf-8", "replace").decode("utf-8"))
    return found


def strings_batch(scripts: pa.Array) -> pa.Array:
    """Arrow batch of each page's scripts -> Arrow batch of the strings in their JSON data."""
    pages = scripts.to_pylist()
    return pa.array([[s for script in page or () for s in json_strings(script)] for page in pages], pa.list_(pa.string()))
