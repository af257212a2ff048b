from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)


@pytest.fixture
def make_docs(spark):
    """A documents table from (doc_id, text[, source]) tuples, over several partitions."""

    def make(rows):
        return spark.createDataFrame([(*r, None)[:3] for r in rows], DOCS).repartition(3)

    return make


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    import random

    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéio", k=rng.randint(2, 7))) for _ in range(n)]
