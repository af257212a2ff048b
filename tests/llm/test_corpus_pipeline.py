from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").repartition(4)
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns
        docs = corpus_pipeline.written(after, "test-stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert corpus_pipeline.encode(spark, docs, odd_dir).filter("size(ids) > 0").count() > 0


def test_one_of_each_class_stays(spark, make_docs):
    near, other = prose(1, 60), " ".join(prose(2, 60))
    rows = [(7, " ".join(near)), (3, " ".join([*near, "end"])), (None, " ".join(near)), (3, " ".join([*near, "end"]))]
    rows += [(None, other), (None, other), (9, "alone"), (10, None), (11, "")]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, make_docs(rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in left.select("doc_id", "text").collect()) == sorted(
        [(3, rows[1][1]), (0, other), (9, "alone"), (10, None), (11, "")], key=lambda r: r[0]
    )


def test_extra_columns_keep_their_values(spark, odd_dir):
    names = ["quality", "kept", "row_key", "class_row", "copies", "col", "count", "doc", "size", "__key"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.select("*", *(F.lit(f"given {n}").alias(n) for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), "test-clash")
    assert [tuple(r) for r in docs.select(names).distinct().collect()] == [tuple(f"given {n}" for n in names)]
