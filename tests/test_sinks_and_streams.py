"""Writers and streams: logs, archive, CSV round trip, batched delivery, run-by-run loaders."""

import glob
import hashlib
import json
import os

from pagemill import queries as jobs
from pagemill.plans import pages as PG
from pagemill.sources import sinks


def test_json_log_appends_without_dedup(spark, scratch_dir):
    df = spark.createDataFrame([(1, None), (2, "x")], "a long, b string")
    log = os.path.join(scratch_dir, "log")
    sinks.append_json_log(df, log)
    sinks.append_json_log(df, log)
    lines = [json.loads(x) for f in glob.glob(log + "/*.json") for x in open(f)]
    assert sorted((d["a"], d["b"]) for d in lines) == [(1, None), (1, None), (2, "x"), (2, "x")]


def test_archive_partitions_by_source_and_status(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "archive")
    pages = jobs._pages(spark, sf_small)
    PG.write_archive(pages, out)
    back = PG.read_archive(spark, out)
    assert back.count() == pages.count()
    assert os.path.isdir(os.path.join(out, "source=company_detail"))
    assert {r["status"] for r in back.collect()} <= {"ok", "blocked", "off_site"}


def _stream(spark, data_dir, name):
    return jobs._stream_table(spark, data_dir, name)
