"""Spark session settings that suit page-sized rows, and checkpoint-folder lookup."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Pages are up to a few hundred KB each, so Arrow batches are kept small enough
# for a batch of raw markup plus its parsed element arrays to fit in task memory:
# at most this many pages, and at most this many bytes, per batch.
PAGE_BATCH_ROWS = 256
PAGE_BATCH_BYTES = 64 * 1024 * 1024


def build_session(
    app_name: str = "pagemill",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and page-sized batches."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(PAGE_BATCH_ROWS),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(PAGE_BATCH_BYTES),
        # Case mapping (lower/upper, used throughout name matching) through the
        # JVM instead of ICU: same Unicode mappings, without ICU's slow first-use
        # initialization in every executor.
        "spark.sql.icu.caseMappings.enabled": "false",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write below this folder.  On a
    cluster it must be set (to shared storage) and an unset folder is an error;
    only a local-mode session without one gets a fresh temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        value = tempfile.mkdtemp(prefix="pagemill-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` use the configured checkpoint folder."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder
