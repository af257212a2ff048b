"""Sinks: output folders, append logs, keyed appends and batched delivery.

Output folders live below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller passes a path; every job run takes
a fresh sub-folder, so a run never overwrites or deletes what another wrote.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.session import checkpoint_dir, ensure_checkpoint_dir

# Delivery code and senders run on executors; they travel by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("batch_hash", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("delivered", T.BooleanType()),
    ]
)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/pagemill/{job}/{uuid.uuid4().hex}"


def materialized(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Jobs that work in rounds start each round from such a table: a lost executor costs
    one round, and Spark plans with the table's true size.  (A checkpointed DataFrame keeps
    the size estimate of its plan, which grows with every join of every round.)
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob (driver-side listing of names only)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jvm_path)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isDirectory())


def append_json_log(df: DataFrame, path: str) -> None:
    """Append one JSON object per row; NULL fields are written as null."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def append_table(df: DataFrame, path: str) -> None:
    """Create the table at ``path`` when absent, else append to it; repeats are kept."""
    df.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a CSV copy of ``df`` that has a header row.

    Quotes inside values are doubled, so values with commas, quotes and line
    breaks read back unchanged with ``read_csv_export``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table written by ``export_csv``.

    CSV does not tell NULL from '' for strings: both read back as NULL unless the
    caller fills them (``fillna``) for columns that are never NULL.
    """
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def replace_table(df: DataFrame, path: str) -> bool:
    """Replace the table at ``path``; write nothing (and keep the old table) for an
    empty result.  Returns whether anything was written.

    The result is checkpointed first, so the emptiness test and the write do not
    compute it twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    done = df.checkpoint(eager=True)
    if done.isEmpty():
        return False
    done.write.mode("overwrite").parquet(path)
    return True


# ---------------------------------------------------------------- batched delivery


def _receipt(sender: Callable[[bytes], bool], chunk: list[str]) -> pa.RecordBatch:
    payload = ("\n".join(chunk) + "\n").encode("utf-8")
    digest = hashlib.sha256(payload).hexdigest()
    delivered = bool(sender(payload))
    return pa.RecordBatch.from_arrays(
        [pa.array([digest], pa.string()), pa.array([len(chunk)], pa.int64()), pa.array([delivered], pa.bool_())],
        names=["batch_hash", "n_rows", "delivered"],
    )


def _deliver_partitions(sender: Callable[[bytes], bool], batch_rows: int):
    """Per partition: cut the (sorted) rows into consecutive chunks of ``batch_rows``
    and send each as it fills, so memory holds one chunk at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[str] = []
        for batch in batches:
            for value in batch.column(0).to_pylist():
                chunk.append(value)
                if len(chunk) == batch_rows:
                    yield _receipt(sender, chunk)
                    chunk = []
        if chunk:
            yield _receipt(sender, chunk)

    return run


def deliver_batches(
    df: DataFrame,
    sender: Callable[[bytes], bool],
    batch_rows: int = 500,
    partitions: int | None = None,
) -> DataFrame:
    """Hand ``df`` to ``sender`` in batches of JSON lines; one receipt per batch.

    Each row becomes one JSON object (NULL fields written as null).  Lines are
    hash-partitioned on their own text and sorted within each partition, so a
    retried task rebuilds exactly the same batches (same bytes, same hash) and a
    receiver can drop repeats by hash.  The sender runs on executors; it must be
    picklable and return True when the batch was accepted.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    lines = df.select(
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("__line")
    )
    ordered = lines.repartition(n, "__line").sortWithinPartitions("__line")
    return ordered.mapInArrow(_deliver_partitions(sender, batch_rows), RECEIPT_SCHEMA)


class FolderSender:
    """A sender that stores each batch as ``<hash>.jsonl`` in a folder.

    The folder may be any file system pyarrow can open by URI (local, HDFS, S3);
    a repeated batch overwrites its own file, so retries leave one copy.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, payload: bytes) -> bool:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(base, recursive=True)
        name = hashlib.sha256(payload).hexdigest() + ".jsonl"
        with filesystem.open_output_stream(f"{base}/{name}") as out:
            out.write(payload)
        return True
