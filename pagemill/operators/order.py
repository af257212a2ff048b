"""Deterministic ordering and first-wins selection.

Spark rows have no order, so every "first one wins" rule carries an explicit,
sortable ``ord`` struct and picks its winner with ``min_by``.  ``min_by`` is
aggregated partially on the map side, so a hot key (one name on a third of all
pages) collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import ensure_checkpoint_dir


def page_order(source_file: Column) -> Column:
    """First run of ASCII digits in the file name as a number; 0 when there is none."""
    digits = F.regexp_extract(F.coalesce(source_file, F.lit("")), r"([0-9]+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def first_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (NULLs sort first).

    Returns the key columns (named as given) followed by ``columns`` of the
    winning row (all columns when omitted).
    """
    columns = list(columns) if columns is not None else list(df.columns)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"__k{i}" for i in range(len(key_cols))]
    ord_col = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    grouped = (
        df.select(*[k.alias(n) for k, n in zip(key_cols, key_names)], payload.alias("__row"), ord_col.alias("__ord"))
        .groupBy(*key_names)
        .agg(F.min_by("__row", "__ord").alias("__row"))
    )
    return grouped.select(*[F.col(f"__row.{c}").alias(c) for c in columns], *key_names).drop(*key_names)


def first_non_null_per_column(
    df: DataFrame,
    key: Column | str,
    order: Sequence[Column | str],
    columns: Sequence[str],
    key_name: str = "group_key",
) -> DataFrame:
    """Per key, each column independently takes its first non-NULL value by ``order``."""
    key_col = F.col(key) if isinstance(key, str) else key
    ord_col = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ord_col)).alias(c) for c in columns
    ]
    return df.groupBy(key_col.alias(key_name)).agg(*aggs)


def global_ordinals(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``ordinal``, each row's 1-based place in the order of ``order`` (NULLs first).

    One range-partitioned sort; partitions number their own rows and add the total of the
    partitions before them, so no task sees more than its own range.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order]
    # Written out, so that each row keeps its partition while it is counted and numbered.
    placed = df.orderBy(*keys).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")
    # One row per partition.
    offsets = F.broadcast(counts.select("__part", before.alias("__before")))
    here = F.row_number().over(Window.partitionBy("__part").orderBy(*keys))
    numbered = placed.withColumn("__here", here).join(offsets, "__part")
    return numbered.withColumn("ordinal", F.col("__before") + F.col("__here")).drop("__part", "__before", "__here")
