"""Per-batch change folders: an idempotent sink for ``update``-mode streams.

In ``update`` mode a streaming aggregation emits, after every micro-batch, the
current value of each key that changed. ``write_changes`` stores those rows in
a folder named after the batch id, overwriting it: a batch replayed after a
restart rewrites its own folder instead of adding rows twice. ``latest`` reads
the newest value of every key, which is the aggregate over all input so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH}={batch_id}")


def change_writer(root: str):
    """A ``foreachBatch`` function writing each batch's rows to ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, root)

    return write


def latest(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all batch folders under ``root``."""
    changes = spark.read.parquet(root)
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
