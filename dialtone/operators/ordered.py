"""Previous and next rows in time order per key, without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; the agent holding a tenth of all calls would make that task a tenth
of the job. Here the window is partitioned by ``(key, bucket)``, where the
bucket is a coarse time slice (a UTC day). Only the first (or last) row of a
bucket needs a neighbour from another bucket, and that comes from a small
per-bucket table: one row per key and non-empty bucket, with its last (or
first) value, windowed over the buckets of the key.

Rows are ordered by ``order``, which must be consistent with ``bucket``
(every row of an earlier bucket sorts before every row of a later one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_previous(
    df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``."""
    w_in = Window.partitionBy(key, bucket).orderBy(*_cols(order))
    local = df.withColumn(out, F.lag(value).over(w_in)).withColumn(
        "_first_in_bucket", F.lag(F.lit(1)).over(w_in).isNull()
    )
    last = df.groupBy(key, bucket).agg(F.max_by(value, F.struct(*_cols(order))).alias("_bucket_last"))
    carry = last.select(
        key, bucket, F.lag("_bucket_last").over(Window.partitionBy(key).orderBy(bucket)).alias("_carry")
    )
    joined = local.join(carry, [key, bucket], "inner")
    return joined.withColumn(
        out, F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col(out))
    ).drop("_first_in_bucket", "_carry")


def with_next(df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``order``."""
    w_in = Window.partitionBy(key, bucket).orderBy(*_cols(order))
    local = df.withColumn(out, F.lead(value).over(w_in)).withColumn(
        "_last_in_bucket", F.lead(F.lit(1)).over(w_in).isNull()
    )
    first = df.groupBy(key, bucket).agg(F.min_by(value, F.struct(*_cols(order))).alias("_bucket_first"))
    carry = first.select(
        key, bucket, F.lead("_bucket_first").over(Window.partitionBy(key).orderBy(bucket)).alias("_carry")
    )
    joined = local.join(carry, [key, bucket], "inner")
    return joined.withColumn(
        out, F.when(F.col("_last_in_bucket"), F.col("_carry")).otherwise(F.col(out))
    ).drop("_last_in_bucket", "_carry")


def running_max_across_buckets(
    df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` at or before each row of its key."""
    w_in = Window.partitionBy(key, bucket).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumn(out, F.max(value).over(w_in))
    per_bucket = df.groupBy(key, bucket).agg(F.max(value).alias("_bucket_max"))
    carry = per_bucket.select(
        key,
        bucket,
        F.max("_bucket_max")
        .over(Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = local.join(carry, [key, bucket], "inner")
    return joined.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_carry")


def running_totals(df: DataFrame, key: str, bucket: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its sum up to the row, over all rows of the same ``key`` (NULL is one)."""
    w_in = Window.partitionBy(key, bucket).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumns({v: F.sum(v).over(w_in) for v in values})
    per_bucket = df.groupBy(F.col(key).alias("_key"), F.col(bucket).alias("_bucket")).agg(
        *(F.sum(v).alias(f"_{v}") for v in values)
    )
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumns({f"_{v}": F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)) for v in values})
    joined = local.join(carry, F.col(key).eqNullSafe(F.col("_key")) & (F.col(bucket) == F.col("_bucket")))
    return joined.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*df.columns)
