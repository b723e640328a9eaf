"""Rankings with deterministic order.

Every ranking names its full order, so equal inputs give equal outputs on every
run. Rows are numbered with ``row_number``; the limit filter sits directly on
the window so that Spark plans a ``WindowGroupLimit``: each map task keeps only
its top ``n`` per group before the shuffle, which keeps the few large groups
(five departments, a handful of countries) cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(c) -> Column:
    """Descending, NULL last."""
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def asc(c) -> Column:
    """Ascending, NULL last."""
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a per-task top-k merged once)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``n`` rows per group, numbered from 1 in ``rank_col`` (an int)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def best_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one whole row per group, without a rank column."""
    return top_n_per_group(df, partition, order, 1, rank_col="_best_rank").drop("_best_rank")
