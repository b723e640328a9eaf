"""Exact distinct counts that stay cheap on hot groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, group: str, values: Sequence[str], out: str) -> DataFrame:
    """Per ``group`` (NULL is one): ``lines`` and the number of distinct ``values``, as a double.

    Values with a NULL part are not counted. Rows are first reduced to one per
    group and value, each task doing so for its own rows, so a group that holds
    most rows is spread over its values.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in values])
    return (
        df.groupBy(group, *values)
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy(group)
        .agg(F.sum("lines").alias("lines"), F.count_if(present).cast("double").alias(out))
    )
