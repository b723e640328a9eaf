"""Dealing rows into tasks by their number.

Narrow rows take little room in a shuffle but far more once they are sorted or
hashed, so tasks cut by size on disk may hold tens of millions of them. Here a
task gets a bounded number of rows, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks hold about ``ROWS_PER_TASK`` rows each; counts the rows, which Parquet files state."""
    rows = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
