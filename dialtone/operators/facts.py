"""Per-agent line facts: deal lines reduced before they meet the agent tables.

Joining every deal line to its agent and then aggregating moves every line
through a shuffle keyed by the agent, and one agent holds a tenth of all lines.
Every sales report only needs, per agent and report dimension, how many lines
there were and how many units they carried. Aggregating that first is a
map-side partial aggregate (one row per task and key), so the hot agent costs a
handful of rows, and the join that follows multiplies the counts exactly as the
line-level join would:

    sum over joined lines of v(agent)  ==  sum over facts of lines * v(agent)

The streaming jobs keep the same facts in Spark's state store and finish with
the same functions as the batch reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "caller_id"


def line_facts(lines: DataFrame, dims: Sequence[str], units: bool = False) -> DataFrame:
    """``caller_id, *dims, lines[, units]`` with ``lines`` a row count (copies count).

    ``units`` sums ``quantity`` skipping NULLs; NULL when all are NULL.
    """
    aggs = [F.count(F.lit(1)).alias("lines")]
    if units:
        aggs.append(F.sum("quantity").alias("units"))
    return lines.groupBy(KEY, *dims).agg(*aggs)
