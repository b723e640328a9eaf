"""Joins between agents and their deal lines.

All joins are inner equi-joins without hints. Spark decides the strategy from
the measured size of each side: with AQE a side below the broadcast threshold
is broadcast, anything larger is sort-merge joined, and skewed partitions are
split. The sales reports never join raw deal lines to agents: they first reduce
the lines to one row per agent and dimension (``dialtone.operators.facts``),
so the agent holding a tenth of all lines costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_agents(activity: DataFrame, profiles: DataFrame, how: str = "inner") -> DataFrame:
    """Activity and profile rows with equal ``id``; duplicate ids multiply.

    The key appears once, first; then the activity columns, then the profile
    columns.
    """
    return activity.join(profiles, on="id", how=how)


def agent_columns(agents: DataFrame, *columns: str, key: str = "caller_id") -> DataFrame:
    """The agent id renamed to ``key`` with the given columns, ready to join lines."""
    return agents.select(F.col("id").alias(key), *columns)


def attach_agents(facts: DataFrame, agents: DataFrame, *columns: str, key: str = "caller_id") -> DataFrame:
    """Inner many-to-one join of per-agent facts to agent rows on ``key = id``.

    A fact whose agent has two rows appears twice; facts of unknown agents drop.
    """
    return facts.join(agent_columns(agents, *columns, key=key), on=key, how="inner")
