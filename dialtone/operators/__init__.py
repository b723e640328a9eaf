"""Reusable table operators: joins, grouped metrics, rankings and more."""

from dialtone.operators.joins import agent_columns, attach_agents, join_agents
from dialtone.operators.ranking import asc, best_per_group, desc, top_k, top_n_per_group

__all__ = [
    "agent_columns",
    "asc",
    "attach_agents",
    "best_per_group",
    "desc",
    "join_agents",
    "top_k",
    "top_n_per_group",
]
