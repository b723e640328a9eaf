"""Agents connected through the companies they sell to.

Agents who sell to the same (non-NULL) company belong together, and so does
whoever is linked to them by another company. Each company is named after its
agent with the smallest id. An agent is linked to the smallest name among its
companies, and so are its other companies' names: few different links remain,
however many companies an agent has. A component is named after its smallest
agent id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.operators.components import connected_components
from dialtone.operators.spread import tasks_for
from dialtone.session import scratch_path
from dialtone.sources.tables import load_table


def company_links(lines: DataFrame) -> DataFrame:
    """Distinct pairs ``node, near`` of agent ids that connect the same agents as the companies do."""
    tasks = tasks_for(lines)
    sales = lines.where(F.col("company").isNotNull()).select("caller_id", "company")
    # Dealt by both columns, so that an agent with a large share of all lines is spread over its companies.
    pairs = sales.repartition(tasks, "caller_id", "company").distinct()
    named = pairs.repartition(tasks, "company").select(
        "caller_id", F.min("caller_id").over(Window.partitionBy("company")).alias("name")
    )
    near = F.min("name").over(Window.partitionBy("caller_id"))
    return (
        named.repartition(tasks, "caller_id")
        .select("caller_id", "name", near.alias("near"))
        .select(F.explode(F.array("caller_id", "name")).alias("node"), "near")
        .distinct()
    )


def connected_agents(lines: DataFrame) -> DataFrame:
    """``caller_id, component, agents`` for every agent of ``lines``."""
    spark = lines.sparkSession
    path = scratch_path(spark, "company-links")
    company_links(lines).write.parquet(path)
    labels = connected_components(spark.read.schema("node long, near long").parquet(path))
    # Agents without a company are on their own.
    agents = lines.select("caller_id").distinct().join(labels, F.col("caller_id") == F.col("node"), "left")
    agents = agents.select("caller_id", F.coalesce("component", "caller_id").alias("component"))
    sizes = agents.groupBy("component").agg(F.count(F.lit(1)).alias("agents"))
    return agents.join(sizes, "component").select("caller_id", "component", "agents")


def agent_company_components_at(spark: SparkSession, folder: str) -> DataFrame:
    return connected_agents(load_table(spark, folder, "deal_lines"))
