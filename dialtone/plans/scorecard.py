"""One line per agent: call counters, profile, success rate and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.functions.rates import row_rate
from dialtone.operators.ranking import asc
from dialtone.sources.tables import load_tables


def first_row_per_id(df: DataFrame) -> DataFrame:
    """For ids with several rows, the row that sorts first by all its columns (NULL last)."""
    w = Window.partitionBy("id").orderBy(*[asc(c) for c in df.columns])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def agent_sales(lines: DataFrame) -> DataFrame:
    """Per agent: deal lines, units and distinct companies sold to."""
    per_company = lines.groupBy("caller_id", "company").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")
    )
    return per_company.groupBy(F.col("caller_id").alias("id")).agg(
        F.sum("n").alias("deal_lines"), F.sum("q").alias("units"), F.count("company").alias("companies")
    )


def agent_scorecard(activity: DataFrame, profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per agent id of activity or profiles, with what the agent sold."""
    act = first_row_per_id(activity.select("id", "area", "calls_made", "calls_successful"))
    prof = first_row_per_id(profiles.select("id", "name", "address", "sales_amount")).drop("address")
    agents = act.join(prof, "id", "full")
    card = agents.join(agent_sales(lines), "id", "left")
    return card.select(
        "id",
        "area",
        "name",
        "calls_made",
        "calls_successful",
        row_rate("calls_successful", "calls_made").alias("success_rate"),
        "sales_amount",
        F.coalesce("deal_lines", F.lit(0)).cast("bigint").alias("deal_lines"),
        "units",
        F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
    )


def agent_scorecard_at(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, "agent_activity", "agent_profiles", "deal_lines")
    return agent_scorecard(t["agent_activity"], t["agent_profiles"], t["deal_lines"])
