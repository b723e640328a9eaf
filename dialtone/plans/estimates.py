"""Estimates, samples and heavy hitters over deal lines.

Distinct counts are exact, in two aggregation levels; quantiles come from
Spark's streaming quantile summaries, and samples from independent per-row draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators.distinct import distinct_counts
from dialtone.sources.tables import load_table


def distinct_companies_approx(lines: DataFrame) -> DataFrame:
    """Per buyer country: lines and the number of distinct companies."""
    return distinct_counts(lines, "country", ["company"], "companies")


def agent_reach_approx(lines: DataFrame) -> DataFrame:
    """Per agent: lines and the number of distinct contact persons."""
    return distinct_counts(lines, "caller_id", ["company", "recipient"], "recipients")


def quantity_quantiles_approx(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: lines with a quantity, approximate median and 90th percentile.

    A rank error of at most 1/``accuracy`` of the group size.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    return (
        lines.where(F.col("quantity").isNotNull())
        .groupBy("product_sold")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("product_sold", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def heavy_hitter_companies(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies with at least ``share`` of all deal lines, with their line counts.

    Counting per company is a partially aggregated group-by (one row per task
    and company before the shuffle), so the counts are exact; the total is a
    one-value subquery.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = (
        lines.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("est_lines"))
    )
    return counts.where(F.col("est_lines") >= total * F.lit(share))


def sample_by_country(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each line kept independently with probability ``fraction``.

    Every country's lines are drawn alike, so each country is sampled at the
    same rate. A line is drawn by a hash of the seed and its place in its file,
    so a fixed seed gives the same sample however the files are split among
    tasks. ``lines`` must come straight from files.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    buckets = 1_000_000_000
    return lines.where(F.pmod(draw, F.lit(buckets)) < int(fraction * buckets))


def distinct_companies_approx_at(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_companies_approx(load_table(spark, folder, "deal_lines"))


def agent_reach_approx_at(spark: SparkSession, folder: str) -> DataFrame:
    return agent_reach_approx(load_table(spark, folder, "deal_lines"))


def quantity_quantiles_approx_at(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_quantiles_approx(load_table(spark, folder, "deal_lines"))


def heavy_hitter_companies_approx_at(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_companies(load_table(spark, folder, "deal_lines"))


def deal_lines_sample_by_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return sample_by_country(load_table(spark, folder, "deal_lines"))
