"""Which companies buy alike and which are best connected, from deal lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.spelling import one_spelling
from dialtone.operators.ranking import asc, desc, top_n_per_group
from dialtone.session import scratch_path
from dialtone.sources.tables import load_table


def cross_sell_offers(lines: DataFrame, offers: int = 5) -> DataFrame:
    """For each company the products it has not bought that go best with those it has.

    Two products are tied by the number of companies that bought both. Ties are
    counted from each company's basket, added up within tasks first, so what
    moves grows with the catalogue and never with pairs of companies. Baskets
    stay where they are from then on: scores are summed and ranked beside them.
    """
    # Small baskets make many scores: a fixed number of partitions keeps Spark from merging them by size.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    baskets = (
        lines.select(one_spelling("company").alias("company"), one_spelling("product_sold").alias("product"))
        .where("company is not null and product is not null")
        .distinct()
        .repartition(partitions, "company")
        .groupBy("company")
        .agg(F.collect_list("product").alias("basket"))
    )
    bought = baskets.select("company", "basket", F.explode("basket").alias("had"))
    ties = bought.select("had", F.explode("basket").alias("product")).groupBy("had", "product").agg(
        F.count(F.lit(1)).alias("tie")
    )
    scores = (
        bought.select("company", "had")
        .join(ties, "had")
        .groupBy("company", "product")
        .agg(F.sum("tie").alias("score"), F.bool_or(F.col("had") == F.col("product")).alias("is_bought"))
        .where("not is_bought")
    )
    best = top_n_per_group(scores, ["company"], [desc("score"), asc("product")], offers)
    return best.select("company", "rank", "product", "score")


def best_connected_companies(lines: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """Companies scored by how well they are connected through the agents they share.

    A company passes its score to its agents and gets back the sum of what they
    hold, ``damping`` of it; the rest is dealt out evenly. This is repeated until no
    score changes by more than ``tolerance`` of itself. Each round's scores are
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark = lines.sparkSession

    def saved(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    ties = lines.select("caller_id", one_spelling("company").alias("company")).where("company is not null").distinct()
    ties = saved(ties, "ties")
    scores = ties.groupBy("company").agg(F.count(F.lit(1)).alias("agents"))
    companies = scores.count()
    scores = scores.withColumn("score", F.lit(1.0) / F.lit(max(companies, 1)))
    change = 1.0
    while companies and change > tolerance:
        reach = ties.join(scores, "company").groupBy("caller_id").agg(F.sum("score").alias("reach"))
        pull = ties.join(reach, "caller_id").groupBy("company").agg(F.sum("reach").alias("pull"))
        pull = saved(scores.join(pull, "company"), "pull")
        total = pull.agg(F.sum("pull")).first()[0]
        new = F.lit((1 - damping) / companies) + F.col("pull") * F.lit(damping / total)
        change = pull.agg(F.max(F.abs(new / F.col("score") - 1))).first()[0]
        scores = pull.select("company", "agents", new.alias("score"))
    return scores


def cross_sell_offers_at(spark: SparkSession, folder: str) -> DataFrame:
    return cross_sell_offers(load_table(spark, folder, "deal_lines"))


def best_connected_companies_at(spark: SparkSession, folder: str) -> DataFrame:
    return best_connected_companies(load_table(spark, folder, "deal_lines"))
