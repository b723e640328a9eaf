"""Chance that a call ends in a sale, from what is known before it is placed.

Inputs are the agent, the called country and the UTC hour and weekday of the
call; duration, arrival time and outcome are never features. A logistic
regression (Spark MLlib, trained distributedly) has a hashed feature for each
country, hour, weekday, and country with hour. Agents are too many for that:
an agent counts by the smoothed log-odds of success in its training calls, or
the overall rate where it has none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.time import hour_of_day_utc, unix_day
from dialtone.plans.calls import SUCCESS, distinct_calls
from dialtone.session import scratch_path
from dialtone.sources.tables import load_table

# Inputs known before a call is placed; texts are categories.
FEATURES = ["agent", "country", "hour", "weekday", "country_hour"]
PRIOR_WEIGHT = 20.0
DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def call_inputs(calls: DataFrame) -> DataFrame:
    """One row per call with its label and categorical inputs."""
    rows = distinct_calls(calls, "caller_id", "called_at", "country", "outcome")
    hour = hour_of_day_utc("called_at")
    return rows.select(
        "call_id",
        "called_at",
        "caller_id",
        F.coalesce("country", F.lit("")).alias("country"),
        hour.cast("string").alias("hour"),
        F.pmod(unix_day("called_at") + F.lit(3), F.lit(7)).cast("string").alias("weekday"),
        F.concat_ws("|", F.coalesce("country", F.lit("")), hour.cast("string")).alias("country_hour"),
        (F.col("outcome") == SUCCESS).cast("double").alias("label"),
    )


def _log_odds(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def agent_log_odds(train: DataFrame, prior: float) -> DataFrame:
    """``caller_id, agent``: success log-odds by agent, with ``PRIOR_WEIGHT`` calls at the overall rate added."""
    rate = (F.sum("label") + F.lit(prior * PRIOR_WEIGHT)) / (F.count(F.lit(1)) + F.lit(PRIOR_WEIGHT))
    return train.groupBy("caller_id").agg(_log_odds(rate).alias("agent"))


def call_success_scores(calls: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """``call_id, p_success`` for every call from ``cutoff`` on, trained on earlier calls."""
    spark = calls.sparkSession
    # Training reads the calls many times, so copies are dropped once.
    path = scratch_path(spark, "distinct-calls")
    call_inputs(calls).write.parquet(path)
    rows = spark.read.parquet(path)
    train = rows.where(F.col("called_at") < F.lit(cutoff))
    prior = train.agg(F.avg("label")).first()[0]
    agents = agent_log_odds(train, prior)
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << 12)

    def with_features(some: DataFrame) -> DataFrame:
        known = some.join(agents, "caller_id", "left")
        return hasher.transform(known.withColumn("agent", F.coalesce("agent", _log_odds(F.lit(prior)))))

    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001).fit(
        with_features(train)
    )
    scored = model.transform(with_features(rows.where(F.col("called_at") >= F.lit(cutoff))))
    return scored.select("call_id", vector_to_array("probability")[1].alias("p_success"))


def call_success_model_at(spark: SparkSession, folder: str) -> DataFrame:
    return call_success_scores(load_table(spark, folder, "call_log"))
