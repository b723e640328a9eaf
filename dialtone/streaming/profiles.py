"""Profile uploads applied continuously.

Each landed upload file is validated as in ``dialtone.plans.profiles``:
rejected lines go to a quarantine sink, accepted lines feed a streaming
aggregation that keeps, per agent, the winning change (latest ``changed_at``,
then largest ``change_id``) in Spark's state store. A max is order-free and
idempotent, so a late line older than the applied change never wins, and a
replayed batch changes nothing. The current table merges the base profiles
with the newest winner of every changed agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtone.plans.profiles import merge_profiles, split_upload
from dialtone.schemas import PROFILE_UPDATES
from dialtone.streaming.changelog import change_writer, latest


def read_uploads(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PROFILE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_profile_upserts(
    spark: SparkSession,
    source: str,
    changes: str,
    quarantine: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the winner aggregation and the quarantine sink over landed uploads."""
    accepted, rejected = split_upload(read_uploads(spark, source, max_files_per_trigger))
    winners = accepted.groupBy("id").agg(
        F.max(F.struct("changed_at", "change_id", "name", "address", "sales_amount")).alias("w")
    ).select(
        "id",
        F.col("w.name").alias("name"),
        F.col("w.address").alias("address"),
        F.col("w.sales_amount").alias("sales_amount"),
        F.col("w.change_id").alias("last_change_id"),
    )
    applying = (
        winners.writeStream.outputMode("update")
        .foreachBatch(change_writer(changes))
        .option("checkpointLocation", f"{checkpoint_root}/winners")
        .trigger(availableNow=True)
        .start()
    )
    quarantining = (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine)
    )
    return [applying, quarantining]


def current_profiles(spark: SparkSession, base_profiles: DataFrame, changes: str) -> DataFrame:
    """The profile table with every change applied so far."""
    return merge_profiles(base_profiles, latest(spark, changes, ["id"]))
