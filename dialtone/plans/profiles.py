"""Profile update uploads: typing, validation, merge and history.

People type the uploads, so every field arrives as text. A line is accepted
when its agent id parses and its amount is blank or parses; rejected lines go
to quarantine with a reason. Accepted lines carry a whole new profile. The
latest change per agent wins (``changed_at``, then ``change_id``), whatever
order the lines were uploaded in, so applying an upload twice, or in pieces,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.parsing import is_blank, parse_amount, parse_id
from dialtone.functions.time import time_bucket
from dialtone.operators.ordered import with_next
from dialtone.session import scratch_path
from dialtone.sources.tables import load_tables

PROFILE_COLUMNS = ["id", "name", "address", "sales_amount"]


def profile_updates_typed(updates: DataFrame) -> DataFrame:
    """The upload with ``id`` and ``sales_amount`` typed; values that do not parse become NULL."""
    return updates.select(
        "change_id",
        parse_id("id").alias("id"),
        "name",
        "address",
        parse_amount("sales_amount").alias("sales_amount"),
        "changed_at",
        "uploaded_at",
    )


def rejection_reason(id_text="id", amount_text="sales_amount") -> Column:
    """``bad_id``, ``bad_amount`` or NULL for an acceptable line."""
    id_text = F.col(id_text) if isinstance(id_text, str) else id_text
    amount_text = F.col(amount_text) if isinstance(amount_text, str) else amount_text
    return F.when(is_blank(id_text) | parse_id(id_text).isNull(), F.lit("bad_id")).when(
        ~is_blank(amount_text) & parse_amount(amount_text).isNull(), F.lit("bad_amount")
    )


def profile_upload_quarantine(updates: DataFrame) -> DataFrame:
    """Per upload line: accepted or not, and the reason for a rejection."""
    reason = rejection_reason()
    return updates.select("change_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def split_upload(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted typed lines, rejected original lines with a reason)``."""
    marked = updates.withColumn("reason", rejection_reason())
    accepted = profile_updates_typed(marked.where(F.col("reason").isNull()).drop("reason"))
    rejected = marked.where(F.col("reason").isNotNull())
    return accepted, rejected


def write_upload(spark: SparkSession, updates: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted lines as typed rows and rejected lines with their reason.

    Returns the status of every line, read back from what was written, so
    accepted plus rejected lines account for the whole upload.
    """
    accepted, rejected = split_upload(updates)
    accepted.write.mode("overwrite").parquet(accepted_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    ok = spark.read.parquet(accepted_path).select(
        "change_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.parquet(quarantine_path).select("change_id", F.lit(False).alias("accepted"), "reason")
    return ok.unionByName(bad)


def accepted_changes(updates: DataFrame) -> DataFrame:
    return split_upload(updates)[0]


def latest_changes(accepted: DataFrame) -> DataFrame:
    """The winning accepted line per id: latest ``changed_at``, then largest ``change_id``.

    A max over a struct is an ordinary (partially aggregated) aggregate, so an
    agent with many changes costs one row per map task.
    """
    top = accepted.groupBy("id").agg(
        F.max(F.struct("changed_at", "change_id", "name", "address", "sales_amount")).alias("w")
    )
    return top.select(
        "id",
        F.col("w.name").alias("name"),
        F.col("w.address").alias("address"),
        F.col("w.sales_amount").alias("sales_amount"),
        F.col("w.change_id").alias("last_change_id"),
        F.col("w.changed_at").alias("last_changed_at"),
    )


def merge_profiles(profiles: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace every profile row of a changed id by its winner; insert new ids.

    Rows of ids without a change stay exactly as they were, copies included.
    """
    untouched = profiles.join(winners.select("id"), "id", "left_anti").select(
        *PROFILE_COLUMNS, F.lit(None).cast("bigint").alias("last_change_id")
    )
    return untouched.unionByName(winners.select(*PROFILE_COLUMNS, "last_change_id"))


def profile_upsert(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """The profile table after applying the accepted lines of an upload."""
    return merge_profiles(profiles, latest_changes(accepted_changes(updates)))


def profile_history(updates: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Every accepted change as a version valid until the agent's next change.

    Versions are ordered by ``changed_at`` then ``change_id``; late uploads
    take their place by ``changed_at``. The next change is found per agent and
    time bucket (a UTC day by default), so an agent with many changes does not
    fill one task.
    """
    accepted = accepted_changes(updates).withColumn("_day", time_bucket("changed_at", bucket_hours))
    versions = with_next(accepted, "id", "_day", ["changed_at", "change_id"], "changed_at", "valid_to")
    return versions.select(
        "id",
        "change_id",
        "name",
        "address",
        "sales_amount",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


# ------------------------------------------------------------ folder entry points


def profile_updates_typed_at(spark: SparkSession, folder: str) -> DataFrame:
    return profile_updates_typed(load_tables(spark, folder, "profile_updates")["profile_updates"])


def profile_upload_quarantine_at(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the upload, writing accepted and quarantined lines under the shared folder."""
    root = scratch_path(spark, "profile-upload")
    updates = load_tables(spark, folder, "profile_updates")["profile_updates"]
    return write_upload(spark, updates, f"{root}/accepted", f"{root}/quarantine")


def profile_upsert_at(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, "agent_profiles", "profile_updates")
    return profile_upsert(t["agent_profiles"], t["profile_updates"])


def profile_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return profile_history(load_tables(spark, folder, "profile_updates")["profile_updates"])
