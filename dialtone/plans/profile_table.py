"""The agent profile table, updated in place by uploads.

Spark cannot overwrite a folder it is reading, and an overwrite that dies
halfway leaves no table at all. The table is therefore kept as whole
snapshots, each in a new uniquely named folder, next to a commit log with one
entry (version and folder) per finished snapshot. An upload reads the newest
committed snapshot, merges its accepted lines and writes the result as a new
snapshot; only then is it logged. A write that dies leaves an unlogged folder
that readers never see. Nothing is ever overwritten or removed.

Each row remembers the change applied to it (``last_change_id`` and
``last_changed_at``); a line only replaces a row when it is newer by
``changed_at`` then ``change_id``, so uploads applied late, twice or in pieces
give the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dialtone.plans.profiles import PROFILE_COLUMNS, latest_changes, split_upload

TABLE_COLUMNS = [*PROFILE_COLUMNS, "last_change_id", "last_changed_at"]


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def _committed(spark: SparkSession, root: str):
    """``(version, folder)`` of the newest committed snapshot, or None."""
    try:
        log = spark.read.option("recursiveFileLookup", "true").parquet(_log(root))
    except AnalysisException:
        return None
    return log.orderBy(F.col("version").desc(), F.col("folder").desc()).select("version", "folder").first()


def committed_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version, or None for a table not created yet."""
    newest = _committed(spark, root)
    return None if newest is None else newest.version


def _commit(spark: SparkSession, root: str, df: DataFrame, version: int) -> None:
    tag = uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/snapshot-{tag}"
    df.select(*TABLE_COLUMNS).write.mode("errorifexists").parquet(folder)
    spark.createDataFrame([(version, folder)], "version int, folder string").write.mode("errorifexists").parquet(
        f"{_log(root)}/entry-{version:012d}-{tag}"
    )


def create_table(spark: SparkSession, root: str, profiles: DataFrame) -> None:
    """Start a table from plain profile rows (version 0)."""
    start = profiles.select(
        *PROFILE_COLUMNS,
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(None).cast("timestamp").alias("last_changed_at"),
    )
    _commit(spark, root, start, 0)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot of the table."""
    newest = _committed(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no profile table at {root}")
    return spark.read.parquet(newest.folder)


def apply_upload(spark: SparkSession, root: str, updates: DataFrame, quarantine: str) -> int:
    """Merge an upload's accepted lines into the table; quarantine the rest.

    Returns the new version. Rejected lines go to ``quarantine`` with their
    reason, each once, however often an upload is applied.
    """
    version = committed_version(spark, root)
    table = current_table(spark, root)
    accepted, rejected = split_upload(updates)
    try:
        rejected = rejected.join(spark.read.parquet(quarantine).select("change_id"), "change_id", "left_anti")
    except AnalysisException:
        pass  # nothing is in quarantine yet
    rejected.write.mode("append").parquet(quarantine)
    applied = (
        table.where(F.col("last_change_id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("last_changed_at", "last_change_id")).alias("_applied"))
    )
    winners = latest_changes(accepted).join(applied, "id", "left")
    newer = winners.where(
        F.col("_applied").isNull() | (F.struct("last_changed_at", "last_change_id") > F.col("_applied"))
    ).select(*TABLE_COLUMNS)
    kept = table.join(newer.select("id"), "id", "left_anti").select(*TABLE_COLUMNS)
    # The new version is computed from the old one; write it before logging it.
    _commit(spark, root, kept.unionByName(newer), version + 1)
    return version + 1
