"""Session settings and the shared working folder.

The caller owns the session: nothing here changes ANSI mode or any other
setting of an existing session. ``recommended_conf`` lists the settings that
suit these jobs on a large cluster; ``build_session`` applies them to a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for a cluster reading tens of terabytes. AQE re-plans joins at run
# time (broadcast only when the measured side is small, otherwise sort-merge
# with skewed partitions split), and coalesces the many initial shuffle
# partitions down to ~256 MiB each.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def recommended_conf(**overrides: str) -> dict[str, str]:
    """The recommended settings, with ``overrides`` applied on top."""
    conf = dict(RECOMMENDED_CONF)
    conf.update(overrides)
    return conf


def build_session(master: str | None = None, app_name: str = "dialtone", **overrides: str) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(**overrides).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder that jobs may write scratch tables to.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). A job never falls back to a machine-local folder: without a
    configured folder this raises.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/dialtone/{name}-{uuid.uuid4().hex[:12]}"
