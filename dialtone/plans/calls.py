"""Call-log analytics.

The telephony feed delivers every event at least once; redelivered events are
exact copies, so every query first keeps one event per ``call_id``. Only the
columns a query needs go through that de-duplication shuffle, which is keyed by
the (uniform) call id; per-agent aggregates that follow are partially
aggregated before their own shuffle, so the agent with a tenth of all calls
does not make one task large. Time buckets are UTC, independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.functions.time import (
    day_utc,
    hour_of_day_utc,
    hour_start_utc,
    seconds_between,
    time_bucket,
    week_start_utc,
)
from dialtone.operators.ordered import running_max_across_buckets, with_previous
from dialtone.sources.tables import load_tables

SUCCESS = "success"


def distinct_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """One event per ``call_id`` with the given columns (all columns by default).

    Redelivered events are exact copies, so the distinct rows of any column
    set that includes ``call_id`` are one row per call. ``distinct`` is a hash
    aggregate on those columns: copies already collapse in each map task.
    """
    cols = ["call_id", *[c for c in columns if c != "call_id"]] if columns else calls.columns
    return calls.select(*cols).distinct()


def _success() -> F.Column:
    return F.when(F.col("outcome") == SUCCESS, 1).otherwise(0)


def _count_calls():
    return [F.count(F.lit(1)).alias("calls"), F.sum(_success()).cast("bigint").alias("successes")]


def _rate(successes: str = "successes", calls: str = "calls") -> F.Column:
    return F.round(F.try_divide(F.col(successes), F.col(calls)) * F.lit(100), 2)


def call_log_dedup(calls: DataFrame) -> DataFrame:
    """One event per call id, columns unchanged."""
    return distinct_calls(calls)


def activity_from_call_log(calls: DataFrame) -> DataFrame:
    """Each agent's call counters rebuilt from the call log."""
    per_agent = distinct_calls(calls, "caller_id", "outcome").groupBy("caller_id").agg(*_count_calls())
    return per_agent.select(
        F.col("caller_id").alias("id"),
        F.col("calls").alias("calls_made"),
        F.col("successes").alias("calls_successful"),
    )


def activity_reconciliation(activity: DataFrame, calls: DataFrame) -> DataFrame:
    """Uploaded call counters per agent beside those rebuilt from the call log."""
    uploaded = activity.groupBy("id").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.sum("calls_made").alias("activity_made"),
        F.sum("calls_successful").alias("activity_successful"),
    )
    rebuilt = activity_from_call_log(calls).select(
        "id", F.col("calls_made").alias("log_made"), F.col("calls_successful").alias("log_successful")
    )
    both = uploaded.join(rebuilt, "id", "full")
    return both.select(
        "id",
        F.coalesce("activity_rows", F.lit(0)).cast("bigint").alias("activity_rows"),
        "activity_made",
        "activity_successful",
        F.coalesce("log_made", F.lit(0)).cast("bigint").alias("log_made"),
        F.coalesce("log_successful", F.lit(0)).cast("bigint").alias("log_successful"),
        (F.col("activity_made") - F.coalesce("log_made", F.lit(0))).alias("diff_made"),
    )


def hourly_call_volume(calls: DataFrame) -> DataFrame:
    """Calls, successes and success rate per UTC clock hour of the call start."""
    hourly = (
        distinct_calls(calls, "called_at", "outcome")
        .groupBy(hour_start_utc("called_at").alias("hour_start"))
        .agg(*_count_calls())
    )
    return hourly.withColumn("success_rate", _rate())


def success_by_hour_of_day(calls: DataFrame) -> DataFrame:
    """Success rate per called country and UTC hour of day."""
    grouped = (
        distinct_calls(calls, "called_at", "outcome", "country")
        .groupBy("country", hour_of_day_utc("called_at").alias("hour_of_day"))
        .agg(*_count_calls())
    )
    return grouped.withColumn("success_rate", _rate())


def agent_daily_calls(calls: DataFrame) -> DataFrame:
    """Calls, successes and talk time per agent and UTC day."""
    return (
        distinct_calls(calls, "caller_id", "called_at", "outcome", "duration_s")
        .groupBy("caller_id", day_utc("called_at").alias("day"))
        .agg(*_count_calls(), F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("talk_seconds"))
    )


def agent_weekly_success(calls: DataFrame) -> DataFrame:
    """Per agent and Monday-based UTC week: calls, rate and change from the week before."""
    weekly = (
        distinct_calls(calls, "caller_id", "called_at", "outcome")
        .groupBy("caller_id", week_start_utc("called_at").alias("week_start"))
        .agg(*_count_calls())
        .withColumn("success_rate", _rate())
    )
    w = Window.partitionBy("caller_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_rate = F.lag("success_rate").over(w)
    change = F.when(prev_week == F.date_sub(F.col("week_start"), 7), F.col("success_rate") - prev_rate)
    return weekly.withColumn("change_pts", change)


def late_event_report(calls: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC call day: calls, calls that reached the feed late, worst delay."""
    delay = seconds_between("called_at", "received_at")
    gap_micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("called_at"))
    return (
        distinct_calls(calls, "called_at", "received_at")
        .groupBy(day_utc("called_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(gap_micros > F.lit(late_after_s * 1_000_000), 1)).alias("late"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def call_duration_stats(calls: DataFrame) -> DataFrame:
    """Per outcome: calls, timed calls, mean, maximum and exact median duration.

    The exact median keeps a value -> count map per group, which stays small
    because durations are whole seconds.
    """
    return (
        distinct_calls(calls, "outcome", "duration_s")
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count("duration_s").alias("timed"),
            F.avg("duration_s").alias("mean_s"),
            F.max("duration_s").alias("max_s"),
            F.percentile(F.col("duration_s"), F.lit(0.5)).alias("median_s"),
        )
    )


def call_sessions(calls: DataFrame, break_minutes: int = 30, bucket_hours: int = 24) -> DataFrame:
    """Each agent's calls grouped into sessions split by breaks over ``break_minutes``.

    A call starts a session when it is the agent's first or comes more than
    the break after the previous call; exactly the break stays in the session.
    Sessions may cross midnight. Neighbours are found per agent and time
    bucket (``bucket_hours`` wide, a UTC day by default; see
    ``dialtone.operators.ordered``), so no task holds all of one agent's calls.
    """
    order = ["called_at", "call_id"]
    rows = distinct_calls(calls, "caller_id", "called_at", "outcome").withColumn(
        "_day", time_bucket("called_at", bucket_hours)
    )
    rows = with_previous(rows, "caller_id", "_day", order, "called_at", "_prev")
    gap = F.unix_micros(F.col("called_at")) - F.unix_micros(F.col("_prev"))
    starts = rows.withColumn(
        "_start",
        F.when(F.col("_prev").isNull() | (gap > F.lit(break_minutes * 60 * 1_000_000)), F.col("called_at")),
    )
    tagged = running_max_across_buckets(starts, "caller_id", "_day", order, "_start", "session_start")
    return tagged.groupBy("caller_id", "session_start").agg(
        F.max("called_at").alias("session_end"), *_count_calls()
    )


def agent_sessions_summary(calls: DataFrame, break_minutes: int = 30) -> DataFrame:
    """Per agent: sessions, days on which one began, sessions per such day and their mean length."""
    micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    daily = (
        call_sessions(calls, break_minutes)
        .groupBy("caller_id", day_utc("session_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum(micros).alias("micros"))
    )
    return (
        daily.groupBy("caller_id")
        .agg(F.sum("sessions").alias("sessions"), F.count("day").alias("active_days"), F.sum("micros").alias("micros"))
        .select(
            "caller_id",
            "sessions",
            "active_days",
            (F.col("sessions") / F.col("active_days")).alias("sessions_per_day"),
            (F.col("micros") / F.col("sessions") / 1e6).alias("mean_session_s"),
        )
    )


def call_to_deal_conversion(calls: DataFrame, lines: DataFrame) -> DataFrame:
    """Per agent: successful calls, deal lines, and lines per successful call."""
    ok = (
        distinct_calls(calls, "caller_id", "outcome")
        .where(F.col("outcome") == SUCCESS)
        .groupBy(F.col("caller_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("successful_calls"))
    )
    sold = lines.groupBy(F.col("caller_id").alias("id")).agg(F.count(F.lit(1)).alias("deal_lines"))
    both = ok.join(sold, "id", "full").select(
        "id",
        F.coalesce("successful_calls", F.lit(0)).cast("bigint").alias("successful_calls"),
        F.coalesce("deal_lines", F.lit(0)).cast("bigint").alias("deal_lines"),
    )
    per_success = F.round(F.try_divide(F.col("deal_lines"), F.col("successful_calls")), 2)
    return both.withColumn("lines_per_success", per_success)


# ------------------------------------------------------------ folder entry points


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    t = load_tables(spark, folder, *names)
    return [t[n] for n in names]


def call_log_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    return call_log_dedup(*_t(spark, folder, "call_log"))


def activity_from_call_log_at(spark: SparkSession, folder: str) -> DataFrame:
    return activity_from_call_log(*_t(spark, folder, "call_log"))


def activity_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    return activity_reconciliation(*_t(spark, folder, "agent_activity", "call_log"))


def hourly_call_volume_at(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_call_volume(*_t(spark, folder, "call_log"))


def success_by_hour_of_day_at(spark: SparkSession, folder: str) -> DataFrame:
    return success_by_hour_of_day(*_t(spark, folder, "call_log"))


def agent_daily_calls_at(spark: SparkSession, folder: str) -> DataFrame:
    return agent_daily_calls(*_t(spark, folder, "call_log"))


def agent_weekly_success_at(spark: SparkSession, folder: str) -> DataFrame:
    return agent_weekly_success(*_t(spark, folder, "call_log"))


def late_event_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return late_event_report(*_t(spark, folder, "call_log"))


def call_duration_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return call_duration_stats(*_t(spark, folder, "call_log"))


def call_sessions_at(spark: SparkSession, folder: str) -> DataFrame:
    return call_sessions(*_t(spark, folder, "call_log"))


def agent_sessions_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return agent_sessions_summary(*_t(spark, folder, "call_log"))


def call_to_deal_conversion_at(spark: SparkSession, folder: str) -> DataFrame:
    return call_to_deal_conversion(*_t(spark, folder, "call_log", "deal_lines"))
