"""How many lines and agents the calls need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.spelling import COUNTRIES, canonical
from dialtone.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, day_utc, time_bucket, unix_day
from dialtone.operators.ordered import running_totals
from dialtone.plans.calls import distinct_calls
from dialtone.sources.tables import load_table


def peak_simultaneous_calls(calls: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Per country and UTC day, the most calls in progress at one moment, and the first such moment.

    A call adds one when it starts and takes one away when it ends; running totals
    of these changes are the calls in progress. Changes at the same moment are
    added up first, so a call that ends as another starts does not overlap it.
    Totals run within time slices of a country. A call that runs past midnight
    leaves a mark there, so that every day it touches has a total.
    """
    start = F.unix_micros("called_at")
    end = start + F.col("duration_s").cast("long") * MICROS_PER_SECOND
    last_day = unix_day(F.timestamp_micros(end - 1))
    midnights = F.when(
        last_day > unix_day("called_at"),
        F.transform(F.sequence(unix_day("called_at") + 1, last_day), lambda d: d.cast("long") * MICROS_PER_DAY),
    )
    marks = F.transform(F.coalesce(midnights, F.array().cast("array<long>")), lambda at: F.struct(at.alias("at"), F.lit(0).alias("calls")))
    changes = F.concat(
        F.array(F.struct(start.alias("at"), F.lit(1).alias("calls")), F.struct(end.alias("at"), F.lit(-1).alias("calls"))),
        marks,
    )
    moments = (
        distinct_calls(calls, "called_at", "duration_s", "country")
        .where("duration_s > 0")
        .select("country", F.inline(changes))
        .groupBy("country", F.timestamp_micros("at").alias("at"))
        .agg(F.sum("calls").alias("calls"))
        .withColumn("slice", time_bucket("at", bucket_hours))
    )
    in_progress = running_totals(moments, "country", "slice", ["at"], ["calls"]).where("calls > 0")
    most = F.max(F.struct("calls", (-F.unix_micros("at")).alias("before")))
    return (
        in_progress.groupBy("country", day_utc("at").alias("day"))
        .agg(most.alias("most"))
        .select("country", "day", F.col("most.calls").alias("peak"), F.timestamp_micros(-F.col("most.before")).alias("peak_at"))
    )


def smoothed_week(counts: list[int], keep: float) -> list[float]:
    """Expected counts of the next seven days: each weekday's past, a week counting ``keep`` times the one after it."""
    week = []
    for weekday in range(7):
        past = counts[len(counts) - 7 + weekday :: -7]
        weights = [keep**k for k in range(len(past))]
        week.append(sum(w * n for w, n in zip(weights, past)) / sum(weights))
    return week


def forecast(counts: list[int], days: int, spread: float = 1.6) -> list[tuple[float, float, float]]:
    """``expected, low, high`` for each of the next ``days``, from daily counts in order.

    How fast the past fades is chosen on held-back weeks, as many as are
    forecast, and how far counts stray there gives the range.
    """
    counts = [0] * max(0, 7 - len(counts)) + counts
    held = min(days, len(counts) - 7)
    known, actual = counts[: len(counts) - held], counts[len(counts) - held :]
    best = None
    for keep in (0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0):
        week = smoothed_week(known, keep)
        errors = [n - week[k % 7] for k, n in enumerate(actual)]
        # Counts scatter with the root of their size.
        strays = sum(e * e / max(week[k % 7], 1) for k, e in enumerate(errors)) / max(held, 1)
        best = min(best or (float("inf"),), (sum(map(abs, errors)), keep, strays))
    _, keep, strays = best
    week = smoothed_week(counts, keep)
    ranges = [spread * (max(strays, 1) * max(n, 1)) ** 0.5 for n in week]
    return [(week[k % 7], max(0.0, week[k % 7] - ranges[k % 7]), week[k % 7] + ranges[k % 7]) for k in range(days)]


def call_volume_forecast(calls: DataFrame, start: dt.date = dt.date(2026, 6, 1), days: int = 28) -> DataFrame:
    """Calls to expect per country and day from ``start`` on, by what had been received until then.

    Calls are counted per country and day first; what is forecast from has one
    number for each day of the calendar.
    """
    midnight = F.timestamp_micros(F.unix_date(F.lit(start)) * F.lit(MICROS_PER_DAY))
    daily = (
        distinct_calls(calls, "called_at", "received_at", "country")
        .where(F.col("received_at") < midnight)
        .withColumn("country", canonical("country", COUNTRIES))
        .where(F.col("country").isin(*set(COUNTRIES.values())))
        .groupBy("country", unix_day("called_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )

    def ahead(past: list[tuple[int, int]]) -> list[tuple]:
        calls_on = dict(past)
        counts = [calls_on.get(day, 0) for day in range(min(calls_on), (start - dt.date(1970, 1, 1)).days)]
        return [(start + dt.timedelta(k), *row) for k, row in enumerate(forecast(counts, days))]

    ahead_of = F.udf(ahead, "array<struct<day date, expected double, low double, high double>>")
    past = daily.groupBy("country").agg(F.collect_list(F.struct("day", "calls")).alias("past"))
    return past.select("country", F.inline(ahead_of("past")))


def call_volume_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    return call_volume_forecast(load_table(spark, folder, "call_log"))


def peak_simultaneous_calls_at(spark: SparkSession, folder: str) -> DataFrame:
    return peak_simultaneous_calls(load_table(spark, folder, "call_log"))
