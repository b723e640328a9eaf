"""How well agents do over time: what was known at each call, and where their success turned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.rates import percent_or_null
from dialtone.functions.time import MICROS_PER_DAY, day_utc, time_bucket
from dialtone.operators.ordered import running_totals
from dialtone.plans.calls import SUCCESS, distinct_calls
from dialtone.sources.tables import load_table


def agent_form_at_call(calls: DataFrame, days: int = 30, bucket_hours: int = 24) -> DataFrame:
    """Per call, its agent's calls that had been received in the ``days`` before it started, and their success.

    Calls run on two clocks: a call counts from the moment it is received, which
    is never before it started. What was known within the time span is the
    difference of two running totals over the agent's received calls, read off
    where the span starts and ends. Totals run within time slices, so no task
    holds all calls of an agent.
    """
    success = F.when(F.col("outcome") == SUCCESS, 1).otherwise(0)
    span_start = F.timestamp_micros(F.unix_micros("called_at") - F.lit(days * MICROS_PER_DAY))

    def moment(at: F.Column, known: F.Column, successes: F.Column, sign: int) -> F.Column:
        return F.struct(at.alias("at"), known.alias("known"), successes.alias("successes"), F.lit(sign).alias("sign"))

    # ``sign`` is 0 for a call received and +1 or -1 where a running total is read off.
    zero = F.lit(0)
    moments = F.array(
        moment(F.col("received_at"), F.lit(1), success, 0),
        moment(F.col("called_at"), zero, zero, 1),
        moment(span_start, zero, zero, -1),
    )
    rows = distinct_calls(calls, "caller_id", "called_at", "received_at", "outcome").select(
        "call_id", "caller_id", F.inline(moments)
    )
    # At the same moment totals are read off before a call is added.
    rows = rows.withColumns({"slice": time_bucket("at", bucket_hours), "added": F.col("sign") == 0})
    totals = running_totals(rows, "caller_id", "slice", ["at", "added"], ["known", "successes"]).where("sign <> 0")
    return (
        totals.groupBy("call_id", "caller_id")
        .agg(
            F.sum(F.col("known") * F.col("sign")).alias("known_calls"),
            F.sum(F.col("successes") * F.col("sign")).alias("known_successes"),
        )
        .withColumn("success_rate", F.round(percent_or_null("known_successes", "known_calls"), 2))
    )


def find_phases(days: list[tuple[date, int, int]], penalty: int) -> list[tuple[int, date, date, int, int]]:
    """Splits ``(day, calls, successes)`` in order of days where the success rate turned most.

    A cut compares the successes before it with those expected at the phase's
    overall rate. Counts are whole numbers, so nothing is rounded.
    """
    calls, successes = [0], [0]
    for _, n, s in days:
        calls.append(calls[-1] + n)
        successes.append(successes[-1] + s)
    found, open_ = [], [(0, len(days))]
    while open_:
        start, end = open_.pop()
        n, s = calls[end] - calls[start], successes[end] - successes[start]

        def shift(cut: int) -> int:
            return abs(n * (successes[cut] - successes[start]) - (calls[cut] - calls[start]) * s)

        best = max(range(start + 1, end), key=shift, default=None)
        if best is not None and shift(best) ** 2 > penalty * n * s * (n - s):
            open_ += [(best, end), (start, best)]
        else:
            found.append((len(found) + 1, days[start][0], days[end - 1][0], n, s))
    return found


def agent_success_phases(calls: DataFrame, penalty: int = 2) -> DataFrame:
    """Each agent's calling days in phases between which the success rate turned.

    A larger ``penalty`` gives fewer phases. Calls are first counted per agent and
    day, so a list has as many entries as the calendar has days, however many
    calls there are.
    """
    daily = (
        distinct_calls(calls, "caller_id", "called_at", "outcome")
        .groupBy("caller_id", day_utc("called_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("outcome") == SUCCESS).alias("successes"))
    )
    days = daily.groupBy("caller_id").agg(F.sort_array(F.collect_list(F.struct("day", "calls", "successes"))).alias("days"))
    split = F.udf(
        lambda days: find_phases(days, penalty),
        "array<struct<phase int, first_day date, last_day date, calls long, successes long>>",
    )
    phases = days.select("caller_id", F.inline(split("days")))
    return phases.withColumn("success_rate", F.round(percent_or_null("successes", "calls"), 2))


def agent_form_at_call_at(spark: SparkSession, folder: str) -> DataFrame:
    return agent_form_at_call(load_table(spark, folder, "call_log"))


def agent_success_phases_at(spark: SparkSession, folder: str) -> DataFrame:
    return agent_success_phases(load_table(spark, folder, "call_log"))
