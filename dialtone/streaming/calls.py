"""The live call feed: de-duplication and windowed call counts.

Events arrive at least once; copies are exact, so they share ``received_at``.
Every batch drops its own copies and those that earlier batches hold for the
same days of arrival, and writes the rest into a folder of its own, by day. No
call is lost however late its file lands, and no state grows with the feed.

From those new calls, a batch also writes its part of the windowed counts and
its late calls. A call counts in its window of ``called_at`` only if it reached
the feed at most ``lateness`` after the window's end; later ones go to the late
calls. Reading adds the parts up. A batch that is replayed after a restart
rewrites its own folders, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtone.functions.time import MICROS_PER_HOUR, day_utc, unix_day
from dialtone.schemas import CALL_LOG
from dialtone.streaming.changelog import BATCH, write_changes

SUCCESS = "success"
DAY = "received_day"


def read_calls(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CALL_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def dedup_calls(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    and_then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Write each call id once, the first time it arrives, below ``sink``.

    ``and_then(new_calls, batch_id)`` runs after each batch is written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["call_id"]).withColumn(DAY, unix_day("received_at").cast("int"))
        if batch_id:
            days = [r[0] for r in new.select(DAY).distinct().collect()]
            earlier = spark.read.parquet(sink).where(F.col(DAY).isin(days) & (F.col(BATCH) < batch_id))
            new = new.join(earlier.select(DAY, "call_id"), [DAY, "call_id"], "left_anti")
        own = f"{sink.rstrip('/')}/{BATCH}={batch_id}"
        new.select(*CALL_LOG.names, DAY).write.mode("overwrite").partitionBy(DAY).parquet(own)
        if and_then:
            and_then(spark.read.schema(CALL_LOG).parquet(own).select(*CALL_LOG.names), batch_id)

    return (
        read_calls(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def distinct_calls_so_far(spark: SparkSession, sink: str) -> DataFrame:
    """All calls that ``dedup_calls`` has written."""
    return spark.read.schema(CALL_LOG).parquet(sink).select(*CALL_LOG.names)


def in_time(window_hours: int, lateness_hours: int) -> F.Column:
    """True for a call that reached the feed within the lateness after its window's end."""
    window_micros, lateness_micros = window_hours * MICROS_PER_HOUR, lateness_hours * MICROS_PER_HOUR
    called = F.unix_micros(F.col("called_at"))
    window_end = called - F.pmod(called, F.lit(window_micros)) + F.lit(window_micros)
    return F.unix_micros(F.col("received_at")) <= window_end + F.lit(lateness_micros)


def window_counter(
    changes: str, late_sink: str, window_hours: int, lateness_hours: int, per_agent: bool
) -> Callable[[DataFrame, int], None]:
    """Counts a batch's new calls by window, to be run by ``dedup_calls``; late calls go to ``late_sink``."""
    counted = in_time(window_hours, lateness_hours)
    keys = ["caller_id"] if per_agent else []

    def count(calls: DataFrame, batch_id: int) -> None:
        counts = (
            calls.where(counted)
            .groupBy(*keys, F.window("called_at", f"{window_hours} hours").alias("w"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("outcome") == SUCCESS).alias("successes"))
            .select(*keys, F.col("w.start").alias("window_start"), "calls", "successes")
        )
        write_changes(counts, batch_id, changes)
        write_changes(calls.where(~counted), batch_id, late_sink)

    return count


def _added_up(spark: SparkSession, changes: str, *keys: str) -> DataFrame:
    parts = spark.read.parquet(changes)
    return parts.groupBy(*keys).agg(F.sum("calls").alias("calls"), F.sum("successes").alias("successes"))


def current_daily_calls(spark: SparkSession, changes: str) -> DataFrame:
    now = _added_up(spark, changes, "caller_id", "window_start")
    return now.select("caller_id", day_utc("window_start").alias("day"), "calls", "successes")


def current_hourly_volume(spark: SparkSession, changes: str) -> DataFrame:
    now = _added_up(spark, changes, "window_start")
    rate = F.round(F.try_divide(F.col("successes"), F.col("calls")) * F.lit(100), 2)
    return now.select(F.col("window_start").alias("hour_start"), "calls", "successes", rate.alias("success_rate"))
