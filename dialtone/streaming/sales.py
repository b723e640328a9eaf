"""Deal lines as a stream: exactly-once ingest and live sales reports.

``ingest_deal_lines`` appends landed files to a Parquet table through the file
sink, whose commit log makes every file count exactly once across restarts.

The live reports keep the per-agent line facts of the batch reports (lines
and units per agent and report dimension, see ``dialtone.operators.facts``) in
Spark's state store, aggregated in ``update`` mode into per-batch change
folders. Finishing a report reads the newest facts and joins them to the fixed
agent tables with the same functions the batch reports use, so the live
result equals the batch report on all lines received, whatever the batch cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtone.operators.facts import KEY, line_facts
from dialtone.plans import reports as R
from dialtone.schemas import DEAL_LINES
from dialtone.streaming.changelog import change_writer, latest


def read_deal_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DEAL_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_deal_lines(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append every landed deal-line file to ``table`` exactly once."""
    return (
        read_deal_lines(spark, source, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )


# Facts each live report keeps: dimensions, whether units are summed, and the
# country its lines are restricted to.
REPORT_FACTS = {
    "top_products": (["product_sold"], True, "Netherlands"),
    "best_seller_by_country": (["country"], False, None),
    "customer_loyalty": (["company"], False, None),
}


def run_facts_stream(
    spark: SparkSession,
    report: str,
    source: str,
    changes: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``report``'s line facts current as deal-line files land."""
    dims, units, country = REPORT_FACTS[report]
    lines = read_deal_lines(spark, source, max_files_per_trigger)
    if country is not None:
        lines = lines.where(F.col("country") == country)
    return (
        line_facts(lines, dims, units=units)
        .writeStream.outputMode("update")
        .foreachBatch(change_writer(changes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_facts(spark: SparkSession, report: str, changes: str) -> DataFrame:
    dims, _, _ = REPORT_FACTS[report]
    return latest(spark, changes, [KEY, *dims])


def current_top_products(spark: SparkSession, changes: str, activity: DataFrame) -> DataFrame:
    return R.top_products_from_facts(current_facts(spark, "top_products", changes), activity)


def current_best_sellers(spark: SparkSession, changes: str, profiles: DataFrame) -> DataFrame:
    return R.best_seller_from_facts(current_facts(spark, "best_seller_by_country", changes), profiles)


def current_customer_loyalty(spark: SparkSession, changes: str, activity: DataFrame, profiles: DataFrame) -> DataFrame:
    return R.customer_loyalty_from_facts(current_facts(spark, "customer_loyalty", changes), activity, profiles)
