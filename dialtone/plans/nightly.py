"""The nightly job: clean tables from the raw feeds, then all reports on them.

The job is a list of steps, each a table made from those before it and written
to a folder of its own. A run that was stopped is started again with the same
folder: finished steps are read back and the others run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.spelling import COUNTRIES, DEPARTMENTS, canonical
from dialtone.operators.ranking import asc, best_per_group
from dialtone.plans.batch import INPUTS, REPORTS
from dialtone.plans.calls import activity_from_call_log
from dialtone.plans.profiles import PROFILE_COLUMNS, profile_upsert, split_upload
from dialtone.plans.quality import deal_lines_dedup
from dialtone.plans.reports import ACTIVITY, LINES, PROFILES, ranked_department_efficiency
from dialtone.session import scratch_path
from dialtone.sources.tables import load_tables

FEEDS = (*INPUTS, "call_log", "profile_updates")

Step = Callable[[Mapping[str, DataFrame]], DataFrame]


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was completed; Spark then leaves a marker there."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def run_steps(spark: SparkSession, out_dir: str, steps: Mapping[str, Step]) -> dict[str, DataFrame]:
    """Write each step's table to ``out_dir``, unless a run before this one finished it.

    A step is given the tables of all steps before it. What a stopped write left
    of a step is replaced.
    """
    tables: dict[str, DataFrame] = {}
    for name, step in steps.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        if not is_finished(spark, path):
            step(tables).write.mode("overwrite").parquet(path)
        tables[name] = spark.read.parquet(path)
    return tables


def clean_activity(activity: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per agent: the department by its proper name, and counters from the call log."""
    areas = activity.groupBy("id").agg(F.min(canonical("area", DEPARTMENTS)).alias("area"))
    counters = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("calls_made", "calls_successful")]
    return areas.join(activity_from_call_log(calls), "id", "left").select("id", "area", *counters)


def clean_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per agent, the upload's accepted changes applied."""
    current = profile_upsert(profiles, updates).select(*PROFILE_COLUMNS)
    return best_per_group(current, ["id"], [asc("name"), asc("address"), asc("sales_amount")])


def clean_lines(lines: DataFrame) -> DataFrame:
    """Each deal line once, its country by its proper name."""
    return deal_lines_dedup(lines).withColumn("country", canonical("country", COUNTRIES))


def report_steps(prefix: str = "reports/") -> dict[str, Step]:
    """A step for each report, made from the steps named after the reports' input tables."""
    return {f"{prefix}{name}": report for name, report in REPORTS.items()}


def run_nightly(spark: SparkSession, feeds: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Clean the feeds, set rejected profile changes aside and run all reports; each result by its folder's name."""
    cleaning: dict[str, Step] = {
        ACTIVITY: lambda _: clean_activity(feeds[ACTIVITY], feeds["call_log"]),
        PROFILES: lambda _: clean_profiles(feeds[PROFILES], feeds["profile_updates"]),
        LINES: lambda _: clean_lines(feeds[LINES]),
        "quarantine": lambda _: split_upload(feeds["profile_updates"])[1],
    }
    return run_steps(spark, out_dir, cleaning | report_steps())


def department_overview(results: Mapping[str, DataFrame]) -> DataFrame:
    """Per department its totals, best-selling product and most loyal customer, from a night's reports."""
    summary = results["reports/department_summary"]
    products = results["reports/top_products"].where("rank = 1").select(
        F.col("area").alias("_area"),
        F.col("product_sold").alias("top_product"),
        F.col("total_quantity_sold").alias("top_units"),
    )
    loyal = results["reports/customer_loyalty"].select(
        F.col("area").alias("_area"),
        F.col("name").alias("loyal_name"),
        F.col("company").alias("loyal_company"),
        F.col("total_sales_to_company").alias("loyal_score"),
    )
    same = F.col("area").eqNullSafe(F.col("_area"))
    return summary.join(products, same, "left").drop("_area").join(loyal, same, "left").drop("_area")


def _places(lines: DataFrame, results: Mapping[str, DataFrame], activity: DataFrame) -> DataFrame:
    """``report, group_value, rank, winner, value`` of the four reports that read deal lines."""

    def place(report: str, rows: DataFrame, group: str, rank: Column, winner: list[str], value: str) -> DataFrame:
        return rows.select(
            F.lit(report).alias("report"),
            F.col(group).alias("group_value"),
            rank.cast("int").alias("rank"),
            F.array(*winner).alias("winner"),
            F.col(value).cast("double").alias("value"),
        )

    first = F.lit(1)
    efficiency = ranked_department_efficiency(lines, activity)
    frames = [
        place("top_products", results["top_products"], "area", F.col("rank"), ["product_sold"], "total_quantity_sold"),
        place("customer_loyalty", results["customer_loyalty"], "area", first, ["name", "company"], "total_sales_to_company"),
        place("best_seller_by_country", results["best_seller_by_country"], "country", first, ["name"], "total_sales"),
        place("department_efficiency", efficiency, "country", F.col("rank"), ["area"], "success_rate"),
    ]
    return reduce(DataFrame.unionByName, frames)


def reports_on_deduplicated_lines(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """How much re-sent deal lines move each report: every place with all lines and with each line once.

    Writes all reports on the de-duplicated lines, each to its own folder.
    """
    once = run_steps(spark, out_dir, {LINES: lambda _: deal_lines_dedup(tables[LINES])})
    given = {name: tables[name] for name in (ACTIVITY, PROFILES)}
    steps = {name: lambda _, report=report: report(given | once) for name, report in report_steps("").items()}
    deduplicated = _places(once[LINES], run_steps(spark, out_dir, steps), tables[ACTIVITY])
    with_all = _places(tables[LINES], {name: report(tables) for name, report in REPORTS.items()}, tables[ACTIVITY])
    both = with_all.withColumn("run", F.lit("all")).unionByName(deduplicated.withColumn("run", F.lit("dedup")))
    return both.groupBy("report", "group_value", "rank").agg(
        *(
            F.first(F.when(F.col("run") == run, F.col(c)), ignorenulls=True).alias(f"{c}_{run}")
            for run in ("all", "dedup")
            for c in ("winner", "value")
        )
    )


def reports_from_raw_feeds_at(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly job on a folder's feeds, written to a fresh place in the shared folder."""
    return department_overview(run_nightly(spark, load_tables(spark, folder, *FEEDS), scratch_path(spark, "nightly")))


def reports_on_deduplicated_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_tables(spark, folder, *INPUTS)
    return reports_on_deduplicated_lines(spark, tables, scratch_path(spark, "deduplicated"))
