"""The batch job: three CSV inputs in, one CSV folder per report out.

The job reads every input column as text, binds columns by header name, types
them (an empty or unparseable field becomes NULL) and writes the typed inputs
once as Parquet under the session's shared checkpoint folder, so the eight
reports scan columnar data with pruning instead of parsing the CSV eight
times, and a lost executor re-reads files instead of re-parsing CSV.

Reports run in order. Each is written with ``overwrite`` into a folder named
after it, as one CSV file with a header and its records in the report's own
order; Spark replaces whatever the folder held, including the leftovers of a
stopped run. A failing report stops the job and the folders written before it
stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.plans import reports as R
from dialtone.operators.ranking import asc, desc
from dialtone.schemas import TABLES
from dialtone.session import scratch_path, shared_dir
from dialtone.sources.tables import load_table, load_tables
from dialtone.sources.csv import must_read_whole, read_csv_table, read_csv_text, write_csv, write_single_csv

ACTIVITY, PROFILES, LINES = R.ACTIVITY, R.PROFILES, R.LINES
INPUTS = (ACTIVITY, PROFILES, LINES)

# The reports in the order the job runs them.
REPORTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "department_top_sellers": lambda t: R.department_top_sellers(t[ACTIVITY], t[PROFILES]),
    "department_addresses": lambda t: R.department_addresses(t[ACTIVITY], t[PROFILES]),
    "department_summary": lambda t: R.department_summary(t[ACTIVITY], t[PROFILES]),
    "top_performers": lambda t: R.top_performers(t[ACTIVITY], t[PROFILES]),
    "top_products": lambda t: R.top_products(t[LINES], t[ACTIVITY]),
    "best_seller_by_country": lambda t: R.best_seller_by_country(t[LINES], t[PROFILES]),
    "department_efficiency": lambda t: R.department_efficiency(t[LINES], t[ACTIVITY]),
    "customer_loyalty": lambda t: R.customer_loyalty(t[ACTIVITY], t[PROFILES], t[LINES]),
}


# The order of each report's records in its file; a minus means largest first.
ORDERS = {
    "department_top_sellers": ["-sales_amount", "id", "calls_made", "calls_successful", "name", "address"],
    "department_addresses": ["city", "zip_code", "street_and_house_no"],
    "department_summary": ["-total_sales", "area"],
    "top_performers": ["area", "rank"],
    "top_products": ["area", "rank"],
    "best_seller_by_country": ["country"],
    "department_efficiency": ["country", "rank"],
    "customer_loyalty": ["area"],
}

# For the ranked reports: what is ranked, within which group, and by what.
RANKED = {
    "department_top_sellers": ("area", "name", "sales_amount"),
    "top_performers": ("area", "name", "success_rate"),
    "top_products": ("area", "product_sold", "total_quantity_sold"),
    "best_seller_by_country": ("country", "name", "total_sales"),
    "department_efficiency": ("country", "area", "success_rate"),
    "customer_loyalty": ("area", "name", "total_sales_to_company"),
}


def write_report(report: str, tables: dict[str, DataFrame], path: str) -> None:
    """Run a report and write it as one CSV file in its order."""
    order = [desc(c[1:]) if c.startswith("-") else asc(c) for c in ORDERS[report]]
    if report == "department_efficiency":
        # Its order is that of the unrounded rates, which only the rank still shows.
        ranked = R.ranked_department_efficiency(tables[LINES], tables[ACTIVITY])
        write_single_csv(ranked, path, sort_by=order, leave_out=["rank"])
    else:
        write_single_csv(REPORTS[report](tables), path, sort_by=order)


def inputs_of(reports: Sequence[str]) -> list[str]:
    """The inputs that at least one of ``reports`` reads."""
    return [name for name in INPUTS if any(name in R.READS[report] for report in reports)]


def read_inputs(
    spark: SparkSession, inputs: dict[str, str], multi_line: bool = True, names: Sequence[str] = INPUTS
) -> dict[str, DataFrame]:
    """The CSV inputs ``names``, typed by header name; only present columns are typed.

    With ``multi_line``, the files of an input are looked through for line
    breaks inside fields, and are split among tasks if there are none.
    """
    tables = {}
    for name in names:
        whole = multi_line and must_read_whole(spark, inputs[name])
        tables[name] = read_csv_table(spark, inputs[name], TABLES[name], required=[], table=name, multi_line=whole)
    return tables


def stage_inputs(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write typed inputs once as Parquet in the shared folder and read them back.

    Every output folder has one place there, which each run overwrites, so
    copies do not pile up.
    """
    root = f"{shared_dir(spark)}/dialtone/report-inputs-{hashlib.sha256(out_dir.encode()).hexdigest()[:24]}"
    staged = {}
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        staged[name] = spark.read.parquet(path)
    return staged


def run_report_batch(
    spark: SparkSession,
    inputs: dict[str, str],
    out_dir: str,
    reports: list[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Run the reports on the CSV ``inputs`` (table name -> folder) into ``out_dir``.

    Returns ``(report, row_count)`` with the data rows counted from the
    written files. With ``reports``, only these run, and only the inputs that
    they need are read. Set ``multi_line`` to false for inputs known to have no
    line breaks inside fields; this saves looking for them.
    """
    reports = reports or list(REPORTS)
    tables = stage_inputs(spark, read_inputs(spark, inputs, multi_line, inputs_of(reports)), out_dir)
    counts = []
    for name in reports:
        R.check_inputs(name, tables)
        path = f"{out_dir.rstrip('/')}/{name}"
        write_report(name, tables, path)
        counts.append((name, read_csv_text(spark, path).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def preview_reports(spark: SparkSession, out_dir: str, n: int = 20, reports: list[str] | None = None) -> DataFrame:
    """The first ``n`` records of each written report, as ``(report, row, values)``.

    ``row`` is the record's place in the file, from 1, and ``values`` the record as JSON text.
    """
    frames = []
    for name in reports or list(REPORTS):
        df = read_in_file_order(spark, f"{out_dir.rstrip('/')}/{name}", "row").where(F.col("row") <= n)
        values = F.to_json(F.struct(*[c for c in df.columns if c != "row"]))
        frames.append(df.select(F.lit(name).alias("report"), "row", values.alias("values")))
    return reduce(DataFrame.unionByName, frames)


def read_in_file_order(spark: SparkSession, path: str, place: str) -> DataFrame:
    """A report's single file as text, with each record's ``place`` in it, from 1.

    Files whose fields may hold line breaks are read by one task, in order.
    """
    return read_csv_text(spark, path, keep_empty=True).withColumn(place, F.monotonically_increasing_id() + 1)


def ordered_report_files(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the ranked reports, best first, and return their records as they stand in the files.

    Returns ``report, line_no, group_value, item, value``.
    """
    frames = []
    for name, (group, item, value) in RANKED.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_report(name, tables, path)
        frames.append(
            read_in_file_order(spark, path, "line_no").select(
                F.lit(name).alias("report"),
                "line_no",
                F.col(group).alias("group_value"),
                F.col(item).alias("item"),
                F.col(value).try_cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def ordered_report_files_at(spark: SparkSession, folder: str) -> DataFrame:
    return ordered_report_files(spark, load_tables(spark, folder, *INPUTS), scratch_path(spark, "report-files"))


def csv_round_trip(spark: SparkSession, profiles: DataFrame, folder: str) -> DataFrame:
    """Write ``profiles`` as a CSV folder with a header and read it back by column name."""
    write_csv(profiles, folder)
    return read_csv_table(spark, folder, TABLES[PROFILES], keep_empty=True, table=PROFILES)


def csv_round_trip_at(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the agent profiles through a fresh CSV folder in the shared folder."""
    profiles = load_table(spark, folder, PROFILES)
    return csv_round_trip(spark, profiles, scratch_path(spark, "profiles-csv"))
