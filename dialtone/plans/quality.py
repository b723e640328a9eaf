"""Checks of the report inputs and deal-line summaries.

The reports join on agent ids and match departments and countries exactly.
These queries show what that costs: lines of unknown agents, agents without
lines, repeated ids, namesakes, and spellings that exact matching misses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.address import ZIP_PATTERN
from dialtone.functions.parsing import strip_space
from dialtone.sources.tables import load_tables

# The department and country values the reports match exactly.
CANONICAL_AREAS = ["IT", "Marketing", "Finance", "HR", "Games"]
CANONICAL_COUNTRIES = ["Netherlands", "Belgium", "Germany", "France", "Luxembourg"]

ACTIVITY = "agent_activity"
PROFILES = "agent_profiles"
LINES = "deal_lines"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rows_with_repeated_id() -> Column:
    """Per-id row count, summed over ids that occur more than once."""
    return F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)))


def _check_rows(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """A one-row frame of named counts turned into (table_name, check, count) rows."""
    pairs = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in checks)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) AS (check, count)"),
    )


def input_quality_report(activity: DataFrame, profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Counts of data problems per input table; every check is always present."""
    dup_activity = activity.groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(
        _rows_with_repeated_id().alias("duplicate_id")
    )
    act = activity.agg(
        F.count(F.when(F.col("area").isNull(), 1)).alias("null_area"),
        F.count(F.when(F.col("area").isNotNull() & ~F.col("area").isin(CANONICAL_AREAS), 1)).alias("unknown_area"),
        F.count(F.when(F.col("calls_made").isNull() | F.col("calls_successful").isNull(), 1)).alias("null_calls"),
        F.count(F.when(F.col("calls_successful") > F.col("calls_made"), 1)).alias("success_above_made"),
    )
    dup_profiles = profiles.groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(
        _rows_with_repeated_id().alias("duplicate_id")
    )
    prof = profiles.agg(
        F.count(F.when(F.col("sales_amount").isNull(), 1)).alias("null_sales_amount"),
        F.count(F.when(F.col("address").isNull() | ~F.col("address").rlike(ZIP_PATTERN), 1)).alias("no_zip"),
    )
    known = activity.select(F.col("id").alias("caller_id")).distinct()
    unknown = lines.select("caller_id").join(known, "caller_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_caller")
    )
    distinct_rows = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_row")
    )
    ln = lines.agg(
        F.count(F.when(F.col("quantity").isNull(), 1)).alias("null_quantity"),
        F.count(F.when(F.col("quantity") <= 0, 1)).alias("nonpositive_quantity"),
        F.count(
            F.when(F.col("country").isNotNull() & ~F.col("country").isin(CANONICAL_COUNTRIES), 1)
        ).alias("unknown_country"),
    )
    return _union(
        [
            _check_rows(ACTIVITY, dup_activity, ["duplicate_id"]),
            _check_rows(ACTIVITY, act, ["null_area", "unknown_area", "null_calls", "success_above_made"]),
            _check_rows(PROFILES, dup_profiles, ["duplicate_id"]),
            _check_rows(PROFILES, prof, ["null_sales_amount", "no_zip"]),
            _check_rows(LINES, unknown, ["unknown_caller"]),
            _check_rows(LINES, distinct_rows, ["repeated_row"]),
            _check_rows(LINES, ln, ["null_quantity", "nonpositive_quantity", "unknown_country"]),
        ]
    ).select("table_name", "check", F.col("count").cast("bigint").alias("count"))


def orphan_deal_lines(lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Deal lines whose agent has no activity row, whole and unchanged."""
    known = activity.select(F.col("id").alias("caller_id")).distinct()
    return lines.join(known, "caller_id", "left_anti").select(*lines.columns)


def agents_without_deals(activity: DataFrame, profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Agent ids of activity or profiles that sold no deal line."""
    ids = activity.select("id", F.lit(True).alias("a"), F.lit(False).alias("p")).unionByName(
        profiles.select("id", F.lit(False).alias("a"), F.lit(True).alias("p"))
    )
    agents = ids.groupBy("id").agg(F.max("a").alias("in_activity"), F.max("p").alias("in_profiles"))
    sellers = lines.select(F.col("caller_id").alias("id")).distinct()
    return agents.join(sellers, "id", "left_anti")


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("row_count") >= 2).select(
        F.lit(table).alias("table_name"), "id", "row_count", "distinct_rows"
    )


def duplicate_agent_ids(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids with two or more rows in a table; ``distinct_rows`` 1 means pure copies."""
    return _duplicates(activity, ACTIVITY).unionByName(_duplicates(profiles, PROFILES))


def namesakes(profiles: DataFrame) -> DataFrame:
    """Names held by two or more distinct ids, with the ids ascending."""
    pairs = profiles.where(F.col("name").isNotNull()).select("name", "id").distinct()
    grouped = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("id_count"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("id_count") >= 2)


def _canonical_match(value: Column, canonical: list[str]) -> Column:
    key = F.lower(strip_space(value))
    expr = None
    for c in canonical:
        expr = (F.when(key == c.lower(), F.lit(c))) if expr is None else expr.when(key == c.lower(), F.lit(c))
    return expr


def dirty_value_census(activity: DataFrame, lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Department and country spellings that exact matching misses, with counts."""

    def census(df: DataFrame, table: str, column: str, canonical: list[str]) -> DataFrame:
        v = F.col(column)
        counted = (
            df.where(v.isNotNull() & ~v.isin(canonical))
            .groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        return counted.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "row_count",
            _canonical_match(F.col("value"), canonical).alias("matches"),
        )

    return _union(
        [
            census(activity, ACTIVITY, "area", CANONICAL_AREAS),
            census(lines, LINES, "country", CANONICAL_COUNTRIES),
            census(calls, "call_log", "country", CANONICAL_COUNTRIES),
        ]
    )


def deal_lines_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct deal line; corrections sharing an id all stay."""
    return lines.distinct()


def company_totals(lines: DataFrame) -> DataFrame:
    """Per company text: lines, units, distinct agents and distinct countries."""
    per_agent = lines.groupBy("company", "caller_id", "country").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")
    )
    return per_agent.groupBy("company").agg(
        F.sum("n").alias("lines"),
        F.sum("q").alias("units"),
        F.count_distinct("caller_id").alias("agents"),
        F.count_distinct("country").alias("countries"),
    )


def company_account_owner(lines: DataFrame) -> DataFrame:
    """Per company, the agent with most of its lines (ties: smallest id) and its share."""
    per_agent = (
        lines.where(F.col("company").isNotNull())
        .groupBy("company", "caller_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The largest (n, -caller_id) is the most lines, ties to the smallest id.
    best = per_agent.groupBy("company").agg(
        F.sum("n").alias("lines"),
        F.max(F.struct(F.col("n"), (-F.col("caller_id")).alias("neg_id"))).alias("top"),
    )
    return best.select(
        "company",
        "lines",
        (-F.col("top.neg_id")).alias("owner_id"),
        F.col("top.n").alias("owner_lines"),
        F.round(F.col("top.n") / F.col("lines"), 4).alias("owner_share"),
    )


# Recipient age bands: lower and upper age, both included.
AGE_BANDS = [("18-29", 18, 29), ("30-44", 30, 44), ("45-59", 45, 59), ("60-90", 60, 90)]


def age_band(age) -> Column:
    """The band label of an age; 'unknown' when NULL or outside 18 to 90."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def recipient_age_mix(lines: DataFrame) -> DataFrame:
    """Lines and units per product and recipient age band."""
    return lines.groupBy("product_sold", age_band("age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )


def recipient_overlap(lines: DataFrame) -> DataFrame:
    """Contact persons sold to by two or more agents, with the agent ids."""
    per_agent = (
        lines.where(F.col("company").isNotNull() & F.col("recipient").isNotNull())
        .groupBy("company", "recipient", "caller_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = per_agent.groupBy("company", "recipient").agg(
        F.count(F.lit(1)).alias("agents"),
        F.sum("n").alias("lines"),
        F.sort_array(F.collect_list("caller_id")).alias("caller_ids"),
    )
    return pairs.where(F.col("agents") >= 2)


# ------------------------------------------------------------ folder entry points


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    t = load_tables(spark, folder, *names)
    return [t[n] for n in names]


def input_quality_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return input_quality_report(*_t(spark, folder, ACTIVITY, PROFILES, LINES))


def orphan_deal_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_deal_lines(*_t(spark, folder, LINES, ACTIVITY))


def agents_without_deals_at(spark: SparkSession, folder: str) -> DataFrame:
    return agents_without_deals(*_t(spark, folder, ACTIVITY, PROFILES, LINES))


def duplicate_agent_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_agent_ids(*_t(spark, folder, ACTIVITY, PROFILES))


def namesakes_at(spark: SparkSession, folder: str) -> DataFrame:
    return namesakes(*_t(spark, folder, PROFILES))


def dirty_value_census_at(spark: SparkSession, folder: str) -> DataFrame:
    return dirty_value_census(*_t(spark, folder, ACTIVITY, LINES, "call_log"))


def deal_lines_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    return deal_lines_dedup(*_t(spark, folder, LINES))


def company_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    return company_totals(*_t(spark, folder, LINES))


def company_account_owner_at(spark: SparkSession, folder: str) -> DataFrame:
    return company_account_owner(*_t(spark, folder, LINES))


def recipient_age_mix_at(spark: SparkSession, folder: str) -> DataFrame:
    return recipient_age_mix(*_t(spark, folder, LINES))


def recipient_overlap_at(spark: SparkSession, folder: str) -> DataFrame:
    return recipient_overlap(*_t(spark, folder, LINES))
