"""The eight sales reports.

Each report is a lazy function of the typed input tables and triggers no
action. Department and country filters are exact, case-sensitive text matches,
as the reports have always been; ``dialtone.plans.quality`` lists the
spellings they miss. Every ranking has a full, deterministic order.

Three reports weight an agent's own values by their deal lines:
``best_seller_by_country`` and ``customer_loyalty`` add the agent's
``sales_amount`` once per line, and ``department_efficiency`` adds the agent's
call counters once per line. These are sale-weighted scores, not revenue.
Reports that group by ``name`` merge agents who share a name.

The ``*_at(spark, folder)`` functions read the tables from a folder of Parquet
tables and run the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.address import ZIP_PATTERN, split_address
from dialtone.functions.money import money, money_out
from dialtone.functions.rates import percent_or_null, percent_or_zero, row_rate
from dialtone.functions.spelling import DEPARTMENTS, NETHERLANDS, canonical, plain
from dialtone.operators.facts import line_facts
from dialtone.operators.joins import attach_agents, join_agents
from dialtone.operators.ranking import asc, best_per_group, desc, top_k, top_n_per_group
from dialtone.schemas import require_columns
from dialtone.sources.tables import load_tables

ACTIVITY = "agent_activity"
PROFILES = "agent_profiles"
LINES = "deal_lines"

# Columns each report reads, per input table.
READS = {
    "department_top_sellers": {
        ACTIVITY: ["id", "area", "calls_made", "calls_successful"],
        PROFILES: ["id", "name", "address", "sales_amount"],
    },
    "department_addresses": {ACTIVITY: ["id", "area"], PROFILES: ["id", "address"]},
    "department_summary": {
        ACTIVITY: ["id", "area", "calls_made", "calls_successful"],
        PROFILES: ["id", "sales_amount"],
    },
    "top_performers": {
        ACTIVITY: ["id", "area", "calls_made", "calls_successful"],
        PROFILES: ["id", "name", "sales_amount"],
    },
    "top_products": {
        LINES: ["caller_id", "country", "product_sold", "quantity"],
        ACTIVITY: ["id", "area"],
    },
    "best_seller_by_country": {LINES: ["caller_id", "country"], PROFILES: ["id", "name", "sales_amount"]},
    "department_efficiency": {
        LINES: ["caller_id", "country"],
        ACTIVITY: ["id", "area", "calls_made", "calls_successful"],
    },
    "customer_loyalty": {
        ACTIVITY: ["id", "area"],
        PROFILES: ["id", "name", "sales_amount"],
        LINES: ["caller_id", "company"],
    },
}


def check_inputs(report: str, tables: dict[str, DataFrame]) -> None:
    """Raise if a table lacks a column that ``report`` reads."""
    for table, columns in READS[report].items():
        require_columns(tables[table], columns, table)


# ---------------------------------------------------------------- agent reports


def department_top_sellers(
    activity: DataFrame, profiles: DataFrame, area: str = "IT", limit: int = 100
) -> DataFrame:
    """The ``limit`` agents of ``area`` with the highest sales amount.

    Activity and profile columns pass through unchanged (extra columns too);
    ordered by ``sales_amount`` descending, then the remaining columns.
    """
    joined = join_agents(activity.where(F.col("area") == area), profiles)
    order = [desc("sales_amount"), asc("id"), asc("calls_made"), asc("calls_successful"), asc("name"), asc("address")]
    return top_k(joined, order, limit)


def top_sellers_every_department(activity: DataFrame, profiles: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` agents with the highest sales amount in every department."""
    joined = join_agents(activity, profiles)
    order = [desc("sales_amount"), asc("id"), asc("calls_made"), asc("calls_successful"), asc("name"), asc("address")]
    ranked = top_n_per_group(joined, ["area"], order, limit)
    return ranked.select("area", "rank", "id", "name", "sales_amount")


def department_addresses(
    activity: DataFrame, profiles: DataFrame, area: str = "Marketing", zip_pattern: str = ZIP_PATTERN
) -> DataFrame:
    """Street with house number, zip code and city of every agent of ``area``."""
    joined = join_agents(activity.where(F.col("area") == area).select("id"), profiles.select("id", "address"))
    parts = split_address("address", zip_pattern).alias("a")
    return joined.select(parts).select("a.street_and_house_no", "a.zip_code", "a.city")


def agent_addresses(profiles: DataFrame, zip_pattern: str = ZIP_PATTERN) -> DataFrame:
    """Structured address of every agent profile row, copies kept."""
    parts = split_address("address", zip_pattern).alias("a")
    return profiles.select("id", parts).select("id", "a.street_and_house_no", "a.zip_code", "a.city")


def department_summary(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per department: exact total sales and pooled call success rate.

    The rate is a ratio of sums, each sum skipping its own NULLs; 0.0 when the
    department made no calls.
    """
    joined = join_agents(
        activity.select("id", "area", "calls_made", "calls_successful"), profiles.select("id", "sales_amount")
    )
    sums = joined.groupBy("area").agg(
        F.sum(money("sales_amount")).alias("_sales"),
        F.sum("calls_successful").alias("_ok"),
        F.sum("calls_made").alias("_made"),
    )
    return sums.select(
        "area",
        money_out("_sales").alias("total_sales"),
        percent_or_zero("_ok", "_made").alias("success_rate"),
    )


def department_summary_canonical(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """``department_summary`` with every spelling of a department counted, beside that of its exact name."""
    folded = department_summary(activity.withColumn("area", canonical("area", DEPARTMENTS)), profiles)
    exact = department_summary(activity, profiles).toDF("exact", "exact_total_sales", "exact_success_rate")
    return folded.join(exact, F.col("area").eqNullSafe(F.col("exact")), "left").drop("exact")


def department_sales_share(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per department: agents, exact total sales and share of all sales in percent."""
    joined = join_agents(activity.select("id", "area"), profiles.select("id", "sales_amount"))
    per_area = joined.groupBy("area").agg(
        F.count(F.lit(1)).alias("agents"), F.sum(money("sales_amount")).alias("_sales")
    )
    # The overall sum is a one-value subquery, not a window over all rows.
    overall = per_area.agg(F.sum("_sales")).scalar()
    # Whole hundredths of a percent, half up, in one division: rounding a rounded quotient can go astray.
    hundredths = F.expr("(abs(_sales) * 20000 + abs(_all)) div (2 * abs(_all))")
    share = F.when(F.col("_all") != 0, F.signum("_sales") * F.signum("_all") * hundredths / 100)
    return per_area.withColumn("_all", overall).select(
        "area",
        "agents",
        money_out("_sales").alias("total_sales"),
        share.cast("double").alias("share_pct"),
    )


def top_performers(activity: DataFrame, profiles: DataFrame, n: int = 3, min_rate: float = 75.0) -> DataFrame:
    """Up to ``n`` agents per department with a success rate above ``min_rate``.

    The rate is rounded before ranking. Because the bound applies to the
    leading sort key, filtering before numbering keeps the same rows and ranks.
    """
    joined = join_agents(
        activity.select("id", "area", "calls_made", "calls_successful"),
        profiles.select("id", "name", "sales_amount"),
    )
    rated = joined.withColumn("success_rate", row_rate("calls_successful", "calls_made"))
    rated = rated.where(F.col("success_rate") > min_rate)
    ranked = top_n_per_group(rated, ["area"], [desc("success_rate"), desc("sales_amount"), asc("id"), asc("name")], n)
    return ranked.select(
        "area",
        "rank",
        "name",
        F.round("sales_amount", 2).alias("sales_amount"),
        "success_rate",
    )


def success_rate_bands(activity: DataFrame) -> DataFrame:
    """Agents per department and ten-point band of success rate.

    The band is computed in integers, so 69.99 % is band 60 and 70 % band 70;
    every rate of 100 % or more is band 100.
    """
    made = F.col("calls_made").cast("bigint")
    tenfold = F.col("calls_successful").cast("bigint") * F.lit(10)
    # floor(tenfold / made) without leaving integers: subtract the remainder first.
    tenths = ((tenfold - F.pmod(tenfold, made)) / made).cast("int")
    band = F.least(tenths * F.lit(10), F.lit(100))
    rows = activity.where((F.col("calls_made") > 0) & F.col("calls_successful").isNotNull())
    return rows.groupBy("area", band.alias("band")).agg(F.count(F.lit(1)).alias("agents"))


# ----------------------------------------------------------------- sales reports


def top_products(
    lines: DataFrame, activity: DataFrame, country: str = "Netherlands", n: int = 3
) -> DataFrame:
    """The ``n`` products with most units sold to ``country``, per department."""
    facts = line_facts(lines.where(F.col("country") == country), ["product_sold"], units=True)
    return top_products_from_facts(facts, activity, n)


def top_products_canonical_country(lines: DataFrame, activity: DataFrame, n: int = 3) -> DataFrame:
    """``top_products`` for the Netherlands, however a line spells it."""
    facts = line_facts(lines.where(plain("country").isin(*NETHERLANDS)), ["product_sold"], units=True)
    return top_products_from_facts(facts, activity, n)


def top_products_from_facts(facts: DataFrame, activity: DataFrame, n: int = 3) -> DataFrame:
    """Finish ``top_products`` from ``caller_id, product_sold, units`` facts."""
    joined = attach_agents(facts, activity, "area")
    totals = joined.groupBy("area", "product_sold").agg(F.sum("units").alias("total_quantity_sold"))
    ranked = top_n_per_group(totals, ["area"], [desc("total_quantity_sold"), asc("product_sold")], n)
    return ranked.select("area", "rank", "product_sold", "total_quantity_sold")


def product_units_by_country(lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Lines and units per buyer country, seller department and product."""
    facts = line_facts(lines, ["country", "product_sold"], units=True)
    joined = attach_agents(facts, activity, "area")
    return joined.groupBy("country", "area", "product_sold").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("total_quantity_sold")
    )


def top_products_every_country(lines: DataFrame, activity: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most sold products per department for every buyer country."""
    totals = product_units_by_country(lines, activity)
    ranked = top_n_per_group(totals, ["country", "area"], [desc("total_quantity_sold"), asc("product_sold")], n)
    return ranked.select("country", "area", "rank", "product_sold", "total_quantity_sold")


def units_rollup(lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Units and lines by department and country, with subtotals and a total.

    ``level`` 2 is a detail row, 1 a department subtotal, 0 the grand total;
    it tells subtotals from detail rows whose area or country is NULL.
    """
    facts = line_facts(lines, ["country"], units=True)
    joined = attach_agents(facts, activity, "area")
    rolled = joined.rollup("area", "country").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "area", "country", "lines", "units")


def best_seller_by_country(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per buyer country, the agent name with the highest sale-weighted amount.

    Each deal line adds its agent's ``sales_amount`` once; namesakes merge.
    """
    return best_seller_from_facts(line_facts(lines, ["country"]), profiles)


def best_seller_from_facts(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Finish ``best_seller_by_country`` from ``caller_id, country, lines`` facts."""
    joined = attach_agents(facts, profiles, "name", "sales_amount")
    scored = joined.groupBy("name", "country").agg(
        F.sum(money("sales_amount") * F.col("lines")).alias("_total")
    )
    best = best_per_group(scored, ["country"], [desc("_total"), asc("name")])
    return best.select("name", "country", money_out("_total").alias("total_sales"))


def department_country_rates(lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Sale-weighted call success rate for every buyer country and department."""
    rates = _weighted_rates(line_facts(lines, ["country"]), activity)
    return rates.select("country", "area", "lines", F.round("_rate", 2).alias("success_rate"))


def _weighted_rates(facts: DataFrame, activity: DataFrame) -> DataFrame:
    joined = attach_agents(facts, activity, "area", "calls_made", "calls_successful")
    sums = joined.groupBy("country", "area").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.col("lines") * F.col("calls_successful")).alias("_ok"),
        F.sum(F.col("lines") * F.col("calls_made")).alias("_made"),
    )
    return sums.withColumn("_rate", percent_or_null("_ok", "_made"))


def department_efficiency(lines: DataFrame, activity: DataFrame, n: int = 3) -> DataFrame:
    """Per buyer country, the ``n`` departments with the best sale-weighted rate.

    Ranked by the unrounded rate (NULL when no calls were made), then rounded.
    """
    return ranked_department_efficiency(lines, activity, n).drop("rank")


def ranked_department_efficiency(lines: DataFrame, activity: DataFrame, n: int = 3) -> DataFrame:
    """``department_efficiency`` with each department's ``rank``, which the rounded rate may hide."""
    rates = _weighted_rates(line_facts(lines, ["country"]), activity)
    best = top_n_per_group(rates, ["country"], [desc("_rate"), asc("area")], n)
    return best.select("country", "rank", "area", F.round("_rate", 2).alias("success_rate"))


def loyalty_scores_all(activity: DataFrame, profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Repeat-weighted score for every agent name, department and company."""
    scores = _loyalty_scores(line_facts(lines, ["company"]), activity, profiles)
    return scores.select(
        "name",
        "area",
        "company",
        "repeat_sales",
        money_out("_total").alias("total_sales"),
        money_out("_score").alias("total_sales_to_company"),
    )


def _loyalty_scores(facts: DataFrame, activity: DataFrame, profiles: DataFrame) -> DataFrame:
    agents = join_agents(activity.select("id", "area"), profiles.select("id", "name", "sales_amount"))
    joined = attach_agents(facts, agents, "name", "area", "sales_amount")
    groups = joined.groupBy("name", "area", "company").agg(
        F.sum(F.when(F.col("sales_amount").isNotNull(), F.col("lines")).otherwise(F.lit(0))).alias("repeat_sales"),
        F.sum(money("sales_amount") * F.col("lines")).alias("_total"),
    )
    return groups.withColumn("_score", F.col("repeat_sales") * F.col("_total"))


def customer_loyalty(activity: DataFrame, profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Per department, the agent name and company pair with the highest score.

    ``repeat_sales`` counts the pair's lines with a known amount,
    ``total_sales`` sums the amount once per line, and the score is their
    product: an agent with ``n`` lines to a company scores ``n * n * amount``.
    """
    return customer_loyalty_from_facts(line_facts(lines, ["company"]), activity, profiles)


def customer_loyalty_from_facts(facts: DataFrame, activity: DataFrame, profiles: DataFrame) -> DataFrame:
    scores = _loyalty_scores(facts, activity, profiles)
    best = best_per_group(scores, ["area"], [desc("_score"), asc("name"), asc("company")])
    return best.select(
        "name",
        "area",
        "company",
        "repeat_sales",
        money_out("_total").alias("total_sales"),
        money_out("_score").alias("total_sales_to_company"),
    )


# ------------------------------------------------------------ folder entry points


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    t = load_tables(spark, folder, *names)
    return [t[n] for n in names]


def department_top_sellers_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_top_sellers(*_tables(spark, folder, ACTIVITY, PROFILES))


def top_sellers_every_department_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_sellers_every_department(*_tables(spark, folder, ACTIVITY, PROFILES))


def department_addresses_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_addresses(*_tables(spark, folder, ACTIVITY, PROFILES))


def agent_addresses_at(spark: SparkSession, folder: str) -> DataFrame:
    return agent_addresses(*_tables(spark, folder, PROFILES))


def department_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_summary(*_tables(spark, folder, ACTIVITY, PROFILES))


def department_summary_canonical_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_summary_canonical(*_tables(spark, folder, ACTIVITY, PROFILES))


def department_sales_share_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_sales_share(*_tables(spark, folder, ACTIVITY, PROFILES))


def top_performers_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_performers(*_tables(spark, folder, ACTIVITY, PROFILES))


def success_rate_bands_at(spark: SparkSession, folder: str) -> DataFrame:
    return success_rate_bands(*_tables(spark, folder, ACTIVITY))


def top_products_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products(*_tables(spark, folder, LINES, ACTIVITY))


def top_products_canonical_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_canonical_country(*_tables(spark, folder, LINES, ACTIVITY))


def product_units_by_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return product_units_by_country(*_tables(spark, folder, LINES, ACTIVITY))


def top_products_every_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_every_country(*_tables(spark, folder, LINES, ACTIVITY))


def units_rollup_at(spark: SparkSession, folder: str) -> DataFrame:
    return units_rollup(*_tables(spark, folder, LINES, ACTIVITY))


def best_seller_by_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return best_seller_by_country(*_tables(spark, folder, LINES, PROFILES))


def department_country_rates_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_country_rates(*_tables(spark, folder, LINES, ACTIVITY))


def department_efficiency_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_efficiency(*_tables(spark, folder, LINES, ACTIVITY))


def loyalty_scores_all_at(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty_scores_all(*_tables(spark, folder, ACTIVITY, PROFILES, LINES))


def customer_loyalty_at(spark: SparkSession, folder: str) -> DataFrame:
    return customer_loyalty(*_tables(spark, folder, ACTIVITY, PROFILES, LINES))
