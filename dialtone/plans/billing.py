"""What was billed for the deals: reconciliation, revenue and returning buyers.

Invoice lines are first added up per deal, and every other table is reduced to
one row per key: copies and corrections never count an invoice line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.functions.money import money, money_out
from dialtone.functions.spelling import DEPARTMENTS, canonical, one_spelling
from dialtone.functions.time import day_utc
from dialtone.operators.spread import tasks_for
from dialtone.sources.tables import load_tables


def _month(c: str) -> F.Column:
    return F.trunc(day_utc(c), "month")


def _per_deal(entries: DataFrame) -> DataFrame:
    """Sold and billed lines added up per deal, with the different quantities sold."""
    return entries.groupBy("deal_id").agg(
        F.sum("n").alias("invoices"),
        F.sum("billed").alias("billed_units"),
        F.count_if((F.col("n") == 0) & F.col("deal_id").isNotNull()).alias("_known"),
        F.collect_set("sold").alias("_sold"),
    )


def invoice_reconciliation(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every deal beside what was billed for it.

    ``status`` is ``matched`` if the billed units equal any quantity recorded
    for the deal, ``differs`` if not, ``not_invoiced`` or ``unknown_deal``.
    """
    sold = lines.select(F.col("id").alias("deal_id"), F.col("quantity").cast("bigint").alias("sold"), F.lit(0).alias("n"))
    billed = invoices.select("deal_id", F.col("quantity").alias("billed"), F.lit(1).alias("n"))
    both = sold.unionByName(billed, allowMissingColumns=True)
    # Invoice lines without a deal are one group of any size: their sums are made where they are read.
    loose = _per_deal(both.where("deal_id is null"))
    deals = _per_deal(both.where("deal_id is not null").repartition(tasks_for(lines, invoices), "deal_id")).unionAll(loose)
    status = (
        F.when(F.col("_known") == 0, "unknown_deal")
        .when(F.col("invoices") == 0, "not_invoiced")
        .when(F.array_contains("_sold", F.col("billed_units")), "matched")
        .otherwise("differs")
    )
    return deals.select("deal_id", "invoices", "billed_units", status.alias("status"))


def department_revenue(invoices: DataFrame, lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Billed revenue per month and seller's department, credits taken off.

    Lines whose deal, agent or department is unknown count under a null area.
    """
    billed = invoices.groupBy("deal_id", _month("invoiced_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money("unit_price") * F.col("quantity")).alias("revenue")
    )
    sellers = lines.groupBy(F.col("id").alias("deal_id")).agg(F.min("caller_id").alias("caller_id"))
    areas = activity.groupBy(F.col("id").alias("caller_id")).agg(F.min(canonical("area", DEPARTMENTS)).alias("area"))
    by_agent = (
        billed.join(sellers, "deal_id", "left")
        .groupBy("caller_id", "month")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    return (
        by_agent.join(areas, "caller_id", "left")
        .groupBy("month", "area")
        .agg(F.sum("lines").alias("lines"), money_out(F.sum("revenue")).alias("revenue"))
    )


def _buyers(lines: DataFrame) -> DataFrame:
    """``deal_id, company`` for every deal with a company."""
    return (
        lines.groupBy(F.col("id").alias("deal_id"))
        .agg(F.min(one_spelling("company")).alias("company"))
        .where("company is not null")
    )


def buyer_retention(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """How many companies buy again, by month of first purchase and months since."""
    buyers = _buyers(lines)
    bought = invoices.where("quantity > 0").select("deal_id", _month("invoiced_at").alias("month")).distinct()
    # A company has as many entries as there are months.
    companies = bought.join(buyers, "deal_id").groupBy("company").agg(F.collect_set("month").alias("months"))
    active = (
        companies.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # All companies of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("companies", size).select(
        "cohort", "months_after", "companies", "active", F.round(F.col("active") / F.col("companies"), 4).alias("share")
    )


def time_to_next_purchase(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """How many days pass until a company buys again, counting those still waiting.

    ``share_waiting`` estimates the share of purchases without another one within
    so many days (Kaplan-Meier). A wait that the data's last day cuts off counts
    as waiting for as long as it was seen.
    """
    last_day = invoices.agg(F.max(day_utc("invoiced_at"))).scalar()
    days = (
        invoices.where("quantity > 0")
        .select("deal_id", day_utc("invoiced_at").alias("day"))
        .distinct()
        .join(_buyers(lines), "deal_id")
        .select("company", "day")
        .distinct()
    )
    next_day = F.lead("day").over(Window.partitionBy("company").orderBy("day"))
    waits = (
        days.withColumn("next_day", next_day)
        .groupBy(F.date_diff(F.coalesce("next_day", last_day), "day").alias("days"))
        .agg(F.count("next_day").alias("bought"), F.count_if(F.col("next_day").isNull()).alias("cut_off"))
        .where("days > 0")
    )
    # One row for each length in days: a calendar's worth at most.
    by_length = Window.orderBy("days")
    at_least = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    waiting = F.sum(F.col("bought") + F.col("cut_off")).over(at_least)
    up_to = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return waits.withColumn("waiting", waiting).select(
        "days",
        "waiting",
        "bought",
        "cut_off",
        F.product(1 - F.col("bought") / F.col("waiting")).over(up_to).alias("share_waiting"),
    )


# ------------------------------------------------------------ folder entry points


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    t = load_tables(spark, folder, *names)
    return [t[n] for n in names]


def invoice_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_reconciliation(*_t(spark, folder, "deal_lines", "invoice_lines"))


def department_revenue_at(spark: SparkSession, folder: str) -> DataFrame:
    return department_revenue(*_t(spark, folder, "invoice_lines", "deal_lines", "agent_activity"))


def buyer_retention_at(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_retention(*_t(spark, folder, "invoice_lines", "deal_lines"))


def time_to_next_purchase_at(spark: SparkSession, folder: str) -> DataFrame:
    return time_to_next_purchase(*_t(spark, folder, "invoice_lines", "deal_lines"))
