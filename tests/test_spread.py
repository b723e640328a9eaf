"""Tasks that hold a bounded number of rows, on sales made up for the test."""

import pytest
from pyspark.sql import functions as F

from dialtone.operators import spread
from dialtone.plans import billing, graph


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)


def test_reconciled_deals_are_dealt_by_number(spark, small_tasks):
    lines = spark.range(2000).selectExpr("id", "CAST(1 AS int) AS quantity")
    invoices = spark.range(2000).selectExpr("IF(id < 9, NULL, id) AS deal_id", "CAST(id % 2 AS int) AS quantity")
    deals = billing.invoice_reconciliation(lines, invoices)
    per_task = deals.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 100
    got = {tuple(r) for r in deals.groupBy("status").count().collect()}
    assert got == {("unknown_deal", 1), ("not_invoiced", 9), ("matched", 996), ("differs", 995)}


def test_companies_with_the_same_agents_cost_few_links(spark):
    sales = spark.range(60 * 40).selectExpr("id % 60 AS caller_id", "CONCAT('C', id DIV 60) AS company")
    assert graph.company_links(sales).count() == 60
    assert {tuple(r)[1:] for r in graph.connected_agents(sales).collect()} == {(0, 60)}
