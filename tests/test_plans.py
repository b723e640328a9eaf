"""Plan shape: no Python UDFs, no Cartesian products, pruned scans, group limits."""

import importlib

import pytest

from dialtone.plans import query_sql_names

MODULES = ["reports", "quality", "calls", "profiles", "scorecard", "estimates"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def batch_queries():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"dialtone.plans.{mod}")
        for name in dir(m):
            if name.endswith("_at") and name[:-3] in query_sql_names() + [
                "distinct_companies_approx",
                "agent_reach_approx",
                "quantity_quantiles_approx",
                "heavy_hitter_companies_approx",
            ]:
                out.append((name[:-3], getattr(m, name)))
    return out


@pytest.mark.parametrize("name, query", batch_queries(), ids=lambda x: x if isinstance(x, str) else "")
def test_plan_has_no_python_or_cartesian(spark, sf001, name, query):
    plan = physical_plan(query(spark, sf001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name}: {bad}"


def test_rankings_use_group_limit(spark, sf001):
    from dialtone.plans import reports as R

    for query in [R.top_performers_at, R.top_products_at, R.best_seller_by_country_at, R.customer_loyalty_at]:
        df = query(spark, sf001)
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in text


def test_deal_line_scan_reads_only_needed_columns(spark, sf001):
    from dialtone.plans import reports as R

    plan = physical_plan(R.best_seller_by_country_at(spark, sf001))
    scan = [line for line in plan.splitlines() if "deal_lines" in line][0]
    assert "ReadSchema: struct<caller_id:bigint,country:string>" in scan


def test_country_filter_reaches_scan(spark, sf001):
    from dialtone.plans import reports as R

    plan = physical_plan(R.top_products_at(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Netherlands)" in plan


def test_lines_are_aggregated_before_the_agent_join(spark, sf001):
    from dialtone.plans import reports as R

    plan = R.customer_loyalty_at(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert "Aggregate [caller_id#" in plan[join_at:]
