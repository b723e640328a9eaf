"""Sketch, sample, graph and model queries against brute-force answers."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dialtone.plans import estimates, graph, model
from dialtone.plans.calls import distinct_calls
from dialtone.sources.tables import load_table

FOLDERS = ["sf0.01", "odd"]


def folder_of(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def lines_rows(folder):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/deal_lines.parquet')").fetchall()


def check_estimate(estimate, exact):
    if exact < 100:
        assert estimate == exact
    else:
        assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_companies(spark, name):
    folder = folder_of(name)
    got = {r.country: (r.lines, r.companies) for r in estimates.distinct_companies_approx_at(spark, folder).collect()}
    lines, companies = Counter(), defaultdict(set)
    for row in lines_rows(folder):
        lines[row[5]] += 1
        if row[2] is not None:
            companies[row[5]].add(row[2])
    assert set(got) == set(lines)
    for country, n in lines.items():
        assert got[country][0] == n
        check_estimate(got[country][1], len(companies[country]))


@pytest.mark.parametrize("name", FOLDERS)
def test_agent_reach(spark, name):
    folder = folder_of(name)
    got = {r.caller_id: (r.lines, r.recipients) for r in estimates.agent_reach_approx_at(spark, folder).collect()}
    lines, reach = Counter(), defaultdict(set)
    for row in lines_rows(folder):
        lines[row[1]] += 1
        if row[2] is not None and row[3] is not None:
            reach[row[1]].add((row[2], row[3]))
    assert set(got) == set(lines)
    for caller, n in lines.items():
        assert got[caller][0] == n
        check_estimate(got[caller][1], len(reach[caller]))


@pytest.mark.parametrize("name", FOLDERS)
def test_quantity_quantiles(spark, name):
    folder = folder_of(name)
    got = {r.product_sold: r for r in estimates.quantity_quantiles_approx_at(spark, folder).collect()}
    values = defaultdict(list)
    for row in lines_rows(folder):
        if row[7] is not None:
            values[row[6]].append(row[7])
    assert set(got) == set(values)
    for product, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[product].lines == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in [(0.5, got[product].p50), (0.9, got[product].p90)]:
            target = math.ceil(q * n)
            allowed = {vs[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert v in allowed


@pytest.mark.parametrize("name", FOLDERS)
def test_heavy_hitters(spark, name):
    folder = folder_of(name)
    got = {r.company: r.est_lines for r in estimates.heavy_hitter_companies_approx_at(spark, folder).collect()}
    rows = lines_rows(folder)
    n = len(rows)
    counts = Counter(r[2] for r in rows if r[2] is not None)
    for company, c in counts.items():
        if c >= 0.01 * n:
            assert company in got
        if c < 0.009 * n:
            assert company not in got
    for company, est in got.items():
        assert abs(est - counts[company]) <= 0.001 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_sample_by_country(spark, name):
    folder = folder_of(name)
    first = estimates.deal_lines_sample_by_country_at(spark, folder).collect()
    again = estimates.deal_lines_sample_by_country_at(spark, folder).collect()
    assert Counter(first) == Counter(again)
    rows = lines_rows(folder)
    population = Counter(rows)
    sample = Counter(tuple(r) for r in first)
    assert all(population[r] >= k for r, k in sample.items())
    per_country = Counter(r[5] for r in rows)
    drawn = Counter(r[5] for r in sample.elements())
    for country, n in per_country.items():
        assert abs(drawn[country] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


@pytest.mark.parametrize("name", FOLDERS)
def test_components_match_union_find(spark, name):
    folder = folder_of(name)
    got = {r.caller_id: (r.component, r.agents) for r in graph.agent_company_components_at(spark, folder).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    callers = set()
    for row in lines_rows(folder):
        callers.add(row[1])
        find(("a", row[1]))
        if row[2] is not None:
            a, b = find(("a", row[1])), find(("c", row[2]))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for c in callers:
        members[find(("a", c))].append(c)
    expected = {}
    for group in members.values():
        for c in group:
            expected[c] = (min(group), len(group))
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_call_success_model_quality(spark):
    folder = folder_of("sf0.01")
    scores = model.call_success_model_at(spark, folder)
    calls = distinct_calls(load_table(spark, folder, "call_log"), "called_at", "outcome")
    scored_calls = calls.where(F.col("called_at") >= F.lit(model.DEFAULT_CUTOFF))
    joined = scores.join(scored_calls, "call_id").withColumn("label", (F.col("outcome") == "success").cast("double"))
    assert joined.count() == scored_calls.count() == scores.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_success", labelCol="label").evaluate(joined)
    assert auc >= 0.62
    mean_p, share = joined.agg(F.avg("p_success"), F.avg("label")).first()
    assert abs(mean_p - share) <= 0.05
    assert joined.where((F.col("p_success") < 0) | (F.col("p_success") > 1)).isEmpty()


@pytest.mark.parametrize("hours", [1, 24, 24 * 7])
def test_session_and_history_buckets_do_not_change_results(spark, hours):
    from dialtone.plans import calls, profiles

    folder = folder_of("odd")
    call_log = load_table(spark, folder, "call_log")
    assert Counter(calls.call_sessions(call_log, bucket_hours=hours).collect()) == Counter(
        calls.call_sessions(call_log).collect()
    )
    updates = load_table(spark, folder, "profile_updates")
    assert Counter(profiles.profile_history(updates, bucket_hours=hours).collect()) == Counter(
        profiles.profile_history(updates).collect()
    )


def test_sample_is_the_same_however_files_are_split(spark, tmp_path):
    from dialtone.schemas import DEAL_LINES

    rows = [(i, 1, "Acme", None, None, "Belgium", "Mouse", 1) for i in range(20_000)]
    path = str(tmp_path / "lines")
    spark.createDataFrame(rows, DEAL_LINES).coalesce(1).write.option("parquet.block.size", 20_000).parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "8k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append({r.id for r in estimates.sample_by_country(spark.read.parquet(path), 0.05).collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1]
    assert 800 < len(samples[0]) < 1200


def test_components_of_a_long_chain(spark):
    from dialtone.operators.components import connected_components

    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000}
