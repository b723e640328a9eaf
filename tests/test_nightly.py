"""The nightly job: restarts, and its reports against plain SQL on the clean tables."""

from collections import Counter

import pytest

from dialtone.__main__ import main
from dialtone.plans import query_sql
from dialtone.plans.nightly import (
    FEEDS,
    department_overview,
    reports_on_deduplicated_lines,
    run_nightly,
    run_steps,
)
from dialtone.sources.tables import load_tables
from tests.compare import assert_same, duckdb_rows


def test_a_stopped_run_continues_after_its_last_finished_step(spark, tmp_path):
    runs = []

    def step(name):
        def run(tables):
            runs.append((name, sorted(tables)))
            if name == stop_at:
                raise RuntimeError("stopped")
            return spark.range(1 + sum(t.count() for t in tables.values()))

        return run

    steps = {name: step(name) for name in "abc"}
    for stop_at in "abc":
        # Made-up remains of a write that never finished.
        spark.range(99).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{tmp_path}/{stop_at}"
        )
        with pytest.raises(RuntimeError):
            run_steps(spark, str(tmp_path), steps)
    stop_at = None
    tables = run_steps(spark, str(tmp_path), steps)
    assert [t.count() for t in tables.values()] == [1, 2, 4]
    assert [name for name, _ in runs] == ["a", "a", "b", "b", "c", "c"] and runs[-1] == ("c", ["a", "b"])


def test_reports_equal_sql_on_the_clean_tables(spark, odd, tmp_path):
    feeds = load_tables(spark, odd, *FEEDS)
    results = run_nightly(spark, feeds, str(tmp_path))
    for name in ("agent_activity", "agent_profiles"):
        assert results[name].groupBy("id").count().where("count > 1").count() == 0
    assert results["agent_activity"].agg({"calls_made": "sum"}).first()[0] > 0
    assert results["deal_lines"].count() == feeds["deal_lines"].distinct().count()
    rejected = results["quarantine"].count()
    assert 0 < rejected < feeds["profile_updates"].count()

    for name in (*FEEDS, "invoice_lines"):
        table = results.get(name, feeds.get(name))
        (table if table is not None else spark.range(1)).toPandas().to_parquet(tmp_path / f"{name}.parquet")
    for name in ("department_summary", "top_products", "customer_loyalty", "best_seller_by_country", "top_performers"):
        columns, rows = duckdb_rows(str(tmp_path), query_sql(name))
        assert_same(results[f"reports/{name}"].select(*columns).collect(), rows)
    overview = department_overview(results).collect()
    assert Counter(r.area for r in overview) == Counter(r.area for r in results["reports/department_summary"].collect())
    best = {r.area: r for r in results["reports/top_products"].where("rank = 1").collect()}
    assert all(r.top_product == best[r.area].product_sold and r.top_units == best[r.area].total_quantity_sold for r in overview if r.area in best)


def test_resent_lines_move_only_their_reports(spark, sf001, tmp_path):
    tables = load_tables(spark, sf001, "agent_activity", "agent_profiles", "deal_lines")
    once = tables | {"deal_lines": tables["deal_lines"].distinct()}
    same = reports_on_deduplicated_lines(spark, once, f"{tmp_path}/same").collect()
    assert same and all((r.winner_all, r.value_all) == (r.winner_dedup, r.value_dedup) for r in same)
    # Made-up delivery error: every line of one product comes five times.
    product = tables["deal_lines"].where("quantity between 5 and 9 and country = 'Netherlands'").first().product_sold
    again = once["deal_lines"].where(f"product_sold = '{product}'")
    lines = once["deal_lines"]
    for _ in range(4):
        lines = lines.unionAll(again)
    moved = reports_on_deduplicated_lines(spark, once | {"deal_lines": lines}, f"{tmp_path}/moved").collect()
    def key(r):
        return str((r.report, r.group_value, r.rank, r.winner_dedup, r.value_dedup))

    assert Counter(key(r) for r in moved if r.winner_dedup) == Counter(key(r) for r in same if r.winner_dedup)
    assert any(r.value_all != r.value_dedup for r in moved if r.report == "top_products")


def test_command_line(spark, odd, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("dialtone.__main__.build_session", lambda: spark)
    main(["nightly", "--feeds", odd, "--out", str(tmp_path)])
    assert "reports/top_products\t" in capsys.readouterr().out
