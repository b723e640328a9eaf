"""The batch job on small CSV inputs made up for the test."""

import os
import uuid
from hashlib import sha256

import pytest

from dialtone.plans.batch import ORDERS, ordered_report_files, preview_reports, read_inputs, run_report_batch
from dialtone.schemas import ACTIVITY, DEAL_LINES, PROFILES
from dialtone.session import shared_dir

AGENTS = [(i, "IT" if i % 2 else "HR", 10, 9, f"Agent {i}", "1000 AA, Ede", 10.0 * i) for i in range(1, 41)]
LINES = [(i, i, "Acme", None, None, "Netherlands", f"P{i}", i) for i in range(1, 41)]


@pytest.fixture
def tables(spark):
    return {
        "agent_activity": spark.createDataFrame([a[:4] for a in AGENTS], ACTIVITY),
        "agent_profiles": spark.createDataFrame([(a[0], *a[4:]) for a in AGENTS], PROFILES),
        "deal_lines": spark.createDataFrame(LINES, DEAL_LINES),
    }


@pytest.fixture
def inputs(spark, tables, tmp_path):
    for name, df in tables.items():
        df.write.option("header", True).csv(str(tmp_path / name))
    return {name: str(tmp_path / name) for name in tables}


def test_files_stand_in_report_order(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    counts = {r.report: r.row_count for r in run_report_batch(spark, inputs, out, multi_line=False).collect()}
    assert set(counts) == set(ORDERS) and counts["department_top_sellers"] == 20
    for report in ORDERS:
        assert len([f for f in os.listdir(f"{out}/{report}") if f.endswith(".csv")]) == 1
    first = [r for r in preview_reports(spark, out, n=5).collect() if r.report == "department_top_sellers"]
    assert [r.row for r in first] == [1, 2, 3, 4, 5]
    assert ['"id":"%d"' % i in r["values"] for r, i in zip(first, (39, 37, 35, 33, 31))] == [True] * 5

    # A second run replaces everything, the staged inputs too.
    staged = f"{shared_dir(spark).removeprefix('file:')}/dialtone"
    before = [x for x in os.listdir(staged) if x.startswith("report-inputs")]
    run_report_batch(spark, inputs, out)
    assert [x for x in os.listdir(staged) if x.startswith("report-inputs")] == before


def test_files_are_split_unless_a_field_holds_a_line_break(spark, tables, tmp_path):
    # Made-up companies, one of them with a line break and a quote in its name.
    plain = spark.range(1, 2001).selectExpr("id", "id AS caller_id", "'Acme' AS company", "1 AS quantity")
    broken = plain.where("id = 7").selectExpr("id", "caller_id", "'Ac\\n\"me' AS company", "quantity")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        for name, lines, split in [("plain", plain, True), ("broken", plain.unionAll(broken), False)]:
            paths = {t: str(tmp_path / name / t) for t in tables}
            for t, df in (tables | {"deal_lines": lines}).items():
                df.coalesce(1).write.options(header=True, escape='"').csv(paths[t])
            got = read_inputs(spark, paths)["deal_lines"]
            assert (got.rdd.getNumPartitions() > 1) == split
            columns = lines.columns
            assert sorted(got.select(*columns).collect()) == sorted(lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_chosen_reports_read_only_their_inputs(spark, inputs, tmp_path):
    out = str(tmp_path / "out")
    chosen = ["department_summary", "top_performers"]
    counts = run_report_batch(spark, inputs, out, reports=chosen)
    staged = f"{shared_dir(spark).removeprefix('file:')}/dialtone/report-inputs-{sha256(out.encode()).hexdigest()[:24]}"
    assert sorted(os.listdir(staged)) == ["agent_activity", "agent_profiles"]
    # Reports on deal lines need all three, and a full run replaces what a partial one left.
    every = {r.report: r.row_count for r in run_report_batch(spark, inputs, out).collect()}
    assert sorted(os.listdir(staged)) == sorted(inputs)
    assert {r.report: r.row_count for r in counts.collect()} == {report: every[report] for report in chosen}


def test_missing_column_is_named(spark, tables, inputs, tmp_path):
    short = str(tmp_path / "short")
    tables["agent_activity"].drop("calls_made").write.option("header", True).csv(short)
    with pytest.raises(ValueError, match="calls_made"):
        run_report_batch(spark, inputs | {"agent_activity": short}, str(tmp_path / f"out-{uuid.uuid4().hex}"))


def test_ranked_files(spark, tables, tmp_path):
    rows = [r for r in ordered_report_files(spark, tables, str(tmp_path / "ranked")).collect() if r.report == "top_products"]
    got = [(r.line_no, r.group_value, r["item"], r.value) for r in sorted(rows, key=lambda r: r.line_no)]
    assert got == [
        (1, "HR", "P40", 40.0), (2, "HR", "P38", 38.0), (3, "HR", "P36", 36.0),
        (4, "IT", "P39", 39.0), (5, "IT", "P37", 37.0), (6, "IT", "P35", 35.0),
    ]


def test_efficiency_file_follows_the_unrounded_rates(spark, tables, tmp_path):
    # Made-up counters: rates of 55.001 and 55.004, which both round to 55.0.
    activity = [(1, "A", 100_000, 55_001), (2, "B", 100_000, 55_004), (3, "C", 10, 6)]
    lines = [(i, i, "Acme", None, None, "France", "P", 1) for i in (1, 2, 3)]
    tables = tables | {
        "agent_activity": spark.createDataFrame(activity, ACTIVITY),
        "deal_lines": spark.createDataFrame(lines, DEAL_LINES),
    }
    rows = ordered_report_files(spark, tables, str(tmp_path / "ranked")).where("report = 'department_efficiency'")
    assert [r["item"] for r in rows.orderBy("line_no").collect()] == ["C", "B", "A"]
    [file] = [f for f in os.listdir(tmp_path / "ranked/department_efficiency") if f.endswith(".csv")]
    assert "rank" not in (tmp_path / "ranked/department_efficiency" / file).read_text().splitlines()[0]
