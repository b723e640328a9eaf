"""Success phases and company scores against plain computations, on made-up rows."""

import datetime as dt
import random
from fractions import Fraction

import numpy as np

from dialtone.plans.companies import best_connected_companies, cross_sell_offers
from dialtone.plans.form import agent_form_at_call, agent_success_phases, find_phases
from dialtone.plans.staffing import peak_simultaneous_calls
from dialtone.schemas import CALL_LOG

START = dt.datetime(2026, 1, 1, 12)


def call(call_id, caller_id, at, outcome="success", received=None, duration=60, country="France"):
    return call_id, caller_id, at, received or at, duration, outcome, country


def test_phases_find_a_planted_shift_and_leave_steady_agents_whole(spark):
    rng = random.Random(1)
    rows = []
    for agent, rates in {1: [0.2] * 60 + [0.7] * 60, 2: [0.4] * 120}.items():
        for day, rate in enumerate(rates):
            for _ in range(12):
                outcome = "success" if rng.random() < rate else "busy"
                rows.append(call(len(rows), agent, START + dt.timedelta(days=day), outcome))
    rows.append(rows[0])  # delivered twice
    phases = agent_success_phases(spark.createDataFrame(rows, CALL_LOG), penalty=8).orderBy("caller_id", "phase").collect()
    assert [(p.caller_id, p.phase) for p in phases] == [(1, 1), (1, 2), (2, 1)]
    assert abs((phases[1].first_day - START.date()).days - 60) <= 2
    assert sum(p.calls for p in phases) == len(rows) - 1


def test_phases_equal_a_recursive_search():
    def split(days):
        n, s = sum(d[1] for d in days), sum(d[2] for d in days)
        shifts = [abs(n * sum(d[2] for d in days[:k]) - s * sum(d[1] for d in days[:k])) for k in range(1, len(days))]
        if shifts and Fraction(max(shifts)) ** 2 > 2 * n * s * (n - s):
            cut = 1 + shifts.index(max(shifts))
            return split(days[:cut]) + split(days[cut:])
        return [(days[0][0], days[-1][0], n, s)]

    rng = random.Random(2)
    for _ in range(200):
        days = [(k, n := rng.randrange(1, 9), rng.randrange(n + 1)) for k in range(rng.randrange(1, 25))]
        assert [p[1:] for p in find_phases(days, 2)] == split(days)


def test_form_ignores_what_arrives_late(spark):
    late = START + dt.timedelta(hours=3)
    rows = [
        call(1, 5, START, received=late),
        call(2, 5, START + dt.timedelta(hours=1), "busy"),
        call(3, 5, late),
        call(4, 5, late + dt.timedelta(microseconds=1)),
        call(5, 5, late + dt.timedelta(days=30), "busy"),
        call(6, 6, late),
    ]
    for hours in (1, 24, 2000):
        form = {r.call_id: r for r in agent_form_at_call(spark.createDataFrame(rows, CALL_LOG), bucket_hours=hours).collect()}
        assert [form[i].known_calls for i in range(1, 7)] == [0, 0, 1, 3, 3, 0]
        assert [form[i].success_rate for i in range(1, 7)] == [None, None, 0.0, 66.67, 100.0, None]


def test_peaks_across_midnight(spark):
    midnight = dt.datetime(2026, 1, 2)
    minute = dt.timedelta(minutes=1)
    rows = [
        call(1, 1, midnight - 10 * minute, duration=86_400 * 2),
        call(2, 1, midnight - 5 * minute, duration=240),
        call(3, 1, midnight - minute, duration=60),
        call(4, 1, midnight, duration=60, country=None),
        call(5, 1, midnight, duration=0),
    ]
    peaks = {(r.country, r.day.day): (r.peak, r.peak_at) for r in peak_simultaneous_calls(spark.createDataFrame(rows, CALL_LOG)).collect()}
    assert peaks == {
        ("France", 1): (2, midnight - 5 * minute),
        ("France", 2): (1, midnight),
        ("France", 3): (1, midnight + dt.timedelta(days=1)),
        (None, 2): (1, midnight),
    }


LINES = "caller_id long, company string, product_sold string"


def test_offers_leave_out_what_was_bought(spark):
    rows = [(1, "Acme", "a"), (1, " ACME ", "b"), (2, "Bolt", "a"), (2, "Bolt", "b"), (2, "bolt", "C"), (3, "Cone", "c"), (3, None, "a"), (3, "", "a")]
    offers = cross_sell_offers(spark.createDataFrame(rows, LINES)).collect()
    assert sorted(map(tuple, offers)) == [("acme", 1, "c", 2), ("cone", 1, "a", 1), ("cone", 2, "b", 1)]


def test_scores_equal_a_dense_computation(spark):
    rng = random.Random(3)
    # One company deals with every agent, and some groups are barely connected.
    rows = [(agent, "hub", "x") for agent in range(40)]
    rows += [(rng.randrange(40), f"c{rng.randrange(60)}", "x") for _ in range(150)]
    rows += [(100 + k // 2, f"lone{k % 3}", "x") for k in range(6)]
    rows += [(rows[0][0], " HUB", "y"), (7, None, "x")]
    found = {r.company: r for r in best_connected_companies(spark.createDataFrame(rows, LINES)).collect()}
    names = sorted(found)
    tied = np.zeros((200, len(names)))
    for agent, company, _ in rows:
        if company:
            tied[agent, names.index(company.strip().lower())] = 1
    score = np.full(len(names), 1 / len(names))
    for _ in range(2000):
        pull = tied.T @ (tied @ score)
        score = 0.15 / len(names) + 0.85 * pull / pull.sum()
    assert all(abs(found[n].score / s - 1) < 1e-3 for n, s in zip(names, score))
    assert [found[n].agents for n in names] == tied.sum(axis=0).tolist()
    assert best_connected_companies(spark.createDataFrame([], LINES)).collect() == []
