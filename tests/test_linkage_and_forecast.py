"""Twice-registered agents and call forecasts, on made-up people and calls."""

import datetime as dt
import random

from dialtone.plans.linkage import same_person_agents
from dialtone.plans.staffing import call_volume_forecast, forecast
from dialtone.schemas import CALL_LOG, PROFILES


def test_misspelt_copies_are_found_and_namesakes_are_not(spark):
    rng = random.Random(4)
    first, last = ([a + b for a in "BDKLMNRST" for b in ("ana", "eri", "ole", "iva")] for _ in range(2))
    streets = ["Dorpsweg", "Laan", "Kade", "Plein", "Markt"]

    def misspelt(text):
        k = rng.randrange(1, len(text) - 1)
        return rng.choice([text[:k] + text[k + 1 :], text[:k] + text[k + 1] + text[k] + text[k + 2 :], text.upper()])

    people, copies = [], []
    for i in range(1, 1501):
        zip_code = f"{rng.randrange(1000, 9999)} {rng.choice('ABCDE')}{rng.choice('ABCDE')}"
        address = f"{rng.choice(streets)} {rng.randrange(1, 300)}, {zip_code}, {rng.choice(['Ede', 'Delft', 'Gouda'])}"
        people.append((i, f"{rng.choice(first)} {rng.choice(last)}", address, 1.0))
        if i % 10 == 0:
            copies.append((10_000 + i, misspelt(people[-1][1]), misspelt(address), None))
    odd = [(1, None, "x", 1.0), (2, "x", None, 1.0), (3, "", "", 1.0), people[0], (9_999, " ", "?", None)]
    found = {(r.id, r.other_id): r.p_same for r in same_person_agents(spark.createDataFrame(people + copies + odd, PROFILES)).collect()}
    planted = {(i - 10_000, i) for i, *_ in copies}
    assert len(planted & found.keys()) >= 0.9 * len(planted) and len(found.keys() - planted) <= 0.1 * len(found)
    assert all(0.5 <= p <= 1 for p in found.values())
    assert same_person_agents(spark.createDataFrame([], PROFILES)).collect() == []


def test_forecast_repeats_a_steady_week():
    week = [10, 12, 11, 13, 9, 1, 0]
    ahead = forecast(week * 8, 28)
    assert [round(x) for x, _, _ in ahead] == week * 4
    assert all(0 <= low <= x <= high for x, low, high in ahead)
    assert len(forecast([3], 28)) == 28


def test_forecast_uses_only_what_had_arrived(spark):
    start = dt.datetime(2026, 6, 1)
    rows = []
    for day in range(1, 57):
        at = start - dt.timedelta(days=day, hours=-9)
        for country in ("Belgium", " NL", "Narnia"):
            rows.append((len(rows), 1, at, at, 5, "busy", country))
        rows.append((len(rows), 1, at, start, 5, "busy", "Belgium"))
    ahead = call_volume_forecast(spark.createDataFrame(rows + rows[:9], CALL_LOG)).collect()
    assert {(r.country, round(r.expected, 6)) for r in ahead} == {("Belgium", 1.0), ("Netherlands", 1.0)}
    assert len(ahead) == 56 and min(r.day for r in ahead) == start.date()
