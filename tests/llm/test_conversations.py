"""Repaired conversations against a search through all edits, on made-up turns."""

import hashlib
import random

import pytest

from dialtone.llm.conversations import Repair

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        core = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        found.append(fault)
        seen.add((role, text))
    return found


def cheapest(turns, faults):
    """Cost, audit and result of the best edits, kept whole for every state."""
    best = {"": (0, "", ())}

    def keep(found, state, cost, audit, result):
        if state is not None and (state not in found or (cost, audit) < found[state][:2]):
            found[state] = cost, audit, result

    def insert(found):
        for _ in range(3):
            for state, (cost, audit, result) in list(found.items()):
                for role in ("user", "assistant"):
                    keep(found, FOLLOWS.get((state, role[0])), cost + 5, audit + "I", (*result, f"{role}:"))

    insert(best)
    for (role, text), fault in zip(turns, faults):
        after = {}
        for state, (cost, audit, result) in best.items():
            keep(after, state, cost + 2, audit + "D", result)
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            keep(after, FOLLOWS.get((state, role[:1])), cost + extra, audit + "K", (*result, f"{role}:{text}"))
            for new in ("user", "assistant"):
                keep(after, FOLLOWS.get((state, new[0])), cost + extra + 1, audit + "R", (*result, f"{new}:{text}"))
        insert(after)
        best = after
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("turns_per_piece", [1, 3, 1000])
def test_equals_a_search_through_all_edits(spark, turns_per_piece):
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No", "Why?", "", " \n", "More."]
    conversations = {
        i: [(rng.choice(roles), rng.choice(texts) + rng.choice(["", f" {k}."])) for k in range(rng.randrange(1, 14))]
        for i in range(150)
    }
    rows = [(i, 2 * k, *turn) for i, turns in conversations.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    repair = Repair(spark.createDataFrame(rows, SCHEMA), turns_per_piece)
    results = {}
    for r in sorted(repair.turns().collect(), key=lambda r: r.place):
        results.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    report = {r.conv_id: r for r in repair.report().collect()}
    assert report.keys() == conversations.keys()
    for i, turns in conversations.items():
        turns = [(role or " ", text) for role, text in turns]
        faults, r = faults_of(turns), report[i]
        cost, audit, result = cheapest(turns, faults)
        initials = "".join(role[0] for role, _ in turns)
        assert (r.cost, r.audit, results.get(i, [])) == (cost, audit, list(result))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(result).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(turns) - 1))
        assert r.gaps == len(turns) - 1


def test_odd_rows(spark):
    long = "word " * 50_000 + "."
    rows = [
        (None, None, None, None),
        (1, 0, "user", "Hi."),
        (1, 0, "user", "Hi."),
        (1, None, "user", "First."),
        (1, 7, "assistant", long),
        (2, None, "user", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "2 AS copies", "'x' AS content")
    more = spark.createDataFrame([(1,), (3,)], "conv_id long")
    report = {r.conv_id: r for r in Repair(turns).report(more).collect()}
    assert {i: (r.gaps, r.audit, r.cost) for i, r in report.items()} == {
        None: (0, "D", 2),
        1: (6, "DKDK", 4),
        2: (0, "D", 2),
        3: (0, "", 0),
    }
    assert report[1].repaired_sha256 == hashlib.sha256(f"user:Hi.\nassistant:{long}".encode()).hexdigest()
    assert report[3].repaired_sha256 == hashlib.sha256().hexdigest()
    assert Repair(turns.limit(0)).report().collect() == []
