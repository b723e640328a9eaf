"""Agents registered twice under different ids, found by name and address.

Pairs are only compared if they share a zip code or all letters of an address, and
the first word, the last word or all letters of a name in any order: a typing error
in one place leaves another to meet at. How much an agreement says is learned from the data: its frequency among
people drawn at random, and among pairs that are likely the same (a
Fellegi-Sunter model, fitted by expectation-maximisation).
"""

from __future__ import annotations

from collections.abc import Mapping
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.spelling import one_spelling

FIELDS = ("name", "address", "zip")
LEVELS = 4  # equal, nearly equal, different, unknown
Pattern = tuple[int, ...]


def _described(profiles: DataFrame) -> DataFrame:
    """One row per id, name and address, folded to what a person would call the same."""
    address = F.regexp_replace(F.lower("address"), r"[^\p{L}\p{N}]", "")
    rows = profiles.select("id", one_spelling("name").alias("name"), F.nullif(address, F.lit("")).alias("address"))
    zip_code = F.nullif(F.regexp_extract("address", r"\d{4}\p{L}{2}", 0), F.lit(""))
    return rows.where("name is not null and address is not null").distinct().withColumn("zip", zip_code)


def _level(field: str, near: int = 2) -> Column:
    """How well two values agree: a number below ``LEVELS``."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    edits = F.levenshtein(a, b, near)
    return F.when(a.isNull() | b.isNull(), 3).when(a == b, 0).when(edits >= 0, 1).otherwise(2).alias(field)


def _candidates(people: DataFrame) -> DataFrame:
    """Pairs that meet at a word of the name and a part of the address."""
    split = F.split("name", " ")
    letters = F.array_join(F.array_sort(F.split(F.translate("name", " ", ""), "")), "")
    words = (F.element_at(split, 1), F.element_at(split, -1), letters)
    places = (F.col("zip"), F.regexp_replace("address", r"\p{N}", ""))
    keys = F.array(*(F.struct(place.alias("place"), word.alias("word")) for place in places for word in words))
    known = F.filter(F.array_distinct(keys), lambda key: key["place"].isNotNull())
    keyed = people.select(F.explode(known).alias("key"), F.struct(*people.columns).alias("person"))
    other = keyed.select("key", F.col("person").alias("b"))
    pairs = keyed.select("key", F.col("person").alias("a")).join(other, "key").where("a.id < b.id")
    return pairs.select("a", "b").distinct()


def _chance_pairs(people: DataFrame, groups: int, each: int = 10) -> DataFrame:
    """Everyone beside ``each`` strangers: the next in an order that has nothing to do with who they are."""
    row = F.struct(*people.columns)
    order = Window.partitionBy(F.pmod(F.xxhash64("id"), F.lit(groups))).orderBy(F.xxhash64("id", F.lit(1)), "name")
    strangers = F.array(*(F.lead(row, k).over(order) for k in range(1, each + 1)))
    pairs = people.select(row.alias("a"), strangers.alias("strangers")).select("a", F.explode("strangers").alias("b"))
    return pairs.where("a.id <> b.id")


def learn(candidates: Mapping[Pattern, int], by_chance: Mapping[Pattern, int], people: int) -> dict[Pattern, float]:
    """The probability that a pair with a pattern of agreement is one person.

    Both tables count pairs by pattern; there are no more patterns than levels allow.
    """
    fields = range(len(FIELDS))
    strangers = sum(by_chance.values())
    different = [
        [(sum(n for p, n in by_chance.items() if p[f] == k) + 0.5) / (strangers + LEVELS / 2) for k in range(LEVELS)]
        for f in fields
    ]
    same = [[0.6, 0.3, 0.05, 0.05] for _ in fields]
    pairs = max(people * (people - 1) / 2, 1)
    share = sum(candidates.values()) / 2 / pairs
    found: dict[Pattern, float] = {}
    for _ in range(50):
        for p in candidates:
            yes = share * prod(same[f][p[f]] for f in fields)
            found[p] = yes / (yes + (1 - share) * prod(different[f][p[f]] for f in fields))
        weight = sum(n * found[p] for p, n in candidates.items())
        share = min(max(weight, 0.5) / pairs, 0.5)
        same = [
            [(sum(n * found[p] for p, n in candidates.items() if p[f] == k) + 0.1) / (weight + 0.1 * LEVELS) for k in range(LEVELS)]
            for f in fields
        ]
    return found


def same_person_agents(profiles: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``id, other_id, p_same`` for pairs of ids that are likely the same person.

    Only names and addresses count as evidence; people without either are never
    paired.
    """
    spark = profiles.sparkSession
    people = _described(profiles)
    levels = [_level(f) for f in FIELDS]
    pairs = _candidates(people).select(F.col("a.id").alias("id"), F.col("b.id").alias("other_id"), *levels)

    def patterns(rows: DataFrame) -> dict[Pattern, int]:
        return {tuple(r)[:-1]: r["count"] for r in rows.groupBy(*FIELDS).count().collect()}

    count = people.count()
    by_chance = _chance_pairs(people, 1 + count // 10_000).select(*levels)
    learned = learn(patterns(pairs), patterns(by_chance), count)
    schema = ", ".join(f"{f} int" for f in FIELDS) + ", p_same double"
    scores = spark.createDataFrame([(*pattern, p) for pattern, p in learned.items() if p >= at_least], schema)
    return pairs.join(scores, list(FIELDS)).groupBy("id", "other_id").agg(F.max("p_same").alias("p_same"))
