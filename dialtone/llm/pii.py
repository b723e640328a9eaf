"""Finding personal data in documents, and masking it.

Addresses, card and phone numbers that follow a strict form always count. Other
candidates are weaker: several labelers look at each one's form, its words and
what stands before it, and vote. Expectation-maximisation over the counts of
all vote patterns estimates how reliable each labeler is; its judgement then
trains the classifier that decides on every span. Only built-in expressions
touch the texts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java patterns with possessive repeats, which never try a long text again from within.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Without one of these, a text has no match.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# Weaker forms: an address with its signs written out, a local phone number, a national number, a bank account, a person.
WEAK = {
    "spelled_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "local_phone": r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "bank_account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "person": r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sra?)\.? [A-Z][a-z]{2,}(?: [A-Z][a-z]{2,})?",
}
_ANY_WEAK = "|".join(f"(?:{p})" for p in WEAK.values())

# Well-known given names, mail hosts and bank countries.
GAZETTEER = (
    r"\b(?:Anna|Carlos|David|Elena|Emma|Hans|James|Jean|John|Juan|Laura|Maria|Marie|Michael|Paul|Peter|Robert|Sarah|Thomas)\b"
    r"|gmail|hotmail|outlook|yahoo|^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL)[0-9]{2}"
)
CUES = r"(?i)\b(?:account|address|call|contact|e-?mail|fax|iban|name|phone|reach|signed|ssn|social|tel|write)\b"
COUNTER_CUES = r"(?i)\b(?:build|figure|invoice|isbn|model|order|page|part|ref|release|section|serial|version)\b"
LABELERS = ("form", "gazetteer", "context")

_SPANS = "array<struct<start:int,end:int,match:string,before:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Start, end, match and the text before each match, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            pair["found"].alias("match"),
            F.substring(pair["between"], -40, 40).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, first, step)["spans"]).otherwise(F.array().cast(_SPANS))


def _passes_luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the check of card numbers: every other digit counts twice, less 9 if over 9."""
    digits = F.lpad(digits, 19, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = [F.substring(doubled if i % 2 == 0 else digits, i, 1).cast("int") for i in range(1, 20)]
    return reduce(Column.__add__, total) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _base_spans(text: Column, kind: str) -> Column:
    spans = F.filter(_matches(text, BASE[kind]), lambda x: _is_valid(kind, x["match"]))
    if kind not in _NEEDS:
        return spans
    return F.when(F.contains(text, F.lit(_NEEDS[kind])), spans).otherwise(F.array().cast(_SPANS))


def _weak_kind(match: Column) -> Column:
    return F.coalesce(*(F.when(match.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in WEAK.items()), F.lit("other"))


def _votes(match: Column, before: Column) -> list[Column]:
    """For, against, or no vote (1, -1, 0) by each of ``LABELERS``."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    repeated = digits.rlike(r"^([0-9])\1*$") | digits.rlike("^(?:000|666|9)")
    return [
        F.when((digits != "") & repeated, -1).otherwise(F.when(match.rlike(r"^[^0-9]*$|[0-9]{4}"), 1).otherwise(0)),
        F.when(match.rlike(GAZETTEER), 1).otherwise(0),
        F.when(before.rlike(COUNTER_CUES), -1).otherwise(F.when(before.rlike(CUES), 1).otherwise(0)),
    ]


def _weak_spans(text: Column) -> Column:
    """Candidates with their kind and votes."""
    return F.transform(
        _matches(text, _ANY_WEAK),
        lambda x: F.struct(
            _weak_kind(x["match"]).alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
            F.array(*_votes(x["match"], x["before"])).alias("votes"),
        ),
    )


def estimate_truth(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 30) -> list[float]:
    """For each (kind, votes, count), how likely it is to be personal data.

    Votes are independent given the truth; a labeler's rates of each vote are
    shared by all kinds, the share of true spans is by kind.
    """
    truth = [1 / (1 + math.exp(-1.5 * sum(votes))) for _, votes, _ in patterns]
    for _ in range(rounds):
        share: dict[str, list[float]] = {}
        # To begin with, a labeler's vote is more likely right than wrong, by a few votes' weight.
        rate = [{(side, v): 3.0 + (2 * side - 1) * 2 * v for side in (0, 1) for v in (-1, 0, 1)} for _ in LABELERS]
        for (kind, votes, n), p in zip(patterns, truth):
            own = share.setdefault(kind, [1.0, 1.0])
            for side, weight in ((1, n * p), (0, n * (1 - p))):
                own[side] += weight
                for labeler, vote in zip(rate, votes):
                    labeler[side, vote] += weight
        for labeler in rate:
            for side in (0, 1):
                total = sum(labeler[side, v] for v in (-1, 0, 1))
                for v in (-1, 0, 1):
                    labeler[side, v] /= total
        truth = []
        for kind, votes, _ in patterns:
            true, false = (
                share[kind][side] * math.prod(r[side, v] for r, v in zip(rate, votes)) for side in (1, 0)
            )
            truth.append(true / (true + false))
    return truth


def train_classifier(patterns: list[tuple[str, tuple[int, ...], int]], truth: list[float]) -> dict:
    """Logistic regression on kind and votes, with each pattern's estimated truth as its label."""
    weights = dict.fromkeys([*WEAK, "other", *((i, v) for i in range(len(LABELERS)) for v in (-1, 1))], 0.0)
    total = sum(n for _, _, n in patterns) or 1
    for _ in range(300):
        slope = {k: 0.001 * w for k, w in weights.items()}
        for (kind, votes, n), p in zip(patterns, truth):
            own = [kind, *((i, v) for i, v in enumerate(votes) if v)]
            error = n / total * (1 / (1 + math.exp(-sum(weights[k] for k in own))) - p)
            for k in own:
                slope[k] += error
        weights = {k: w - 2 * slope[k] for k, w in weights.items()}
    return weights


def _accepted(weights: dict) -> Column:
    """The weak candidates in column ``weak`` that the classifier takes for personal data."""

    def score(span: Column) -> Column:
        terms = [F.when(span["kind"] == kind, w).otherwise(0.0) for kind, w in weights.items() if isinstance(kind, str)]
        terms += [F.when(span["votes"][k[0]] == k[1], w).otherwise(0.0) for k, w in weights.items() if isinstance(k, tuple)]
        return reduce(Column.__add__, terms)

    return F.filter("weak", lambda x: score(x) > 0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents in a struct ``doc``, with ``base`` and ``added`` spans (``kind, start, end``, in code points).

    Base spans are ordered by kind, then start; no added span overlaps one. Two passes over the texts: one
    counts the labelers' votes, which trains the classifier, one decides.
    """
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    weak = rows.select("doc", _weak_spans(text).alias("weak"))
    # A row for each pattern of kind and votes, of which there are fewer than 200.
    counted = weak.select(F.explode("weak").alias("x")).groupBy("x.kind", "x.votes").count().collect()
    patterns = sorted((r["kind"], tuple(r["votes"]), r["count"]) for r in counted)
    weights = train_classifier(patterns, estimate_truth(patterns))
    found = weak.select(
        "doc", _accepted(weights).alias("added"), *(_base_spans(text, kind).alias(f"base_{kind}") for kind in BASE)
    )
    named = lambda kind: F.transform(
        f"base_{kind}", lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    )
    found = found.select("doc", "added", F.concat(*map(named, BASE)).alias("base"))
    apart = F.filter(
        F.transform("added", lambda x: F.struct(*(x[c].alias(c) for c in ("kind", "start", "end")))),
        lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])),
    )
    return found.select("doc", "base", apart.alias("added"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``:
    counts of the spans of strict form and a digest of their list, then all
    spans, with those the classifier adds. A span reads ``kind:start:end``.

    A null text counts as an empty one and has none. Rows with the same id, or
    none, are searched each. Other columns are ignored; an empty table gives an
    empty result.
    """
    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        *(_count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", "added")).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets.

    All rows and columns are returned; only ``text`` changes, and ``n_chars``
    with it where there is such a column. A null text stays null. Of spans that
    overlap, the first is replaced, and the rest of the later one with it.
    """
    text = F.col("doc.text")
    spans = F.array_sort(F.transform(F.concat("base", "added"), lambda x: F.struct(x["start"], x["end"], x["kind"])))
    first = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def step(so_far: Column, span: Column) -> Column:
        start, end, kind = span["start"] + 1, span["end"] + 1, span["kind"]
        between = F.substring(text, so_far["at"], start - so_far["at"])
        more = F.when(start >= so_far["at"], F.concat(between, F.lit("["), F.upper(kind), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(so_far["at"], end).alias("at"), F.concat(so_far["text"], more).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"], F.length(text)))
    masked = find_personal_data(docs).withColumn(
        "masked", F.when(F.size(spans) > 0, F.aggregate(spans, first, step, rest)).otherwise(text)
    )
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed = F.length("masked").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.size(spans) > 0, changed).otherwise(F.col("doc.n_chars"))
    return masked.select([new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def personal_data_spans_at(spark, folder: str) -> DataFrame:
    """Personal data in a folder's ``documents``."""
    return personal_data_spans(spark.read.parquet(f"{folder}/documents.parquet"))
