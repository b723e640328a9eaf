"""Repairing the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, the assistant speaking last. Blank and repeated
turns must go; every other turn may be kept, given another role or deleted, and
empty turns may be put in.

The cheapest edits are a shortest path through four states (Viterbi). Long
conversations are cut into pieces that are worked on in parallel: costs to the
end are followed backwards through a piece from every cost vector that can
stand behind it. Only differences within a vector matter, so few vectors exist
and runs that differ by a constant continue as one. Pieces are then stitched
together, run again with the true costs behind them, and edits are read off
from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.session import scratch_path

DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
TRUNCATED = 5  # added for a truncated turn that stays

# What a conversation has so far: nothing, a system turn, a user's turn last, an assistant's turn last.
NOTHING, OPENED, ASKED, ANSWERED = range(4)
FOLLOWING = (ASKED, ASKED, ANSWERED, ASKED)
ROLE = {ASKED: "user", ANSWERED: "assistant"}
WHITE = " \t\n\x0b\f\r"

Vector = tuple[int, ...]


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(c, COST[INSERT] + costs[FOLLOWING[state]]) for state, c in enumerate(costs)]
    return costs


END: Vector = tuple(_with_inserts([0, 99, 99, 0]))


def _options(state: int, after: Vector, turn: str) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn, the states they lead to and their costs to the end.

    ``turn`` is its role's initial, in capitals if it is truncated, or ``-`` if it has to go.
    """
    yield DELETE, state, COST[DELETE] + after[state]
    if turn == "-":
        return
    extra = TRUNCATED if turn.isupper() else 0
    follows = FOLLOWING[state]
    if turn.lower() == "s" and state == NOTHING:
        yield KEEP, OPENED, COST[KEEP] + extra + after[OPENED]
    if turn.lower() == ROLE[follows][0]:
        yield KEEP, follows, COST[KEEP] + extra + after[follows]
    yield RENAME, follows, COST[RENAME] + extra + after[follows]


def _costs(after: Vector, turn: str) -> list[int]:
    return _with_inserts([min(cost for *_, cost in _options(state, after, turn)) for state in range(4)])


@cache
def costs_before(after: Vector, turn: str) -> Vector:
    """Costs to the end before a turn, by state, from those after it; both count from their smallest."""
    costs = _costs(after, turn)
    return tuple(c - min(costs) for c in costs)


@cache
def edits(state: int, after: Vector, turn: str) -> tuple[str, int]:
    """The cheapest edits at a turn, least in ASCII order among equals, and the state after them."""
    costs, made = _costs(after, turn), ""
    while True:
        options = [(edit, to) for edit, to, cost in _options(state, after, turn) if cost == costs[state]]
        if COST[INSERT] + costs[FOLLOWING[state]] == costs[state]:
            options.append((INSERT, FOLLOWING[state]))
        edit, state = min(options)
        made += edit
        if edit != INSERT:
            return made, state


def closing(state: int) -> str:
    """Inserts that end a conversation."""
    return INSERT * (END[state] // COST[INSERT])


def _all_vectors() -> list[Vector]:
    found = [END]
    for vector in found:
        found += {costs_before(vector, turn) for turn in "suaxSUAX-"}.difference(found)
    return found


VECTORS = _all_vectors()
NUMBER = {vector: i for i, vector in enumerate(VECTORS)}


def speculate(turns: str) -> list[int]:
    """The cost vector before ``turns`` for every one that can stand behind them, as places in ``VECTORS``."""
    runs, own = VECTORS, range(len(VECTORS))
    for turn in reversed(turns):
        before = [costs_before(vector, turn) for vector in runs]
        runs = list(dict.fromkeys(before))
        if len(runs) < len(before):  # some now differ by a constant only
            place = {vector: i for i, vector in enumerate(runs)}
            own = [place[before[i]] for i in own]
    return [NUMBER[runs[i]] for i in own]


def backward(turns: str, behind: int) -> list[Vector]:
    """The cost vector after each of the turns, given the one behind the last."""
    vector, found = VECTORS[behind], []
    for turn in reversed(turns):
        found.append(vector)
        vector = costs_before(vector, turn)
    return found[::-1]


def _described(turns: DataFrame) -> DataFrame:
    """The turns with a digest of their content and whether they are blank or stop short."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    end = F.rtrim(text, F.lit(WHITE))
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )


def _cut(turns_per_piece: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes pieces of sorted rows; a piece is of one conversation."""

    def piece(rows: list[tuple]) -> dict:
        conv_ids, turns, contents, copies, signs, initials, places = zip(*rows)
        signs = "".join(signs)
        values = conv_ids[0], places[0], signs, "".join(initials), copies, turns, contents, speculate(signs)
        return dict(zip(_PIECE.names, values))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, rows = [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (row[0] != rows[0][0] or len(rows) == turns_per_piece):
                    made.append(piece(rows))
                    rows = []
                    if len(made) == 500:
                        yield pa.RecordBatch.from_pylist(made, _PIECE)
                        made = []
                rows.append(row)
        if rows:
            made.append(piece(rows))
        yield pa.RecordBatch.from_pylist(made, _PIECE)

    return cut


_PIECE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("place", pa.int64()),
        ("signs", pa.string()),
        ("initials", pa.string()),
        ("copies", pa.list_(pa.int64())),
        ("turns", pa.list_(pa.int64())),
        ("contents", pa.list_(pa.binary())),
        ("before", pa.list_(pa.int32())),
    ]
)
_PIECES = (
    "conv_id long, place long, signs string, initials string, copies array<long>, turns array<long>, "
    "contents array<binary>, before array<int>"
)


def _stitch(pieces: DataFrame, steps: Column, first: int, backwards: bool, out: str) -> DataFrame:
    """Adds ``out``: what the neighbouring pieces hand on to each piece.

    ``steps`` turns the number handed to a piece into the one that it hands on;
    a conversation's outermost piece is handed ``first``. Only these few numbers
    of a piece travel, in order, through the task of their conversation.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, now = None, first
        for batch in batches:
            handed = []
            for place, conv_id, step in zip(*(c.to_pylist() for c in batch.columns)):
                now = now if last == (conv_id,) else first
                last = (conv_id,)
                handed.append(now)
                now = step[now]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(handed, pa.int32())], names=["place", out])

    order = F.col("place").desc() if backwards else F.col("place").asc()
    small = pieces.select("place", "conv_id", steps.alias("steps")).repartition("conv_id")
    return pieces.join(small.sortWithinPartitions("conv_id", order).mapInArrow(follow, f"place long, {out} int"), "place")


def _leaving(signs: str, behind: int) -> list[int]:
    """The states behind a piece, for each state in front of it."""
    runs = [NOTHING, OPENED, ASKED, ANSWERED]
    for turn, vector in zip(signs, backward(signs, behind)):
        runs = [edits(state, vector, turn)[1] for state in runs]
    return runs


def _edit(signs: str, initials: str, copies: list[int], behind: int, state: int, is_last: bool) -> tuple:
    """What the edits cost, how many neighbours may not follow each other, and each turn's edits.

    With the edits come the roles of the turns that they leave; null is the turn's own.
    """
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, made = 0, []

    def role() -> str:
        nonlocal state
        state = FOLLOWING[state]
        return ROLE[state]

    for k, (turn, count, vector) in enumerate(zip(signs, copies, backward(signs, behind))):
        own, to = edits(state, vector, turn)
        roles = [None if edit == KEEP else role() for edit in own if edit != DELETE]
        state = to
        cost += TRUNCATED * (turn.isupper() and own[-1] != DELETE)
        own += DELETE * (count - 1)
        illegal += count - 1
        if is_last and k == len(signs) - 1:
            own += (inserts := closing(state))
            roles += [role() for _ in inserts]
        cost += sum(map(COST.__getitem__, own))
        made.append((own, roles))
    return cost, illegal, made


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's turns, which come in order, however many there are."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), ""
        for _, role, text in turns:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield pa.RecordBatch.from_pydict(
            {"conv_id": pa.array([conv_id], pa.int64()), "repaired_sha256": [digest.hexdigest()]}
        )


def _same(*columns: str) -> Column:
    """Equal in these columns and their twins marked with ``_``; null equals null."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


class Repair:
    """The cheapest edits that make conversations sound, and their results.

    Takes turns (``conv_id, turn, role, text``) in order of ``turn`` (null
    first), then role, then a digest of the content. Of equal turns of a
    conversation all but the first are repeats. A null role or text counts as one
    space, so such a turn never stays as it is; a null ``conv_id`` is a
    conversation of its own. Other columns are ignored; an empty table gives
    empty results.
    """

    def __init__(self, turns: DataFrame, turns_per_piece: int = 20_000):
        self._spark = turns.sparkSession
        self._turns = _described(turns)
        self._distinct = self._saved("turns", self._find_repeats())
        self._pieces = self._saved("edits", self._find_edits(turns_per_piece))

    def _saved(self, name: str, rows: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, name)
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def _find_repeats(self) -> DataFrame:
        """One light row for each distinct turn, with the number of its copies."""
        key = ["conv_id", "turn", "content"]
        distinct = self._turns.groupBy(*key, "role", "blank", "truncated").agg(F.count(F.lit(1)).alias("copies"))
        # The same content may return at very many turns, so its first place is found by
        # aggregation and joined on a key that no two rows share.
        first = distinct.groupBy("conv_id", "content").agg(F.min(F.struct("turn")).alias("at"))
        first = first.select(F.col("conv_id").alias("_conv_id"), F.col("at.turn").alias("_turn"), F.col("content").alias("_content"))
        return distinct.join(first, _same(*key), "left").select(
            *distinct.columns, F.col("_content").isNotNull().alias("is_first")
        )

    def _find_edits(self, turns_per_piece: int) -> DataFrame:
        initial = F.substring("role", 1, 1)
        initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
        must_go = F.col("blank") | ~F.col("is_first")
        sign = F.when(must_go, "-").when(F.col("truncated"), F.upper(initial)).otherwise(initial)
        order = ["conv_id", "turn", "role", "content"]
        sorted_turns = self._distinct.repartitionByRange(*order).sortWithinPartitions(*order)
        pieces = sorted_turns.select(
            "conv_id", "turn", "content", "copies", sign, initial, F.monotonically_increasing_id()
        ).mapInArrow(_cut(turns_per_piece), _PIECES)
        pieces = self._saved("pieces", pieces)
        pieces = _stitch(pieces, F.col("before"), NUMBER[END], True, "behind")
        leaving = F.udf(_leaving, "array<int>")
        pieces = _stitch(pieces, leaving("signs", "behind"), NOTHING, False, "state")
        whole = Window.partitionBy("conv_id").orderBy("place")
        edit = F.udf(_edit, "cost long, illegal long, turns array<struct<edits string, roles array<string>>>")
        edited = edit("signs", "initials", "copies", "behind", "state", F.lead("place").over(whole).isNull())
        seam = F.concat(F.lag(F.right("initials", F.lit(1))).over(whole), F.left("initials", F.lit(1)))
        return pieces.select(
            "conv_id", "place", "turns", "contents", edited.alias("edited"), (~seam.isin("su", "ua", "au")).alias("bad_seam")
        )

    def turns(self) -> DataFrame:
        """The repaired conversations: ``conv_id, place, role, text``, in order of ``place``."""
        rows = self._pieces.select(
            "conv_id", "place", F.posexplode(F.arrays_zip("turns", "contents", F.col("edited.turns").alias("made")))
        )
        rows = rows.select(
            "conv_id",
            F.col("col.turns").alias("turn"),
            F.col("col.contents").alias("content"),
            (F.col("place") + F.col("pos")).alias("at"),
            F.translate("col.made.edits", DELETE, "").alias("edits"),
            F.posexplode("col.made.roles").alias("k", "new_role"),
        )
        inserted = F.substring("edits", F.col("k") + 1, F.lit(1)) == INSERT
        key = ["conv_id", "turn", "content"]
        texts = self._turns.groupBy(*(F.col(c).alias(f"_{c}") for c in key)).agg(
            F.first("role").alias("role"), F.first("text").alias("text")
        )
        return (
            rows.withColumn("content", F.when(~inserted, F.col("content")))
            .join(texts, _same(*key), "left")
            .select(
                "conv_id",
                F.struct("at", "k").alias("place"),
                F.coalesce("new_role", "role").alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            )
        )

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """One row per conversation: its faults, the edits and a digest of the result.

        ``gaps`` counts the turn numbers missing between the first and the last,
        ``illegal`` the neighbours that may not follow each other. A turn counts
        for its first fault only: ``blank``, ``duplicate`` or ``truncated``.
        ``audit`` has the initials of the edits in order. ``conversations`` may
        name more (``conv_id``); without turns they have zeros and no text.
        """
        copies = F.col("copies")
        faults = self._distinct.groupBy("conv_id").agg(
            (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
            F.sum(F.when(F.col("blank"), copies)).alias("blank"),
            F.sum(F.when(~F.col("blank"), copies - F.col("is_first").cast("int"))).alias("duplicate"),
            F.count_if(F.col("truncated") & F.col("is_first") & ~F.col("blank")).alias("truncated"),
        )
        audits = F.sort_array(F.collect_list(F.struct("place", F.array_join("edited.turns.edits", "").alias("audit"))))
        costs = self._pieces.groupBy("conv_id").agg(
            F.sum(F.col("edited.illegal") + F.coalesce(F.col("bad_seam").cast("int"), F.lit(0))).alias("illegal"),
            F.sum("edited.cost").alias("cost"),
            F.array_join(audits["audit"], "").alias("audit"),
        )
        in_order = self.turns().repartition("conv_id").sortWithinPartitions("conv_id", "place")
        digests = in_order.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string")
        parts = [faults, costs, digests]
        if conversations is not None:
            parts.append(conversations.select(F.col("conv_id").cast("long")).distinct())
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        return rows.groupBy("conv_id").agg(
            *(F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts),
            F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
            F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
        )
