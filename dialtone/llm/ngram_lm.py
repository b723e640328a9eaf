"""Scoring documents with a word-pair language model by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it occurs at all, and an even share for every word. How
much each counts depends on how often the word before was seen; those mixture
weights are learned by expectation-maximisation on documents left out of the
counts.

Counts are exact and cover every learning document, and no table of them is
ever in one place. Documents travel in packs. A pack sends its distinct words
and pairs to the tasks that count them (each owns a range of hashes) and gets
back their counts over all packs, in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.text import chain, word_hashes
from dialtone.session import scratch_path

# Stands after each document's words, and before its first one.
END = np.uint64(0x5851F42D4C957F2D)
# Tokens for each counting task, and characters for each pack (more only where one document has more).
TOKENS_PER_TASK = 3_000_000
PACK = 8_000_000
# Seven parts of the documents: one is never learned from, one is left out of the counts that the weights are fitted on.
PARTS, HELD_OUT, LEFT_OUT = 7, 2, 3
# The posterior shares of the estimates are taken at ratios rounded to an eighth of a doubling.
STEPS = 8

_PACKS = "left_out boolean, doc_ids array<long>, named array<boolean>, held_out array<boolean>, n_words array<long>, words binary"


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs of documents with their texts compressed together; those left out of the counts go apart."""
    for batch in batches:
        rows = batch.drop_columns(["doc_id"]).to_pandas()
        # Ids stay whole numbers; those that are missing count as 0 and are marked.
        rows["named"] = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        rows["doc_id"] = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
        for left_out, own in rows.groupby(rows["part"] == LEFT_OUT):
            for _, part in own.groupby(own["text"].str.len().fillna(0).cumsum() // PACK):
                _, offsets = word_hashes(part["text"])
                text = "\n".join(part["text"].fillna("")).encode()
                yield pa.RecordBatch.from_pydict(
                    {
                        "left_out": [bool(left_out)],
                        "doc_ids": [part["doc_id"].to_numpy()],
                        "named": [part["named"].to_numpy()],
                        "held_out": [(part["part"] == HELD_OUT).tolist()],
                        "n_words": [np.diff(offsets)],
                        "words": [zlib.compress(text, 1)],
                    },
                    schema=pa.schema(
                        [
                            ("left_out", pa.bool_()),
                            ("doc_ids", pa.list_(pa.int64())),
                            ("named", pa.list_(pa.bool_())),
                            ("held_out", pa.list_(pa.bool_())),
                            ("n_words", pa.list_(pa.int64())),
                            ("words", pa.binary()),
                        ]
                    ),
                )


@dataclass
class Tokens:
    """A pack's tokens: its words, and an end after each document's."""

    document: np.ndarray  # by token
    words: np.ndarray  # distinct, sorted
    word: np.ndarray  # by token, its place among them
    before: np.ndarray  # and that of the word before it
    pairs: np.ndarray  # distinct, sorted
    pair: np.ndarray


def _read_tokens(pack: dict) -> Tokens:
    n_words = np.asarray(pack["n_words"], dtype=np.int64)
    hashes, _ = word_hashes(zlib.decompress(pack["words"]).decode().split("\n"))
    tokens = np.insert(hashes, np.cumsum(n_words), END)
    words, word = np.unique(tokens, return_inverse=True)
    before = np.append(np.searchsorted(words, END), word[:-1])
    pairs, pair = np.unique(chain(np.append(END, tokens), 2), return_inverse=True)
    return Tokens(np.repeat(np.arange(len(n_words)), n_words + 1), words, word, before, pairs, pair)


def _owner(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """The counting task of each hash; larger hashes have the same or a later one."""
    return ((hashes >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)


def _write_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit numbers, by their differences: the two highest bytes of these are nearly always 0."""
    planes = np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return len(keys).to_bytes(8, "little") + planes[:, :6].tobytes() + zlib.compress(planes[:, 6:].tobytes(), 1)


def _read_keys(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.empty((n, 8), dtype=np.uint8)
    planes[:, :6] = np.frombuffer(data, np.uint8, 6 * n, 8).reshape(n, 6)
    planes[:, 6:] = np.frombuffer(zlib.decompress(data[8 + 6 * n :]), np.uint8).reshape(n, 2)
    return np.cumsum(planes.view("<u8").ravel(), dtype=np.uint64)


def _write_counts(counts: np.ndarray) -> bytes:
    """Whole numbers in as many bytes each as the largest needs; the first byte says how many."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or counts.max(initial=0) < 1 << 8 * w)
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def _read_counts(rows: Iterable[bytes]) -> np.ndarray:
    parts = [np.frombuffer(row, f"<u{row[0]}", offset=1).astype(np.int64) for row in rows]
    return np.concatenate([np.empty(0, np.int64), *parts])


def _asker(tasks: int):
    schema = pa.schema(
        [("task", pa.int64()), ("pack", pa.int64()), ("pairs", pa.bool_()), ("left_out", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())]
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A pack's distinct words and pairs with their counts in its learning documents, by counting task."""
        for batch in batches:
            for pack in batch.to_pylist():
                tokens = _read_tokens(pack)
                learned = ~np.asarray(pack["held_out"], dtype=bool)[tokens.document]
                for pairs, keys, place in ((False, tokens.words, tokens.word), (True, tokens.pairs, tokens.pair)):
                    counts = np.bincount(place, weights=learned, minlength=len(keys)).astype(np.int64)
                    owner = _owner(keys, tasks)
                    found, first = np.unique(owner, return_index=True)
                    for task, a, b in zip(found.tolist(), first, np.append(first[1:], len(keys))):
                        own = _write_keys(keys[a:b]), _write_counts(counts[a:b])
                        row = (task, pack["pack"], pairs, pack["left_out"], *own)
                        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, schema.types)], schema=schema)

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Counts over all packs for the keys of each row: in all learning documents, and in those left out."""
    keys = [_read_keys(row) for row in asked["keys"]]
    ends = np.cumsum(list(map(len, keys)))
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = _read_counts(asked["counts"])
    left_out = np.repeat(asked["left_out"].to_numpy(), np.diff(np.append(0, ends)))
    # Sums of whole numbers, exact up to 2**53.
    total = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
    apart = np.bincount(place, weights=counts * left_out, minlength=len(distinct)).astype(np.int64)
    cut = lambda x: [_write_counts(part) for part in np.split(x[place], ends[:-1])]
    known = [int((total > 0).sum()), int((total > apart).sum())]
    return pd.DataFrame(
        {
            "pack": asked["pack"],
            "left_out": asked["left_out"],
            "pairs": asked["pairs"],
            "task": asked["task"],
            "total": cut(total),
            "apart": cut(apart),
            # Once for the task: how many distinct keys there are, in all and without the documents left out.
            "distinct": [known] + [[0, 0]] * (len(asked) - 1),
        }
    )


_ANSWERS = "pack long, left_out boolean, pairs boolean, task long, total binary, apart binary, distinct array<long>"


def _counts_of(answers: pd.DataFrame, pairs: bool, fitting: bool) -> np.ndarray:
    """Counts of a pack's distinct words or pairs in order; for fitting, without the documents left out."""
    own = answers[answers["pairs"] == pairs].sort_values("task")
    total = _read_counts(own["total"])
    return total - _read_counts(own["apart"]) if fitting else total


def _estimates(tokens: Tokens, words: np.ndarray, pairs: np.ndarray, n: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token the bucket of the word before it, and its probability by pair, by word, and by even share."""
    before = words[tokens.before]
    after = pairs[tokens.pair] / np.maximum(before, 1)
    alone = words[tokens.word] / max(n, 1)
    even = np.full(len(alone), 1 / (distinct + 1))
    return np.log2(before + 1).astype(np.int64), np.stack([after, alone, even])


def _event_counter(n: int, distinct: int):
    def count(packs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """How many tokens have which bucket and which ratios of their estimates to an even share."""
        if not len(packs):
            return pd.DataFrame({"bucket": [], "after": [], "alone": [], "tokens": []})
        tokens = _read_tokens(packs.iloc[0])
        counts = (_counts_of(answers, pairs, fitting=True) for pairs in (False, True))
        bucket, (after, alone, even) = _estimates(tokens, *counts, n, distinct)
        step = lambda x: np.where(x > 0, np.rint(np.log2(np.maximum(x, 1e-300) / even) * STEPS), -(10**6)).astype(np.int64)
        events = pd.DataFrame({"bucket": bucket, "after": step(after), "alone": step(alone)})
        return events.value_counts().rename("tokens").reset_index()

    return count


def mixture_weights(events: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates by bucket (rows), by expectation-maximisation.

    ``events`` has a row for each ``bucket, after, alone`` with its number of ``tokens``.
    """
    weights = np.full((64, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # nothing is known to follow a word never seen
    if not len(events):
        return weights
    bucket, tokens = events["bucket"].to_numpy(), events["tokens"].to_numpy()
    ratios = [np.exp2(events[x].to_numpy() / STEPS) for x in ("after", "alone")]
    ratios = np.stack([*ratios, np.ones(len(events))], axis=1)
    for _ in range(rounds):
        share = weights[bucket] * ratios
        share *= (tokens / share.sum(axis=1))[:, None]
        # One token more of each kind keeps every weight above zero.
        weights = np.stack([np.bincount(bucket, weights=x, minlength=64) for x in share.T], axis=1) + 1
        weights[0, 0] = 0
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _scorer(weights: np.ndarray, n: int, distinct: int):
    def judge(packs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(packs):
            return pd.DataFrame(columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
        pack = packs.iloc[0]
        tokens = _read_tokens(pack)
        words, pairs = (_counts_of(answers, pairs, fitting=False) for pairs in (False, True))
        bucket, estimates = _estimates(tokens, words, pairs, n, distinct)
        by_document = lambda x: np.bincount(tokens.document, weights=x, minlength=len(pack["n_words"]))
        seen = words[tokens.word]
        return pd.DataFrame(
            {
                "doc_id": pd.arrays.IntegerArray(np.array(pack["doc_ids"]), ~np.array(pack["named"], dtype=bool)),
                "held_out": pack["held_out"],
                "n_tokens": np.asarray(pack["n_words"]) + 1,
                "n_known": by_document(seen > 0).astype(np.int64),
                "train_tokens": n,
                "base_score": by_document(np.log10((seen + 1) / (n + distinct + 1))),
                "score": by_document(np.log10((weights[bucket] * estimates.T).sum(axis=1))),
            }
        )

    return judge


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. The model learns from all documents but those held out, whose id,
    as text, has a CRC-32 that leaves 2 when divided by 7. Tokens are the words
    (A-Z in lower case) and an end. ``base_score`` counts single words only,
    each once more than seen; ``n_known`` tokens were seen in learning.

    A null text counts as an empty one: a single end. A row without an id is
    learned from. Rows with the same id are scored each. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession

    def saved(df: DataFrame, name: str, schema: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % PARTS, F.lit(0)).cast("int").alias("part")
    rows = docs.select(F.col("doc_id").cast("long"), part, F.col("text").cast("string"))
    packs = rows.mapInArrow(_pack_documents, _PACKS).withColumn("pack", F.monotonically_increasing_id())
    packs = saved(packs, "packs", f"{_PACKS}, pack long")

    each = packs.select("left_out", F.explode(F.arrays_zip("n_words", "held_out")).alias("doc"))
    learned = each.where("not doc.held_out").groupBy("left_out").agg(F.sum(F.col("doc.n_words") + 1).alias("tokens"))
    tokens = {r["left_out"]: r["tokens"] for r in learned.collect()}
    n, fitted_n = sum(tokens.values()), tokens.get(False, 0)
    asked = packs.mapInArrow(
        _asker(1 + n // TOKENS_PER_TASK),
        "task long, pack long, pairs boolean, left_out boolean, keys binary, counts binary",
    )
    answers = saved(asked.groupBy("task", "pairs").applyInPandas(_answer, _ANSWERS), "counts", _ANSWERS)
    known = answers.where("not pairs").select(F.sum(F.col("distinct")[0]), F.sum(F.col("distinct")[1])).first()
    distinct, fitted_distinct = (x or 0 for x in known)

    # As many rows as there are buckets and steps, however many documents.
    events = (
        packs.where("left_out")
        .groupBy("pack")
        .cogroup(answers.where("left_out").groupBy("pack"))
        .applyInPandas(_event_counter(fitted_n, fitted_distinct), "bucket long, after long, alone long, tokens long")
        .groupBy("bucket", "after", "alone")
        .agg(F.sum("tokens").alias("tokens"))
        .toPandas()
    )
    return (
        packs.groupBy("pack")
        .cogroup(answers.groupBy("pack"))
        .applyInPandas(
            _scorer(mixture_weights(events), n, distinct),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def score_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of a folder's ``documents``."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
