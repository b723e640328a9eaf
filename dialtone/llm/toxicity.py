"""Toxic documents, and the sentences that make them so, learned from labels of whole documents.

Every sentence gets a probability from its words. A document is toxic if any
of its sentences is (noisy-or), and training fits the sentences' probabilities
to the documents' labels through that rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.text import RangeHashes, in_chunks

# Hashed features of words and their beginnings, and how many of them the classifier uses.
SLOTS = 1 << 20
FEATURES = 1024
# Lengths in bytes of the beginnings that count besides whole words.
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.3

_APART = np.ones(256, dtype=bool)
_APART[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(0x80, 0x100)]] = False
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[list(b".!?\n")] = True


@dataclass
class Sentences:
    """Features of the words of some texts, sentence by sentence."""

    slot: np.ndarray  # a feature each
    sentence: np.ndarray  # and the sentence it is in
    document: np.ndarray  # for each sentence, the text it is in
    start: np.ndarray  # and its bytes in ``raw``
    end: np.ndarray
    raw: bytes


def read_sentences(data: list[bytes]) -> Sentences:
    """A sentence ends at a full stop, question or exclamation mark, or line end. Only sentences with words count."""
    text = b"\n" + b"\n".join(data) + b"\n"
    raw = np.frombuffer(text.lower(), dtype=np.uint8)
    apart = _APART[raw]
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sentence_of_byte = np.cumsum(_ENDS_SENTENCE[raw])
    numbers, first, sentence = np.unique(sentence_of_byte[starts], return_index=True, return_inverse=True)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    hashes = RangeHashes(raw)
    slots, where = [hashes.of(starts, ends)], [sentence]
    for length in BEGINNINGS:
        long = ends - starts > length
        slots.append(hashes.of(starts[long], starts[long] + length) + np.uint64(length))
        where.append(sentence[long])
    first_byte = 1 + np.cumsum([0, *(len(x) + 1 for x in data)])
    return Sentences(
        slot=(np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64),
        sentence=np.concatenate(where),
        document=np.searchsorted(first_byte, starts[first], side="right") - 1,
        start=starts[first],
        end=ends[last],
        raw=text,
    )


def _in_parts(texts: list[str | None]) -> Iterator[tuple[int, Sentences]]:
    """The texts' sentences a part at a time, each with the place of its first text."""
    start = 0
    for chunk in in_chunks(texts):
        yield start, read_sentences(chunk)
        start += len(chunk)


@dataclass
class Classifier:
    """Weights by feature; a slot without one has weight 0."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        table = np.zeros(SLOTS, dtype=np.float32)
        table[self.slots] = self.weights
        logit = np.bincount(sentences.sentence, weights=table[sentences.slot], minlength=len(sentences.document))
        return 1 / (1 + np.exp(-np.clip(logit + self.bias, -30, 30)))


def any_of(scores: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each of n owners, the chance that at least one of its scores' events holds."""
    return -np.expm1(np.bincount(owner, weights=np.log1p(-np.minimum(scores, 1 - 1e-9)), minlength=n))


def train(texts: list[str | None], toxic: np.ndarray, rounds: int = 200) -> Classifier:
    """Fit a classifier of sentences to labels (0 or 1) of whole texts."""
    if not len(texts) or not toxic.any():
        return Classifier(np.empty(0, np.int64), np.empty(0), -30.0)
    seen = np.zeros((2, SLOTS), dtype=np.int32)
    for a, part in _in_parts(texts):
        pairs = np.unique(part.document[part.sentence] * SLOTS + part.slot)
        np.add.at(seen, (toxic[a + pairs // SLOTS], pairs % SLOTS), 1)
    # The features whose presence tells most about the label: the log-likelihood ratio of their counts.
    totals = np.bincount(toxic, minlength=2)
    overall = (seen.sum(axis=0) + 0.5) / (len(texts) + 1)
    tells = np.zeros(SLOTS)
    for own, total in zip(seen, totals):
        rate = (own + 0.5) / (total + 1)
        tells += own * np.log(rate / overall) + (total - own) * np.log((1 - rate) / np.maximum(1 - overall, 1e-9))
    tells[seen.sum(axis=0) < 3] = 0
    slots = np.sort(np.argsort(-tells, kind="stable")[:FEATURES])
    place = np.full(SLOTS, -1)
    place[slots] = np.arange(len(slots))

    feature, sentence, document, count = [], [], [], 0
    for a, part in _in_parts(texts):
        known = place[part.slot] >= 0
        feature.append(place[part.slot[known]])
        sentence.append(part.sentence[known] + count)
        document.append(part.document + a)
        count += len(part.document)
    feature, sentence, document = map(np.concatenate, (feature, sentence, document))

    # Gradient steps whose size adapts to each weight. Toxic texts weigh as much as all others together.
    balance = np.where(toxic == 1, totals[0] / max(1, totals[1]), 1.0) ** 0.5
    weights, bias = np.zeros(len(slots) + 1), -4.0
    weights[-1] = bias
    speed = np.full(len(weights), 1e-8)
    for _ in range(rounds):
        logit = np.bincount(sentence, weights=weights[feature], minlength=count) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        whole = np.clip(any_of(p, document, len(texts)), 1e-9, 1)
        pull = np.where(toxic == 1, -(1 - whole) / whole, 1.0) * balance
        slope = p * pull[document]
        change = np.append(np.bincount(feature, weights=slope[sentence], minlength=len(slots)), slope.sum())
        change[:-1] += 0.02 * weights[:-1]
        speed += change**2
        weights -= 0.5 * change / np.sqrt(speed)
    return Classifier(slots, weights[:-1], float(weights[-1]))


def document_scores(
    classifier: Classifier, texts: list[str | None], sentences: list[list[dict]] | None = None
) -> np.ndarray:
    """Scores of whole texts; toxic sentences are added to each text's list in ``sentences``, most toxic first."""
    scores = np.full(len(texts), 1 / (1 + np.exp(-classifier.bias)))
    for a, part in _in_parts(texts):
        p = classifier.sentence_scores(part)
        found = np.unique(part.document)
        scores[a + found] = any_of(p, part.document, found.max(initial=-1) + 1)[found]
        if sentences is not None:
            toxic = np.flatnonzero(p >= THRESHOLD)
            for i in toxic[np.argsort(-p[toxic], kind="stable")].tolist():
                text = part.raw[part.start[i] : part.end[i]].decode(errors="replace")
                sentences[a + part.document[i]].append({"score": p[i], "text": text})
    return scores


def fit(docs: DataFrame, labels: DataFrame, most: int = 8_000) -> Classifier:
    """Train on ``labels`` (``doc_id, toxic``), or an even sample of about ``most`` of them where there are more."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(
        "doc_id is not null and toxic in (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        found = train(rows["text"].tolist(), rows["toxic"].to_numpy())
        return pd.DataFrame({"slots": [found.slots], "weights": [found.weights], "bias": [found.bias]})

    # The sample's size is bounded, so one task holds it.
    found = rows.groupBy().applyInPandas(learn, "slots array<long>, weights array<double>, bias double").collect()
    if not found:
        return train([], np.empty(0, int))
    return Classifier(np.array(found[0]["slots"], dtype=np.int64), np.array(found[0]["weights"]), found[0]["bias"])


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score, sentences`` for every document, from its whole text alone.

    ``sentences`` holds those that are toxic themselves, most toxic first, each
    with its score. A text without words, or a null one, scores as a single
    sentence without known words would. Rows with the same id, or none, are
    scored each; an empty table gives an empty result.
    """
    schema = "doc_id long, score double, sentences array<struct<score:double,text:string>>"
    kind = pa.list_(pa.struct([("score", pa.float64()), ("text", pa.string())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sentences: list[list[dict]] = [[] for _ in texts]
            scores = document_scores(classifier, texts, sentences)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(sentences, kind)], names=["doc_id", "score", "sentences"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, schema)


def remove_toxic(docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(document_scores(classifier, batch.column(at).to_pylist()) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_at(spark, folder: str) -> DataFrame:
    """Toxicity of a folder's ``documents``, learned from three quarters of its ``labels``.

    The rest is held out: documents whose id, as text, has a CRC-32 that leaves 2 when divided by 4.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = score(docs, fit(docs, labels.where(~held_out)))
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences"
    )
