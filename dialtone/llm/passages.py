"""Removing passages that stand in an earlier document already.

Documents are parsed relative to each other. Their text falls into blocks whose
borders depend on the words around them alone, so copies fall into the same
blocks. All blocks are indexed under the smallest document that has them, and a
document's longest possible factors are runs of blocks that an earlier one has.
Where a factor ends, or where two different blocks have their rarest words in
common, shorter repeats are possible: only there windows are looked up one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.encoders import offsets_of, slices
from dialtone.llm.text import RangeHashes, mix
from dialtone.session import scratch_path

_ROWS = "key long, sign int, doc long, found boolean, settled boolean"
_SLICE = 1 << 20


class Parse:
    """Words, windows of ``size`` words and blocks of some texts.

    A window's anchor is the one of its runs of ``anchor`` words with the smallest
    hash. A block is a row of windows with the same anchor.
    """

    def __init__(self, texts: list[str | None], size: int, anchor: int):
        plain = [b" ".join((text or "").encode().split()) for text in texts]
        self.n_words = np.array([x.count(b" ") + 1 if x else 0 for x in plain], dtype=np.int64)
        self.raw = np.frombuffer(b"".join([x + b" " for x in plain if x]), dtype=np.uint8)
        self.ends = np.flatnonzero(self.raw == 0x20)
        self.starts = np.append(0, self.ends + 1)[:-1]
        self._hashes, self._signs = RangeHashes(self.raw), RangeHashes(~self.raw)
        self._size = size

        text_of = np.repeat(np.arange(len(texts)), self.n_words)
        place = np.arange(len(self.ends))
        self.windows = np.flatnonzero(place + size <= offsets_of(self.n_words)[1:][text_of])
        runs = self._hashes.of(self.starts[: max(0, len(place) - anchor + 1)], self.ends[anchor - 1 :])
        rarest = runs[self.windows]
        for k in range(1, size - anchor + 1):
            rarest = np.minimum(rarest, runs[self.windows + k])
        new = np.append(True, (np.diff(self.windows) != 1) | (rarest[1:] != rarest[:-1]))[: len(rarest)]
        self.block_of_window = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(rarest))[: len(first)] - 1
        self.blocks = self.windows[first], self.windows[last] + size
        self.text_of_block = text_of[self.blocks[0]]
        self.anchors = rarest[first].astype(np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes, of 64 and 31 bits, of ranges of words; the second is never 0."""
        a, b = self.starts[starts], self.ends[ends - 1]
        return self._hashes.of(a, b).astype(np.int64), (self._signs.of(a, b) >> np.uint64(33)).astype(np.int32) | 1


class Noted:
    """The hashes noted for each text, to be looked up for many texts at once."""

    def __init__(self, lists: pa.Array):
        counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        keys = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self._known = np.unique(self._of(np.repeat(np.arange(len(lists)), counts), keys))

    @staticmethod
    def _of(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return mix(keys.astype(np.uint64) ^ mix(texts.astype(np.uint64) + np.uint64(1)))

    def have(self, texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.isin(self._of(texts, keys), self._known)


def _settle(keys: np.ndarray, signs: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """One row for each hash and document of a batch.

    Whatever the batch shows by itself is settled at once, so that a hash that
    very many documents have costs each batch one open row.
    """
    order = np.lexsort((docs, signs, keys))
    keys, signs, docs = keys[order], signs[order], docs[order]
    new = np.append(True, (np.diff(keys) != 0) | (np.diff(signs) != 0))[: len(keys)]
    once = new | np.append(True, np.diff(docs) != 0)[: len(keys)]
    keys, signs, docs, new = keys[once], signs[once], docs[once], new[once]
    shared = ~new | ~np.append(new[1:], True)[: len(new)]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (keys, signs, docs, ~new | shared & (signs == 0), ~new)],
        names=["key", "sign", "doc", "found", "settled"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose hash a smaller document has too, or any other one if ``sign`` is 0.

    Rows come in order of hash and document. A few anchors too many may pass.
    """
    before = [np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64)]
    for batch in batches:
        if not batch.num_rows:
            continue
        own = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        keys, signs, docs = (np.concatenate(x) for x in zip(before, own))
        new = np.append(True, (np.diff(keys) != 0) | (np.diff(signs) != 0))
        smallest = docs[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        shared = (signs == 0) & (~new | ~np.append(new[1:], False))
        found = ((docs > smallest) | shared)[len(before[0]) :] | own[3]
        before = [keys[-1:], signs[-1:], smallest[-1:]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[2][found]), pa.array(own[0][found]), pa.array(own[1][found] == 0)],
            names=["doc", "key", "is_anchor"],
        )


def _find_shared(rows: DataFrame) -> DataFrame:
    """``doc, key, is_anchor`` for the rows that ``_compare`` keeps."""
    meeting = rows.repartition(F.when(F.col("settled"), F.col("doc")).otherwise(F.col("key")))
    in_order = meeting.sortWithinPartitions("key", "sign", "doc").select("key", "sign", "doc", "found")
    return in_order.mapInArrow(_compare, "doc long, key long, is_anchor boolean")


def remove_repeated_passages(docs: DataFrame, size: int = 13, anchor: int = 5, with_texts: bool = True) -> DataFrame:
    """Documents without the words of passages that a document with a smaller id has too.

    A passage is ``size`` words in a row or more. Returns ``doc_id, n_words,
    n_removed, kept_sha256`` and, unless ``with_texts`` is false, ``kept``: the
    remaining words with single spaces between them.

    A null text has no words. Rows with the same id don't take words from each
    other; those without an id come after all others. Other columns are ignored;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    last = (1 << 63) - 1
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc"), F.col("text").cast("string").alias("text")
    )

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Parse]]:
        for start, end in slices(batch.column("text"), _SLICE):
            part = batch.slice(start, end - start)
            yield part, Parse(part.column("text").to_pylist(), size, anchor)

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, parse in parts(batch):
                own = part.column("doc").to_numpy()[parse.text_of_block]
                found.append((*parse.hashes(*parse.blocks), own))
                found.append((parse.anchors, np.zeros(len(own), np.int32), own))
            yield _settle(*map(np.concatenate, zip(*found)))

    def index_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part, parse in parts(batch):
                noted = Noted(part.column("keys"))
                of = parse.text_of_block
                open_ = noted.have(of, parse.anchors) & ~noted.have(of, parse.hashes(*parse.blocks)[0])
                windows = parse.windows[open_[parse.block_of_window]]
                own = part.column("doc").to_numpy()[of[parse.block_of_window[open_[parse.block_of_window]]]]
                found.append((*parse.hashes(windows, windows + size), own))
            yield _settle(*map(np.concatenate, zip(*found)))

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_texts

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, parse in parts(batch):
                noted, of = Noted(part.column("keys")), parse.text_of_block
                covered = np.zeros(len(parse.ends) + 1, np.int64)
                whole = noted.have(of, parse.hashes(*parse.blocks)[0])
                single = noted.have(of[parse.block_of_window], parse.hashes(parse.windows, parse.windows + size)[0])
                for starts, ends in ((b[whole] for b in parse.blocks), (parse.windows[single], parse.windows[single] + size)):
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, ends, -1)
                stays = np.cumsum(covered)[:-1] == 0
                lengths = parse.ends + 1 - parse.starts
                left = parse.raw[np.repeat(stays, lengths)].tobytes()
                words = offsets_of(parse.n_words)
                at = offsets_of(lengths * stays)[words].tolist()
                kept = [left[a:b][:-1] for a, b in zip(at[:-1], at[1:])]
                columns = [
                    pc.if_else(pc.equal(part.column("doc"), last), None, part.column("doc")),
                    pa.array(parse.n_words),
                    pa.array(np.diff(offsets_of(~stays)[words])),
                    pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                ]
                if with_texts:
                    columns.append(pa.array(kept, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])

    path = scratch_path(spark, "blocks")
    _find_shared(texts.mapInArrow(index_blocks, _ROWS)).write.parquet(path)
    noted = spark.read.schema("doc long, key long, is_anchor boolean").parquet(path)

    def with_keys(notes: DataFrame) -> DataFrame:
        return texts.join(notes.groupBy("doc").agg(F.collect_list("key").alias("keys")), "doc", "left")

    windows = _find_shared(with_keys(noted).mapInArrow(index_windows, _ROWS))
    return with_keys(noted.where("not is_anchor").unionByName(windows)).mapInArrow(remove, schema)


def remove_repeated_passages_at(spark, folder: str) -> DataFrame:
    """A folder's ``documents`` without repeated passages; counts and digests only."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), with_texts=False)
