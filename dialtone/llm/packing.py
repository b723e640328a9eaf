"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.encoders import WordVocabularyEncoder, slices
from dialtone.session import scratch_path

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """The documents' token ids, ``end_id`` after each, cut into pieces of at most ``capacity`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordVocabularyEncoder(tokenizer)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for a, b in slices(texts, 3 << 20):
                ids, offsets = encoder.encode(texts.slice(a, b - a))
                rows = []
                for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), a):
                    own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                    for k, at in enumerate(range(0, len(own), capacity)):
                        part = own[at : at + capacity]
                        rows.append((row, k, at, len(part), zlib.crc32(part)))
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(at)).cast(pa.int64())]
                    + [pa.array(x, type=t) for x, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins below which these lengths can't be packed, from dual feasible functions.

    Each function maps lengths to shares of a bin such that no full bin exceeds
    1, so the sum of the shares is a lower bound. Lengths over ``capacity - k``
    count as whole bins and those under ``k`` as nothing, for every ``k``; then
    come the functions that round multiples of a bin's (j+1)-th part.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    items, total = np.cumsum(count), np.cumsum(count * size)
    k = np.arange(1, capacity // 2 + 1)
    large = items[capacity] - items[capacity - k]
    best = int(np.max(-(-(large * capacity + total[capacity - k] - total[k - 1]) // capacity)))
    for j in range(1, 64):
        parts = (j + 1) * size
        # In units of 1 / (j * capacity): exact multiples keep their length, others round down to parts of 1 / j.
        share = np.where(parts % capacity == 0, size * j, parts // capacity * capacity)
        best = max(best, -(-int(np.sum(count * share)) // (j * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length: longest first, each into the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[int] = []  # distinct free lengths, sorted
    having: dict[int, list[int]] = {}
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at == len(rooms):
            chosen, room = opened, capacity
            opened += 1
        else:
            room = rooms[at]
            chosen = having[room].pop()
            if not having[room]:
                del having[room], rooms[at]
        bins[i], offsets[i] = chosen, capacity - room
        if room := room - length:
            if room not in having:
                insort(rooms, room)
                having[room] = []
            having[room].append(chosen)
    return bins, offsets


def _packer(capacity: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition and marks the rows whose bins stay as they are."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        stays = np.ones(len(filled), dtype=bool)
        if not last:
            too_many = len(filled) - fewest_bins(lengths, capacity)
            stays[np.argsort(filled, kind="stable")[: 1 + 2 * too_many]] = False
        # Round, partition and bin make up the number of a sequence.
        first = (level << 58) + (int(rows["_part"].iloc[0]) << 28)
        return rows.assign(sequence_id=first + bins, offset=offsets, _done=stays[bins])

    return fill


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 100_000, merged: int = 16) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Each partition packs its rows best-fit decreasing and compares the number
    of its bins with the lower bound. A partition that meets the bound passes
    on only its emptiest bin; one that misses it passes on two more for each
    bin too many. In the next round up to ``merged`` partitions exchange the
    rows passed on and pack them again, until one partition packs the rest.

    Every row is packed; rows may be equal to each other. Nothing to pack gives
    an empty result.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    partitions = max(1, -(-pieces.count() // pieces_per_task))
    rest = pieces.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(partitions)))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]
    schema = ", ".join([*fields, "_part long", "sequence_id long", "offset long", "_done boolean"])
    done = []
    while True:
        last, level = partitions == 1, len(done)
        path = scratch_path(spark, f"packed-{level}")
        rest.groupBy("_part").applyInPandas(_packer(capacity, level, last), schema).write.parquet(path)
        packed = spark.read.schema(schema).parquet(path)
        done.append(packed.where("_done").select(*names, "sequence_id", "offset"))
        if last:
            return reduce(DataFrame.unionByName, done)
        partitions = -(-partitions // merged)
        rest = packed.where("not _done").select(*names, F.pmod("_part", F.lit(partitions)).alias("_part"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Places of all documents' tokens in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32``
    (its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are cut.

    A null text counts as an empty one and has one token, the end. Rows with
    the same id, or none, are packed each. Other columns are ignored; an empty
    table gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer, capacity).write.parquet(path)
    return pack(docs.sparkSession.read.schema(_PIECES).parquet(path), capacity)


def pack_documents_at(spark, folder: str) -> DataFrame:
    """A folder's ``documents``, packed."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
