"""Near-duplicate documents: sets of word shingles that overlap almost wholly.

Each document's set gets a MinHash signature; two sets differ in about as many
of its places as their similarity lacks. All pairs of signatures within a
distance are found by splitting the places into chunks: if fewer places differ
than there are chunks times two, some chunk has one difference at most, so the
pair agrees on a chunk with one place left out. Signatures only propose pairs;
links are decided on the full sets.

No step writes out all pairs of a group. A large group is dealt into random
blocks twice, and members are compared within their blocks. That connects near
copies of one text, however many there are. Only members that are then still
apart from the rest meet all others, and only if enough of their shingles occur
elsewhere. A block of comparisons returns no more links than connect what
belongs together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.text import mix, shingle_sets
from dialtone.operators.components import connected_components
from dialtone.session import scratch_path

PLACES = 64
# Chance that a pair just at the similarity threshold differs in more places than are searched.
MISSED = 1e-6
# Groups larger than this are compared block by block.
BLOCK = 512

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, PLACES, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest of the shingles' hashes, for each of ``PLACES`` hash functions."""
    smallest = np.array([(shingles * f + s).min() for f, s in zip(_FACTORS, _SHIFTS)])
    return mix(smallest).astype(np.uint16)


def search_distance(similarity: float) -> int:
    """The distance within which sets of this similarity have their signatures, but for a chance of ``MISSED``."""
    p, beyond = 1 - similarity, 1.0
    for distance in range(PLACES + 1):
        beyond -= math.comb(PLACES, distance) * p**distance * (1 - p) ** (PLACES - distance)
        if beyond <= MISSED:
            return distance
    return PLACES


def chunk_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """Keys by signature (rows); two signatures within ``distance`` share a key at least."""
    weighted = signatures.astype(np.uint64) * _FACTORS
    keys = []
    for chunk in np.array_split(np.arange(PLACES), min(PLACES, distance // 2 + 1)):
        total = weighted[:, chunk].sum(axis=1, dtype=np.uint64)
        keys += [mix(total - weighted[:, left_out] + _SHIFTS[left_out]) for left_out in chunk]
    return np.stack(keys, axis=1)


def spanning_links(near: Callable[[int], np.ndarray], n: int) -> list[tuple[int, int]]:
    """Fewest links that connect what ``near`` connects; ``near(i)`` says which of the n members are near i."""
    label, links = np.arange(n), []
    for i in range(n):
        others = np.flatnonzero(near(i) & (label != label[i]))
        for other in others[np.unique(label[others], return_index=True)[1]].tolist():
            links.append((i, other))
            label[label == label[other]] = label[i]
        if not label.any():
            break
    return links


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets share at least ``percent`` of their union, by exact counts."""
    n = len(sets)
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=n)
    values, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(n), sizes)
    kept = shared[where]
    owner, column = owner[kept], column[where[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _blocks(size: Column) -> Column:
    """Into how many blocks a group of ``size`` is dealt: a power of two, so that groups with the same members agree."""
    return F.pow(F.lit(2), F.greatest(F.lit(0), F.ceil(F.log2(size / BLOCK)))).cast("long")


def _block(size: Column, deal: int) -> Column:
    """The block of up to about ``BLOCK`` members that a member of a group of ``size`` is dealt to."""
    return F.pmod(F.xxhash64("node", F.lit(deal)), _blocks(size))


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """``group, node, apart`` for groups that ``links`` leave in parts: which members are outside the largest part."""
    parts = connected_components(links)
    labelled = members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    largest = (
        labelled.groupBy("group", "part")
        .count()
        .groupBy("group")
        .agg(F.max(F.struct("count", "part")).alias("largest"))
        .select("group", F.col("largest.count").alias("main"), F.col("largest.part").alias("main_part"))
    )
    return (
        labelled.join(largest, "group")
        .where("main < size")
        .select("group", "node", (F.col("part") != F.col("main_part")).alias("apart"))
    )


def _meetings(members: DataFrame) -> DataFrame:
    """``group, node, cell``: every member that is apart shares a cell with each other member of its group."""
    sizes = members.groupBy("group").agg(F.count_if("apart").alias("n_apart"), F.count_if(~F.col("apart")).alias("n_main"))
    apart, main = (_blocks(F.col(c)) for c in ("n_apart", "n_main"))
    own = F.when(F.col("apart"), _block(F.col("n_apart"), 3)).otherwise(apart + _block(F.col("n_main"), 3))
    # Blocks of the largest part need not meet each other.
    last = F.when(F.col("apart"), apart + main - 1).otherwise(apart - 1)
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), last),
        lambda other: F.least(own, other) * (apart + main) + F.greatest(own, other),
    )
    return members.join(sizes.where("n_apart > 0"), "group").select("group", "node", F.explode(cells).alias("cell"))


def _connect(
    members: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    saved: Callable[[DataFrame, str], DataFrame],
    hopeful: Callable[[DataFrame], DataFrame] = lambda rest: rest,
) -> DataFrame:
    """Links that connect in each group what a comparison of all its members would.

    ``members`` has ``group, node``. ``compare`` takes ``group, node, cell`` and
    links the near members of each cell. ``hopeful`` may leave out members that
    are apart and near no other.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = saved(members.join(sizes, "group").select("group", "node", "size"), "members")
    links = saved(compare(members.select("group", "node", _block(F.col("size"), 1).alias("cell"))), "links")
    large = members.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return links
    again = compare(large.select("group", "node", _block(F.col("size"), 2).alias("cell")))
    links = links.unionAll(saved(again, "links"))
    rest = saved(_apart(large, links), "apart")
    if rest.isEmpty():
        return links
    return links.unionAll(saved(compare(_meetings(saved(hopeful(rest), "hopeful"))), "links"))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(x), hashlib.md5(x.tobytes()).digest(), signature(x).tobytes() if len(x) else b"")
                for x in shingle_sets(batch.column(2).to_pylist(), words)
            ]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)]
                + [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
                names=["doc_id", "row_key", "n_shingles", "set_hash", "signature"],
            )

    return docs.mapInArrow(
        sketch, "doc_id long, row_key binary, n_shingles long, set_hash binary, signature binary"
    )


def _keys(sets: DataFrame, distance: int) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, PLACES)
            found = chunk_keys(signatures, distance)
            nodes = np.repeat(batch.column(0).to_numpy(), found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel().view(np.int64)), pa.array(nodes)], names=["group", "node"]
            )

    return sets.select("node", "signature").mapInArrow(keys, "group long, node long")


def _near_signatures(distance: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between the members of each cell whose signatures are within ``distance``."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        # The smallest node comes first and gets most links, so that many keys propose the same ones.
        rows = rows.sort_values(["group", "cell", "node"])
        nodes = rows["node"].to_numpy()
        signatures = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint16).reshape(-1, PLACES)
        key, cell = rows["group"].to_numpy(), rows["cell"].to_numpy()
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])))
        sizes = np.diff(np.append(starts, len(rows)))
        pairs = starts[sizes == 2]
        pairs = pairs[(signatures[pairs] != signatures[pairs + 1]).sum(axis=1) <= distance]
        links = [np.stack([nodes[pairs], nodes[pairs + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = signatures[start : start + size]
            found = spanning_links(lambda i: (own != own[i]).sum(axis=1) <= distance, size)
            links.append(nodes[start + np.array(found, dtype=np.int64).reshape(-1, 2)])
        return pd.DataFrame(np.unique(np.concatenate(links), axis=0), columns=["a", "b"])

    return link


def _similar_texts(words: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between the texts of one cell whose sets are similar enough."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        nodes = rows["node"].to_numpy()
        similar = similar_sets(list(shingle_sets(rows["text"], words)), percent)
        links = np.array(spanning_links(similar.__getitem__, len(nodes)), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame(nodes[links], columns=["a", "b"])

    return link


def _own_shingles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``group, node, shingle`` for every shingle of the texts, in batches of one text each."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, nodes = (batch.column(i).to_pylist() for i in range(2))
            for group, node, own in zip(groups, nodes, shingle_sets(batch.column(2).to_pylist(), words)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), x)) for x in (group, node)] + [pa.array(own.view(np.int64))],
                    names=["group", "node", "shingle"],
                )

    return explode


def _row_key(docs: DataFrame) -> Column:
    """128 bits that tell rows apart even where ids are missing or repeated."""
    doc_id = F.coalesce(docs["doc_id"].cast("long").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(doc_id, F.lit(":"), _text(docs))))


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, component, component_id`` for every document; no component without words."""
    spark = docs.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    rows = docs.select(docs["doc_id"].cast("long"), _row_key(docs).alias("row_key"), _text(docs).alias("text"))
    sketches = saved(_sketches(rows, shingle_words), "sketches")

    # Documents with the same set are one node.
    sets = saved(
        sketches.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("row_key", "signature", "n_shingles")))
        .withColumn("node", F.monotonically_increasing_id()),
        "sets",
    )
    distance = search_distance(percent / 100)

    def near_signatures(cells: DataFrame) -> DataFrame:
        cells = saved(cells, "cells")
        tasks = 1 + cells.count() // 200_000
        return (
            cells.join(sets.select("node", "signature"), "node")
            .groupBy(F.pmod(F.xxhash64("group", "cell"), F.lit(tasks)))
            .applyInPandas(_near_signatures(distance), "a long, b long")
        )

    near = _connect(_keys(sets, distance), near_signatures, saved).distinct()
    families = saved(connected_components(saved(near, "near")).select(F.col("component").alias("group"), "node"), "families")
    # Only these texts are moved again.
    named = families.join(sets.select("node", "row_key"), "node").select("node", "row_key")
    texts = saved(rows.select("row_key", "text").join(named, "row_key").select("node", "text"), "texts")

    def similar_texts(cells: DataFrame) -> DataFrame:
        return cells.join(texts, "node").groupBy("group", "cell").applyInPandas(
            _similar_texts(shingle_words, percent), "a long, b long"
        )

    def sharing_enough(rest: DataFrame) -> DataFrame:
        """Without the members that are apart and have too many shingles which no other member has."""
        alone = (
            rest.join(texts, "node")
            .select("group", "node", "text")
            .mapInArrow(_own_shingles(shingle_words), "group long, node long, shingle long")
            .groupBy("group", "shingle")
            .agg(F.count(F.lit(1)).alias("holders"), F.min("node").alias("node"))
            .where("holders = 1")
            .groupBy("node")
            .agg(F.count(F.lit(1)).alias("alone"))
            .join(sets.select("node", "n_shingles"), "node")
            .where(F.col("alone") * 100 > F.col("n_shingles") * (100 - percent))
        )
        return rest.where("not apart").unionAll(rest.where("apart").join(alone, "node", "left_anti").select(rest.columns))

    links = _connect(families, similar_texts, saved, sharing_enough)
    groups = connected_components(saved(links.distinct(), "links"))
    named = sets.join(groups, "node", "left").select(
        "set_hash", "first_id", F.coalesce("component", "node").alias("component")
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("set_hash", "component", "component_id")
    # Texts without words have no set to be found by.
    own = F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash")
    return (
        sketches.select("doc_id", "row_key", "n_shingles", own)
        .join(named, "set_hash", "left")
        .select(
            "doc_id",
            "row_key",
            "n_shingles",
            "component",
            F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Documents are linked if their sets of ``shingle_words``-word shingles share
    at least ``percent`` percent of their union; a group is what links connect.
    Returns ``doc_id, n_shingles, component_id, kept`` for every document: the
    size of its set, the smallest ``doc_id`` of its group, and whether it is
    that document.

    A text of fewer words is one shingle; a text that is null or has no words
    is linked with nothing. Rows without an id take part in links, and are kept
    only where no row of their group has an id. Repeated rows are marked alike.
    Other columns are ignored; an empty table gives an empty result.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _grouped(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest ``doc_id``.

    All columns are returned unchanged. Of rows repeated with the same id and
    text one stays; rows without an id go before others. Texts without words
    are no duplicates of each other and all stay.
    """
    grouped = _grouped(docs, shingle_words, percent)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))
    stays = (
        grouped.where("component is not null")
        .groupBy("component")
        .agg(F.min(order)["row_key"].alias("row_key"))
        .join(grouped.groupBy("row_key").count(), "row_key")
        .select("row_key", F.col("count") > 1)
        .unionAll(grouped.where("component is null").select("row_key", F.lit(False)).distinct())
        .toDF("row_key", "repeated")
    )
    path = scratch_path(docs.sparkSession, "stays")
    stays.write.parquet(path)
    stays = docs.sparkSession.read.schema("row_key binary, repeated boolean").parquet(path)
    rows = docs.select(_row_key(docs).alias("row_key"), F.struct("*").alias("doc"))
    once = rows.join(stays.where("not repeated"), "row_key", "left_semi")
    # Few rows are repeated whole, so only these are brought together.
    again = rows.join(stays.where("repeated"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.unionAll(again).select("doc.*")


def near_duplicates_at(spark, folder: str) -> DataFrame:
    """Near-duplicates in a folder's ``documents``, by three-word shingles and 85 % overlap."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
