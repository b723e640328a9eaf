"""Approximate nearest neighbours by inner product, with a small-world graph for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.session import scratch_path

LINKS = 16  # on the upper levels; twice as many on the lowest
BUILD_WIDTH = 96
SEARCH_WIDTH = 192
BATCH = 512


class SmallWorld:
    """A hierarchical navigable small-world graph in flat arrays.

    Nodes are numbered in the order in which they joined, and ``levels[l]`` has
    a row of neighbours for each node (-1 where there is none). The nodes of an
    upper level are a random subset, ever smaller. Vectors have length 1.
    """

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.vectors = vectors
        if levels is None:
            self.levels: list[np.ndarray] = []
            self._build()
        else:
            self.levels = levels

    def _build(self) -> None:
        n = len(self.vectors)
        height = (-np.log(np.random.default_rng(n).uniform(1e-12, 1, n)) / np.log(LINKS)).astype(int)
        height[0] = height.max(initial=0)
        self.levels = [
            np.full((n, LINKS * 2 if level == 0 else LINKS), -1, dtype=np.int32) for level in range(height[:1].sum() + 1)
        ]
        done = 1
        while done < n:
            new = np.arange(done, min(n, done + max(1, min(BATCH, done))))
            start = np.zeros((len(new), 1), dtype=np.int64)
            for level in range(len(self.levels) - 1, -1, -1):
                joins = height[new] >= level
                found, _ = self._beam(self.vectors[new], start, level, BUILD_WIDTH if joins.any() else 1)
                if joins.any():
                    self._join(new[joins], found[joins], level)
                start = found[:, :1]
            done = new[-1] + 1

    def _beam(self, queries: np.ndarray, start: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query (-1 where fewer), nearest first, and their products.

        All queries step together: each looks at the neighbours of its nearest node not yet looked at.
        """
        links, rows = self.levels[level], np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True
        best = np.full((len(queries), width), -1, dtype=np.int64)
        score = np.full((len(queries), width), -np.inf, dtype=np.float32)
        best[:, 0] = start[:, 0]
        score[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[start[:, 0]])
        waiting = score.copy()  # the products of nodes not yet looked at
        seen[rows, start[:, 0]] = True
        while len(rows):
            place = waiting[rows].argmax(axis=1)
            more = waiting[rows, place] > -np.inf
            rows, place = rows[more], place[more]
            waiting[rows, place] = -np.inf
            near = links[best[rows, place]]
            fresh = ~seen[rows[:, None], near]
            asking, found = rows[fresh.nonzero()[0]], near[fresh]
            seen[asking, found] = True
            products = np.full(near.shape, -np.inf, dtype=np.float32)
            products[fresh] = np.einsum("ij,ij->i", self.vectors.take(found, axis=0), queries.take(asking, axis=0))
            # The last column holds the least product kept; most steps find nothing that reaches it.
            gains = (fresh & (products >= score[rows, -1:])).any(axis=1)
            to, near, products = rows[gains], np.where(fresh, near, -1)[gains], products[gains]
            every = np.concatenate([score[to], products], axis=1)
            chosen = np.argpartition(-every, width - 1, axis=1)[:, :width]
            chosen += np.arange(len(to))[:, None] * every.shape[1]  # places in the flattened arrays
            score[to] = every.take(chosen)
            waiting[to] = np.concatenate([waiting[to], products], axis=1).take(chosen)
            best[to] = np.concatenate([best[to], near], axis=1).take(chosen)
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(best, order, axis=1), np.take_along_axis(score, order, axis=1)

    def _spread(self, node: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each node's candidates (nearest first), passing over those nearer to one already chosen."""
        own, others = self.vectors[node], self.vectors[near]
        to_node = np.where(near >= 0, np.einsum("ijk,ik->ij", others, own), -np.inf)
        chosen = np.full((len(node), most), -1, dtype=np.int32)
        count = np.zeros(len(node), dtype=np.int64)
        between = others @ others.transpose(0, 2, 1)
        blocked = near < 0
        for k in range(near.shape[1]):
            rows = np.flatnonzero(~blocked[:, k] & (count < most))
            chosen[rows, count[rows]] = near[rows, k]
            count[rows] += 1
            blocked[rows] |= between[rows, k] > to_node[rows]
        return chosen

    def _join(self, new: np.ndarray, found: np.ndarray, level: int) -> None:
        links = self.levels[level]
        most = links.shape[1]
        # Nodes that join together have not found each other.
        mates = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(mates, -np.inf)
        beside = np.argsort(-mates, axis=1)[:, : min(LINKS, len(new) - 1)]
        near = np.concatenate([found[:, : 3 * LINKS], new[beside]], axis=1)
        near[near == new[:, None]] = -1
        links[new] = self._ordered_spread(new, near, most)
        source = np.repeat(new, most)
        target = links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), counts.max(initial=0)), -1, dtype=np.int64)
        back[np.repeat(np.arange(len(touched)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        for a in range(0, len(touched), BATCH):
            some = touched[a : a + BATCH]
            links[some] = self._ordered_spread(some, np.concatenate([links[some], back[a : a + BATCH]], axis=1), most)

    def _ordered_spread(self, node: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        products = np.where(near >= 0, np.einsum("ijk,ik->ij", self.vectors[near], self.vectors[node]), -np.inf)
        order = np.argsort(-products, axis=1, kind="stable")[:, : 2 * most]
        near = np.take_along_axis(near, order, axis=1)
        return self._spread(node, near, most)

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """The nodes nearest to each query, nearest first (-1 where fewer than ``width`` were found)."""
        start = np.zeros((len(queries), 1), dtype=np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            start = self._beam(queries, start, level, 1)[0]
        return self._beam(queries, start, 0, min(width, len(self.vectors)))[0]


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 with one more component; for them, a query's nearest has the largest inner product."""
    vectors = vectors / max(np.abs(vectors).max(initial=0), 1e-300)
    squares = (vectors**2).sum(axis=1)
    largest = squares.max()
    more = np.sqrt(np.maximum(largest - squares, 0))
    return (np.column_stack([vectors, more]) / np.sqrt(largest)).astype(np.float32)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The index of one shard as a row of flat arrays. Equal vectors are one node with several ids."""
    rows = rows.sort_values("vec_id")
    distinct, node = np.unique(np.stack(rows["embedding"]).astype(np.float64), axis=0, return_inverse=True)
    graph = SmallWorld(on_sphere(distinct))
    order = np.argsort(node.ravel(), kind="stable")
    return pd.DataFrame(
        {
            "shard": rows["shard"].iloc[:1],
            "size": rows["size"].iloc[:1],
            "band": rows["band"].iloc[:1],
            "vectors": [distinct.tobytes()],
            "ids": [rows["vec_id"].to_numpy()[order].tobytes()],
            "counts": [np.bincount(node.ravel()).tobytes()],
            "links": [[x.tobytes() for x in graph.levels]],
        }
    )


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(queries) or not len(shard):
            return none
        shard = shard.iloc[0]
        vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["size"])
        ids, counts = np.frombuffer(shard["ids"], dtype=np.int64), np.frombuffer(shard["counts"], dtype=np.int64)
        levels = [np.frombuffer(x, dtype=np.int32).reshape(len(vectors), -1) for x in shard["links"]]
        graph, ends = SmallWorld(on_sphere(vectors), levels), np.cumsum(counts)
        parts = []
        for first in range(0, len(queries), BATCH):
            some = queries.iloc[first : first + BATCH]
            wanted = np.stack(some["embedding"]).astype(np.float64)
            unit = wanted / np.abs(wanted).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            found = graph.search(np.column_stack([unit, np.zeros(len(unit))]).astype(np.float32))
            for query_id, query, nodes in zip(some["vec_id"], wanted, found):
                nodes = nodes[nodes >= 0]
                # Of a vector that many rows share, the smallest ids can come first; one of them may be the query.
                own = [ids[ends[x] - counts[x] : ends[x]][: k + 1] for x in nodes]
                near, scores = np.concatenate(own), np.repeat(vectors[nodes] @ query, list(map(len, own)))
                order = np.lexsort((near, -scores))
                order = order[near[order] != query_id][:k]
                parts.append((np.full(len(order), query_id), near[order], scores[order]))
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*parts)))))

    return search


def with_band(vectors: DataFrame) -> DataFrame:
    """Adds ``band``, the rounded binary logarithm of each ``embedding``'s length."""
    # As a column, the largest component is found once for a vector, not again for each component.
    vectors = vectors.withColumn("largest", F.array_max(F.transform("embedding", F.abs)))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x / F.col("largest"), F.lit(2)))
    band = F.round(F.log2("largest") + F.log2(squares) / 2).cast("int")
    # No usable vector lacks a band. Where it can't be null, a join on it needs no filter that works it out once more.
    return vectors.withColumn("band", F.coalesce(band, F.lit(0))).drop("largest")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 16_384, block_rows: int = 50_000
) -> DataFrame:
    """The ``k`` nearest found in ``vectors`` for each row of ``queries`` (both ``vec_id, embedding``).

    Nearness is the inner product in double precision; ties go to the smaller
    ``vec_id``. Every vector is indexed, in shards of about ``shard_rows``, and
    every query searches every shard, ``block_rows`` queries for each reading of
    an index; the shards' results are merged. A shard holds vectors of similar
    length, as one much longer than the rest would leave these too close to each
    other to be told apart. Returns ``query_id, rank, vec_id, score``. A row is
    not its own neighbour.

    Vectors that are null, zero, or hold a null or non-finite component take no
    part; vectors of different size are never compared. Rows repeated with the
    same id and vector count once. Other columns are ignored; without vectors or
    queries the result is empty.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        return rows.dropDuplicates().withColumn("size", F.size("embedding"))

    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    vectors = with_band(vectors)
    bands = vectors.groupBy("size", "band").agg((1 + F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    path = scratch_path(spark, "bands")
    bands.write.parquet(path)
    bands = spark.read.schema("size int, band int, shards int").parquet(path)

    blocks = 1 + queries.count() // block_rows
    numbers = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    group = ["shard", "size", "band"]
    path = scratch_path(spark, "small-worlds")
    schema = "shard int, size int, band int, vectors binary, ids binary, counts binary, links array<binary>"
    vectors.join(bands, ["size", "band"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int")).groupBy(
        *group
    ).applyInPandas(_build, schema).write.parquet(path)
    index = spark.read.schema(schema).parquet(path).withColumn("block", numbers(F.lit(blocks)))
    asked = queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks))).join(bands, "size")
    found = (
        asked.withColumn("shard", numbers(F.col("shards")))
        .groupBy(*group, "block")
        .cogroup(index.groupBy(*group, "block"))
        .applyInPandas(_searcher(k), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_neighbours_at(spark, folder: str) -> DataFrame:
    """The 20 nearest neighbours in ``embeddings`` of every row whose ``vec_id`` is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
