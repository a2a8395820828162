"""Approximate nearest neighbours by learned partitions.

A bounded sample of vectors is joined to its nearest neighbours, and that graph is
cut into parts of equal size with few cut links. A small classifier learns which
part a vector belongs to. It places every vector in its most probable part and
sends each query to several probable parts, where exact scores decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeweave.llm.tables import read, stored

NEAREST = 20
#: Vectors that the partitioning is learned from, at most.
SAMPLE = 4096
GRAPH_LINKS = 10
PARTS = 32
HIDDEN = 64
#: Share of a sampled vector's true neighbours that the probed parts must hold.
RECALL = 0.97
#: Vectors or queries that meet in one task's product, at most about this many.
CELL_ROWS = 20_000


@dataclass
class Router:
    """A network with one hidden layer, and how many parts a query visits."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        inner = np.maximum((vectors - self.centre) * self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.out + self.out_bias


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """Each vector's nearest others by inner product, in blocks."""
    near = []
    for i in range(0, len(vectors), 512):
        scores = vectors[i : i + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        near.append(np.argpartition(-scores, links - 1, axis=1)[:, :links])
    return np.concatenate(near)


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Cut the neighbour graph into equal parts with few links between them.

    Starts from balanced halving along the widest direction, then repeatedly
    offers each vector the part that holds most of its neighbours. Every part
    accepts those that gain most, up to a twentieth over its fair size.
    """
    n = len(vectors)
    part = np.zeros(n, dtype=np.int64)
    rng = np.random.default_rng(seed)
    for _ in range(int(np.log2(parts))):
        split = part * 2
        for p in range(part.max() + 1):
            at = np.flatnonzero(part == p)
            own = vectors[at] - vectors[at].mean(axis=0)
            way = rng.normal(size=vectors.shape[1])
            for _ in range(10):
                way = own.T @ (own @ way)
                way /= np.linalg.norm(way) or 1.0
            split[at[np.argsort(own @ way, kind="stable")[len(at) // 2 :]]] += 1
        part = split
    room = int(np.ceil(1.05 * n / parts))
    source, target = np.repeat(np.arange(n), near.shape[1]), near.ravel()
    for _ in range(rounds):
        votes = np.zeros((n, parts), dtype=np.int32)
        np.add.at(votes, (source, part[target]), 1)
        np.add.at(votes, (target, part[source]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


def learn(sample: np.ndarray, parts: int = PARTS, recall: float = RECALL, seed: int = 5) -> Router:
    """Partition the sample, train the router on it and set the number of probes.

    The probes are the fewest whose parts hold the wanted share of the sampled
    vectors' own neighbours, with one more for vectors not seen in training.
    """
    sample = np.asarray(sample, dtype=np.float64)
    n, width = sample.shape
    parts = 1 << int(np.log2(max(1, min(parts, n // 32))))
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0) if n else np.zeros(width)
    scale = 1 / ((sample - centre).std() or 1.0) if n else 1.0
    net = Router(centre, scale, rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.05, (HIDDEN, parts)), np.zeros(parts), 1)
    if parts == 1:
        return net
    near = neighbour_graph(sample, GRAPH_LINKS)
    part = balanced_parts(sample, near, parts)
    target = np.eye(parts)[part] * 0.5
    for k in range(near.shape[1]):
        target += np.eye(parts)[part[near[:, k]]] * 0.5 / near.shape[1]
    names = ("hidden", "hidden_bias", "out", "out_bias")
    mean, square, step = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0.0), 0
    for _ in range(30):
        order = rng.permutation(n)
        for i in range(0, n, 128):
            at = order[i : i + 128]
            x = (sample[at] - centre) * scale
            inner = np.maximum(x @ net.hidden + net.hidden_bias, 0)
            scores = inner @ net.out + net.out_bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (error / error.sum(axis=1, keepdims=True) - target[at]) / len(at)
            back = (error @ net.out.T) * (inner > 0)
            step += 1
            for name, g in zip(names, (x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, getattr(net, name) - 0.005 * move)
    ranked = net.order(sample)
    place = np.argsort(ranked, axis=1)
    needed = place[np.repeat(np.arange(n), near.shape[1]), ranked[near.ravel(), 0]]
    net.probes = min(parts, int(np.quantile(needed, recall, method="higher")) + 2)
    return net


def usable(vector: str) -> F.Column:
    """True for vectors that hold only finite numbers, not all of them zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(rows: DataFrame, key: str, vector: str, is_query: F.Column, count: int = NEAREST, parts: int = PARTS, sample: int = SAMPLE) -> DataFrame:
    """The ``count`` nearest rows found for each query row, by inner product.

    Returns ``query``, ``rank`` (from 1), ``key`` and ``score``. Candidates are all
    rows but those with the query's own key; ties go to the smaller key. Rows with
    a null key, or a vector that is null, zero, not finite or of another length
    than most, take no part. Rows that repeat a key and a vector count once. Of
    equal vectors, only the ``count`` + 1 smallest keys can be in a result, so
    no more are kept as candidates.
    """
    good = rows.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    widths = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return good.select(F.col("key").alias("query"), F.lit(1).alias("rank"), "key", F.lit(0.0).alias("score")).limit(0)
    width = widths["width"]
    good = good.where(F.size("vector") == width)
    drawn = good.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(sample).toArrow()
    router = learn(_matrix(drawn.column(0).combine_chunks(), width), parts)

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            order = router.order(_matrix(batch.column(1), width))
            asked = batch.column(2).to_numpy(zero_copy_only=False)
            visits = [o[: router.probes] if q else o[:0] for o, q in zip(order, asked)]
            columns = [batch.column(0), batch.column(1), pa.array(order[:, 0].astype(np.int32)), pa.array(visits, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "vector", "part", "visits"])

    kind = good.schema["key"].dataType.simpleString()
    same = Window.partitionBy("vector").orderBy("key")
    placed = stored(good.mapInArrow(place, f"key {kind}, vector array<double>, part int, visits array<int>"), "placed")
    candidates = placed.select("part", "key", "vector").distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1).drop("n")
    queries = placed.where(F.size("visits") > 0).select(F.explode("visits").alias("part"), "key", "vector").distinct()

    total = placed.count()
    blocks = max(1, -(-total // (CELL_ROWS * max(1, len(router.out_bias) // 4))))
    grid = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = queries.withColumn("row", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")).withColumn("column", F.explode(grid))
    right = candidates.withColumn("column", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("row", F.explode(grid))

    def best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query": asked["key"][:0], "key": held["key"][:0], "score": np.zeros(0)})
        held = held.sort_values("key", kind="stable")
        keys, matrix, found = held["key"].to_numpy(), np.stack(held["vector"].to_numpy()), []
        for i in range(0, len(asked), 256):
            part = asked.iloc[i : i + 256]
            scores = np.stack(part["vector"].to_numpy()) @ matrix.T
            for query, row in zip(part["key"], scores):
                row[keys == query] = -np.inf
                keep = np.flatnonzero(row > -np.inf)
                if len(keep) > count:
                    keep = np.flatnonzero(row >= np.partition(row, -count)[-count])
                keep = keep[np.argsort(-row[keep], kind="stable")][:count]
                found.append(pd.DataFrame({"query": query, "key": keys[keep], "score": row[keep]}))
        return pd.concat(found)

    cell = ["part", "row", "column"]
    met = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(best, f"query {kind}, key {kind}, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query", "rank", "key", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty nearest embeddings of every twentieth one, among all others."""
    found = nearest(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
