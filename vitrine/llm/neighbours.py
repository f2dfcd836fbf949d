"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal
size that keep neighbours together.  A softmax classifier then learns from a
vector in which parts its neighbours lie.  It assigns every vector to its most
probable part, and each query is compared, in full precision, with the vectors
of several most probable parts.  How many those are is measured on sampled vectors
that the classifier has not seen: as many as hold the wanted share of their
neighbours, so few where vectors cluster and many where they hardly do.  A query whose
parts hold too few candidates goes on to its next most probable ones.

Parts are searched in blocks of bounded size, so a vector that a third of all
rows share fills no task.  Sample, graph and classifier don't grow with the table.

Results for odd input: vectors that are null, all zero, of another length than
most or that hold null or non-finite components are neither queries nor
candidates; of rows with one id and different vectors a query takes the smallest
vector, and a candidate counts with its nearest; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import materialize
from vitrine.tables import read

#: Vectors that the parts are learned from.
SAMPLE = 4096
PARTS = 64
#: Share of the true neighbours that the parts a query looks into should hold.
RECALL = 0.95
#: Neighbours of a sampled vector in the graph.
DEGREE = 10
#: Candidates, and queries, of one block.
BLOCK, QUERIES = 16_384, 1_024


def usable(vector: Column) -> Column:
    """Whether a vector is set, holds only finite numbers and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """For each vector the numbers of its nearest others."""
    squares, graph = (vectors**2).sum(1), []
    for i in range(0, len(vectors), 512):
        distance = squares - 2 * vectors[i : i + 512] @ vectors.T
        distance[np.arange(len(distance)), np.arange(i, i + len(distance))] = np.inf
        graph.append(np.argpartition(distance, degree, axis=1)[:, :degree])
    return np.concatenate(graph)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, turns: int = 12) -> np.ndarray:
    """Part of each vector: neighbours together as far as parts of equal size allow.

    Vectors first fill the parts of the nearest seeds.  In each turn all vectors
    then move, those with most neighbours in one part first, to the part with most
    of their neighbours that has room.
    """
    n, room = len(vectors), -(-len(vectors) // parts)
    seeds = vectors[np.random.default_rng(0).choice(n, parts, replace=False)]
    pull = 2 * vectors @ seeds.T - (seeds**2).sum(1)
    part = np.zeros(n, np.int64)
    for _ in range(turns):
        left, choices = np.full(parts, room), np.argsort(-pull, axis=1)
        top2 = np.partition(pull, -2, axis=1)[:, -2:] if parts > 1 else np.zeros((n, 2))
        for i in np.argsort(top2[:, 0] - top2[:, 1], kind="stable").tolist():
            part[i] = next(p for p in choices[i].tolist() if left[p])
            left[part[i]] -= 1
        near = np.zeros((n, parts))
        np.add.at(near, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
        near[np.arange(n), part] += 0.5
        pull = near
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier from vectors to parts."""

    mean: np.ndarray
    weights: np.ndarray

    def probable(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The most probable parts of each vector, likeliest first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :count]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.mean
        return np.hstack([centred, np.ones((len(vectors), 1))]) @ self.weights


def learn_router(vectors: np.ndarray, parts: int, steps: int = 300) -> Router:
    """A router for vectors like these, trained towards the parts of each one's neighbours and its own."""
    mean = vectors.mean(0)
    router = Router(mean, np.zeros((vectors.shape[1] + 1, parts)))
    if parts < 2:
        return router
    graph = neighbour_graph(vectors, min(DEGREE, len(vectors) - 1))
    part = balanced_parts(vectors, graph, parts)
    target = np.zeros((len(vectors), parts))
    around = np.hstack([graph, np.arange(len(vectors))[:, None]])
    np.add.at(target, (np.repeat(np.arange(len(vectors)), around.shape[1]), part[around].ravel()), 1 / around.shape[1])
    inputs = np.hstack([vectors - mean, np.ones((len(vectors), 1))])
    weights, speed, scale = router.weights, 0.0, 0.0
    for step in range(1, steps + 1):  # Adam
        raw = inputs @ weights
        guess = np.exp(raw - raw.max(1, keepdims=True))
        slope = inputs.T @ (guess / guess.sum(1, keepdims=True) - target) / len(inputs)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights = weights - 0.3 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
    return Router(mean, weights)


def enough_probes(router: Router, seen: np.ndarray, fresh: np.ndarray, recall: float) -> int:
    """How many most probable parts hold the share ``recall`` of the neighbours that ``fresh`` vectors have."""
    vectors = np.concatenate([fresh, seen])
    near = neighbour_graph(vectors, min(DEGREE, len(vectors) - 1))[: len(fresh)]
    parts = router.weights.shape[1]
    home, order = router.probable(vectors, 1)[:, 0], np.argsort(router.probable(fresh, parts), axis=1)
    needed = np.take_along_axis(order, home[near], axis=1)
    return int(np.quantile(needed, recall, method="higher")) + 1


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def route(router: Router, vector: Column, count: int, sizes: np.ndarray | None = None, least: int = 0) -> Column:
    """The ``count`` most probable parts of each vector, and more until their ``sizes`` add up to ``least``."""

    def parts(vectors: pa.Array) -> pa.Array:
        if sizes is None or not len(vectors):
            return pa.array(router.probable(matrix(vectors), count).tolist() if len(vectors) else [], pa.list_(pa.int32()))
        order = router.probable(matrix(vectors), len(sizes))
        needed = np.maximum(count, (np.cumsum(sizes[order], axis=1) < least).sum(1) + 1)
        return pa.array([p[:n].tolist() for p, n in zip(order, needed.tolist(), strict=True)], pa.list_(pa.int32()))

    return F.arrow_udf(parts, "array<int>")(vector)


def nearest_in_block(k: int):
    """Per block, each query's ``k`` nearest candidates by exact Euclidean distance, ties to the smaller id."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if queries.num_rows and candidates.num_rows:
            ids, vectors = candidates["id"].to_numpy(), matrix(candidates["vector"].combine_chunks())
            for query, q in zip(queries["query"].to_pylist(), matrix(queries["vector"].combine_chunks()), strict=True):
                apart = vectors - q
                distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
                distance[ids == query] = np.inf
                near = np.flatnonzero(distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
                for i in near[np.lexsort((ids[near], distance[near]))][:k].tolist():
                    if ids[i] != query:
                        found.append((query, int(ids[i]), float(distance[i])))
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "id", "score"])

    return search


def nearest(
    spark: SparkSession, rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, recall: float = RECALL
) -> DataFrame:
    """The ``k`` nearest ``rows`` found for each of ``queries``: ``query_id, rank, id, score``.

    Both tables have the columns ``key`` and ``vector``; a query's own id is no candidate.
    """
    index = rows.select(rows[key].alias("id"), rows[vector].alias("vector")).filter(usable(F.col("vector")) & F.col("id").isNotNull())
    asked = queries.select(queries[key].alias("query"), queries[vector].alias("vector")).filter(usable(F.col("vector")) & F.col("query").isNotNull())
    length = index.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    index, asked = (df.filter(F.size("vector") == (length.length if length else 0)) for df in (index, asked))
    asked = asked.groupBy("query").agg(F.min("vector").alias("vector"))

    sample = np.array([r.vector for r in index.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()], np.float64)
    sample = np.unique(sample, axis=0) if len(sample) else np.zeros((1, 1))
    sample = np.random.default_rng(0).permutation(sample)
    seen, fresh = sample[len(sample) // 5 :], sample[: len(sample) // 5]
    parts = max(1, min(parts, len(seen) // (2 * DEGREE)))
    router = learn_router(seen, parts)
    probes = enough_probes(router, seen, fresh, recall) if parts > 1 else 1

    placed = materialize(spark, index.withColumn("part", route(router, F.col("vector"), 1)[0]), "vectors")
    sizes = np.zeros(parts, np.int64)
    for r in placed.groupBy("id").agg(F.min("part").alias("part")).groupBy("part").count().collect():  # an id counts once
        sizes[r.part] = r["count"]
    wanted = materialize(spark, asked.withColumn("part", F.explode(route(router, F.col("vector"), probes, sizes, k + 1))), "queries")
    # One row for each part, so the broadcasts have a fixed size.
    blocks = F.broadcast(placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    rounds = F.broadcast(wanted.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("rounds")))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    share = lambda column, count: F.pmod(F.xxhash64(column), F.col(count)).cast("int")
    placed = placed.join(blocks, "part").join(rounds, "part").withColumn("block", share("id", "blocks")).withColumn("round", every("rounds"))
    wanted = wanted.join(blocks, "part").join(rounds, "part").withColumn("round", share("query", "rounds")).withColumn("block", every("blocks"))
    group = ("part", "block", "round")
    found = wanted.select(*group, "query", "vector").groupBy(*group).cogroup(placed.select(*group, "id", "vector").groupBy(*group)).applyInArrow(
        nearest_in_block(k), "query_id long, id long, score double"
    )
    best = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, by Euclidean distance."""
    rows = read(spark, tables_dir, "embeddings")
    return nearest(spark, rows, rows.filter("vec_id % 100 = 0")).withColumnRenamed("id", "vec_id")
