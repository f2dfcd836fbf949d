"""Clustering on bit planes against plain integer arithmetic, on made-up vectors."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import bit_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, k, rounds):
    """Assignments and centroids with plain lists of integers."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in kept.values():
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return {(i, nearest(v)[1], nearest(v)[0]) for i, v in kept.items()}, centroids


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.normal(size=(300, 64)) + 2 * rng.normal(size=(5, 64))[rng.integers(5, size=300)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300 + i, vectors[0].tolist()) for i in range(20)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [float("nan")] * 64), (905, [float("-inf")] * 64), (906, [0.0] * 64)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    for k, rounds in ((7, 3), (1, 1)):
        found, centroids = bit_planes.cluster(spark, table, k=k, rounds=rounds)
        assigned, means = expected(rows + odd, k, rounds)
        assert {tuple(r) for r in found.collect()} == assigned and centroids.tolist() == means


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0] * 64, "x"), (1, [-5000.25] * 64, "x"), (2, [1e30] * 64, "x")], SCHEMA)
    found, centroids = bit_planes.cluster(spark, table)
    assert len(centroids) == 2 and sorted(r.distance for r in found.collect()) == [0, 0]
    assert bit_planes.cluster(spark, table.filter(F.lit(False)))[0].count() == 0


def test_planes_keep_dot_products():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(2**20), 2**20, (30, 64)), rng.integers(-(2**20), 2**20, (9, 64))
    planes = bit_planes.pack(a, 21), bit_planes.pack(b, 21)
    assert (bit_planes.unpack(planes[0]) == a).all()
    assert (bit_planes.dots(planes[0][:, None], planes[1]) == a @ b.T).all()
