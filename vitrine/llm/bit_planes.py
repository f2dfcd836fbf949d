"""Centroid clustering of vectors in exact integer arithmetic on bit planes.

Components become integers of a few bits.  The first bits of a vector's 64 components
are packed into one 64-bit number, its first plane, the second bits into the next, and
so on.  The dot product of two vectors is then the number of bits that two of their
planes share, weighted by the planes' powers of two and summed over all pairs of
planes: the highest plane holds the signs and counts negative.  Distances are exact,
so results don't depend on how the rows are partitioned or in which order sums form.

Vectors are assigned to the nearest centroid, and centroids move to the floor of their
vectors' mean.  A round sends only counts and sums of each partition through the
shuffle; the planes are written once and read in each round.

Results for odd input: vectors that are null, have another number of components than 64,
or hold null or non-finite components are left out, and so are those with a component of
2**27 or more once scaled, whose distances don't fit a 64-bit number; with fewer vectors
than clusters each is a centroid; repeated rows count once each; a null identifier is
hashed as an empty one; an empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize
from vitrine.tables import read

SIZE = 64
#: Bits of the largest scaled component, without its sign.
MOST_BITS = 27


def scaled(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of each component; null for a vector that can't take part."""
    numbers = F.transform(vector, lambda x: x.cast("double") * factor)
    fits = (F.size(vector) == SIZE) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**MOST_BITS))
    return F.when(fits, F.transform(numbers, lambda x: F.floor(x)))


def pack(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The planes of each row of 64 integers: a 64-bit number for each bit, the lowest bits first."""
    bits = (numbers[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the highest one holds the sign."""
    worth = 1 << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return worth


def unpack(planes: np.ndarray) -> np.ndarray:
    """The integers of packed rows."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little").reshape(len(planes), -1, SIZE)
    return np.einsum("p,npc->nc", weights(planes.shape[1]), bits.astype(np.int64))


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of packed rows that broadcast against each other."""
    worth = weights(a.shape[-1]).tolist()
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.int64)
    for i, left in enumerate(worth):
        for j, right in enumerate(worth):
            total += left * right * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first at equal distance, and the squared distance to it."""
    distance = dots(planes, planes)[:, None] + dots(centroids, centroids) - 2 * dots(planes[:, None], centroids)
    cluster = distance.argmin(1)
    return cluster, distance[np.arange(len(planes)), cluster]


def rows_of(lists: pa.Array, dtype: type) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(lists), -1) if len(lists) else np.zeros((0, 1), dtype)


def to_planes(numbers: Column, planes: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def packed(rows: pa.Array) -> pa.Array:
        flat = pack(rows_of(rows, np.int64), planes) if len(rows) else np.zeros((0, planes), "<u8")
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * planes), pa.array(flat.view(np.int64).ravel()))

    return packed(numbers)


def moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of the vectors nearest to it; those without vectors stay."""
    targets = pack(centroids, packed_width(packed))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes = rows_of(batch["planes"], np.int64).view(np.uint64)
            if len(batch):
                cluster, _ = nearest(planes, targets)
                np.add.at(totals, cluster, unpack(planes))
                counts += np.bincount(cluster, minlength=len(counts))
        cluster, component = np.divmod(np.arange(centroids.size), SIZE)
        held = counts[cluster] > 0
        columns = [cluster[held], component[held], totals.ravel()[held], counts[cluster][held]]
        yield pa.record_batch([pa.array(c) for c in columns], ["cluster", "component", "total", "n"])

    parts = packed.select("planes").mapInArrow(sums, "cluster long, component long, total long, n long")
    result = centroids.copy()
    for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():  # 64 rows a cluster
        result[r.cluster, r.component] = r.total // r.n
    return result


def packed_width(packed: DataFrame) -> int:
    return packed.schema["planes"].metadata["planes"]


def pack_vectors(spark: SparkSession, vectors: DataFrame, key: str, vector: str, factor: int) -> DataFrame:
    """The usable vectors as ``id, planes``, with no more planes than the largest component needs."""
    numbers = vectors.select(vectors[key].alias("id"), scaled(vectors[vector], factor).alias("numbers")).filter("numbers IS NOT NULL")
    largest = numbers.agg(F.max(F.greatest(F.array_max("numbers"), -1 - F.array_min("numbers")))).first()[0] or 0
    planes = int(largest).bit_length() + 1
    packed = materialize(spark, numbers.select("id", to_planes(F.col("numbers"), planes).alias("planes")), "bit-planes")
    return packed.withColumn("planes", F.col("planes").alias("planes", metadata={"planes": planes}))


def first_centroids(packed: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors with the ``k`` smallest hashed identifiers."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = packed.orderBy(name, "planes").limit(k).collect()
    return unpack(np.array([r.planes for r in chosen], np.int64).view(np.uint64)) if chosen else np.zeros((0, SIZE), np.int64)


def cluster(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3,
            factor: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's ``id``, ``cluster`` and squared ``distance`` to its centroid, and the centroids."""
    packed = pack_vectors(spark, vectors, key, vector, factor)
    centroids = first_centroids(packed, k, seed)
    for _ in range(rounds):
        centroids = moved(packed, centroids)
    targets = pack(centroids, packed_width(packed))

    @F.arrow_udf("struct<cluster: int, distance: bigint>")
    def assign(planes: pa.Array) -> pa.Array:
        found = nearest(rows_of(planes, np.int64).view(np.uint64), targets) if len(planes) else (np.zeros(0, int), np.zeros(0, int))
        return pa.StructArray.from_arrays([pa.array(found[0].astype(np.int32)), pa.array(found[1])], ["cluster", "distance"])

    return packed.select("id", assign(F.col("planes")).alias("found")).select("id", "found.*"), centroids


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster of 16, how far it lies from the centroid, and how tight the cluster and the whole clustering are."""
    assigned, centroids = cluster(spark, read(spark, tables_dir, "embeddings"))
    assigned = materialize(spark, assigned, "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    known = [(c, total, sum(inertia.values()), digest(c)) for c, total in inertia.items()]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
