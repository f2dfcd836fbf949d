"""Near-duplicate documents: MinHash sketches, banding, and exact comparison of full shingle sets.

1. Each text's shingle set is sketched; texts with the same set become one node.
2. Nodes that agree on all coordinates of a band share a bucket.  A pair with
   similarity 0.75 shares none of the 32 buckets once in 200,000 cases.
3. Within buckets, the full sets are compared, and pairs at or over the threshold
   become links.  Pairs that are connected already need no comparison, so a first
   pass over a few bands merges most groups and a second one covers the rest.
4. Connected components of the links give each document its group.

Buckets are cut into chunks of bounded size, and each pair of chunks is compared
by a task of its own, so a passage or text that a third of all documents share
fills no task, and every pair in a bucket is still covered.

Results for odd input: a null, empty or blank text is in a group of its own; rows
with one id are one document for ``component_id``; a null id counts only where a
group has no other; extra columns are left alone; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.shingles import COORDINATES, mix, shingle_sets, sketch
from vitrine.session import materialize
from vitrine.tables import read

#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
BAND = 4
BANDS = COORDINATES // BAND
#: Bands of the first pass.
FIRST = 6
#: Shingles that a chunk of a bucket holds, more or less.
CHUNK = 1 << 19


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One bucket for each band of a sketch: the hash of the band's coordinates and its number."""
    buckets = np.arange(BANDS, dtype=np.uint64)
    for part in coordinates.reshape(BANDS, BAND).T:
        buckets = mix(buckets * np.uint64(BANDS + 1) + mix(part))
    return buckets.view(np.int64)


PRINT = "struct<n_shingles: bigint, set: binary, buckets: array<bigint>>"


def fingerprint(texts: pa.Array) -> pa.Array:
    """Size and digest of each text's shingle set, and its buckets; no buckets for an empty set."""
    sets = shingle_sets(texts)
    digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
    buckets = [bands(sketch(s)) if len(s) else None for s in sets]
    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
        ["n_shingles", "set", "buckets"],
    )


def linked(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links that join up the groups of rows wherever two of their rows are similar.

    ``groups`` says which rows are connected already; it is updated.  Every pair of
    rows that is not connected when its turn comes is compared on its full sets.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mine, links = np.zeros(len(names), bool), []
    labels, counts = np.unique(groups, return_counts=True)
    # Of two rows in different groups, at least one is outside the largest group.
    for i in np.flatnonzero(groups != labels[counts.argmax()]).tolist():
        if (groups == groups[i]).all():
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        mine[own] = True
        common = np.add.reduceat(mine[flat], starts, dtype=np.int64)
        mine[own] = False
        similar = 100 * common >= PERCENT * (sizes + sizes[i] - common)
        for group in np.unique(groups[similar & (groups != groups[i])]).tolist():
            links.append((i, int(np.flatnonzero(similar & (groups == group))[0])))
            groups[groups == group] = groups[i]
    return links


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, regrouped so that each key's rows come in one piece."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        if held and keys[0] == keys[-1] == held[-1][key][-1].as_py():
            held.append(batch)
            continue
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        yield pa.Table.from_batches([*held, batch.slice(0, last)], batch.schema)
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the rows (``block, node, group, text``) of each block."""
    for table in whole_groups(batches, "block"):
        if not table.num_rows:
            continue
        blocks, nodes, groups = (table[c].to_numpy() for c in ("block", "node", "group"))
        edges = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True]).tolist()
        texts, links = table["text"].combine_chunks(), []
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                links += [(nodes[a + i], nodes[a + j]) for i, j in linked(shingle_sets(texts.slice(a, b - a)), groups[a:b].copy())]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def links_within(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links found in ``blocks`` (``block, node, group``), each of which one task compares."""
    rows = blocks.join(texts, "node").select("block", "node", "group", "text")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def near_copies(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row's group: ``id, content, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the group and ``kept`` marks its
    document; ``content`` is the MD5 digest of the text, which with ``id`` leads back to the row.
    """
    rows = docs.select(docs[key].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text")).withColumn("content", F.md5("text"))
    prints = materialize(spark, rows.select("id", "content", F.arrow_udf(fingerprint, PRINT)("text").alias("print")).select("id", "content", "print.*"), "prints")

    # One node for each distinct set, with one document that has it.
    first = F.min(F.struct("id", "content", "n_shingles", "buckets")).alias("first")
    nodes = prints.filter("n_shingles > 0").groupBy("set").agg(F.min("id").alias("smallest"), first)
    nodes = materialize(spark, nodes.select(F.monotonically_increasing_id().alias("node"), "set", "smallest", "first.*"), "nodes")

    placed = nodes.select("node", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("weight")).filter("rows > 1")
    chunks = F.ceil(F.col("weight") / CHUNK).cast("int")
    buckets = placed.join(shared, "bucket").select("node", "band", "bucket", chunks.alias("chunks"), F.pmod(F.xxhash64("node"), chunks).cast("int").alias("chunk"))
    buckets = materialize(spark, buckets, "buckets")

    wanted = buckets.select("node").distinct().join(nodes.select("node", "id", "content"), "node")
    same = (rows["content"] == wanted["content"]) & rows["id"].eqNullSafe(wanted["id"])
    texts = materialize(spark, rows.join(wanted, same).select("node", "text").dropDuplicates(["node"]), "texts")

    early = buckets.filter(F.col("band") < FIRST).select(F.xxhash64("bucket", "chunk").alias("block"), "node", F.col("node").alias("group"))
    links = materialize(spark, links_within(early, texts), "links")
    group = components(spark, links)

    grouped = buckets.join(group, "node", "left").withColumn("group", F.coalesce("component", "node"))
    mixed = grouped.groupBy("bucket").agg((F.min("group") != F.max("group")).alias("mixed")).filter("mixed").select("bucket")
    rest = grouped.filter((F.col("band") >= FIRST) | (F.col("chunks") > 1)).join(mixed, "bucket")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    rest = rest.select("*", other).select(F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block"), "node", "group")
    links = materialize(spark, links.union(links_within(rest, texts)), "links")

    member = nodes.join(components(spark, links), "node", "left").select("set", "smallest", F.coalesce("component", "node").alias("component"))
    smallest = member.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = prints.join(member.join(smallest, "component").select("set", "component_id"), "set", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select("id", "content", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the smallest id among the documents that near copies connect it to."""
    found = near_copies(spark, read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
