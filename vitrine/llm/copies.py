"""Exact duplicates found by a stream whose keyed state never expires.

Documents are landed in a store folder and read from there as a stream.  Its
state, kept on disk by RocksDB and saved to the store's checkpoint, holds for
each digest of a normalised text how often it came, the largest document id and
where that document's row lies.  Landing more documents in the same store later
continues from that state, so new documents are compared with all earlier ones.
Wherever a digest was seen before, the texts themselves are compared, so that two
texts with one digest stay two.

Everything here runs as DataFrame operations.  Copies are counted before any
shuffle.  The marks are then joined to the documents by digest; where a third of all
documents share one text, Spark's skew handling (``spark.sql.adaptive.skewJoin.enabled``)
splits that join.

Results for odd input: a null text counts as empty; a null id as smaller than
any other; of repeated rows with the same id exactly one is kept.  Input columns
are carried in the column ``doc``, where their names can't clash.  An empty table
gives an empty result.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize, new_work_dir
from vitrine.tables import read

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each state partition would otherwise set aside some megabytes of disk, used or not.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and nothing else changed; null as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the faster of the two and does the same to a text without multi-byte characters.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def land(docs: DataFrame, store: str, text: str, key: str, digest: Callable[[Column], Column]) -> None:
    """Append the documents to the store, each with its digest and a locator that no other row has."""
    docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        docs[key].alias("id"),
        digest(normalised(docs[text])).alias("digest"),
        F.concat(F.lit(uuid.uuid4().hex[:12] + "/"), F.monotonically_increasing_id()).alias("locator"),
    ).write.mode("append").parquet(f"{store}/landed")


def follow(spark: SparkSession, store: str) -> DataFrame:
    """Bring the state up to date with what has landed; return it: ``digest, group_size, kept`` (``id, locator``)."""
    landed = spark.read.parquet(f"{store}/landed")
    seen = (
        spark.readStream.schema(landed.schema).parquet(f"{store}/landed")
        .groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "locator")).alias("kept"))
    )
    before = {k: spark.conf.get(k, None) for k in STATE}
    for k, v in STATE.items():
        spark.conf.set(k, v)
    try:
        query = (
            seen.writeStream.outputMode("update").option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True)
            .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{store}/seen/batch={batch}"))
            .start()
        )
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    query.awaitTermination()
    # A digest is written again whenever its count has grown; its last state is the one with the largest count.
    changes = spark.read.schema(seen.schema).parquet(f"{store}/seen")
    last = F.max(F.struct("group_size", "kept")).alias("last")
    return changes.groupBy("digest").agg(last).select("digest", "last.*")


def mark_copies(
    spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id", store: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Every landed document with its group of equal texts, of which the one with the largest id is kept.

    Returns ``doc`` (the input row), ``digest``, ``keep_id``, ``group_size`` and
    ``kept``.  Name a ``store`` to compare with the documents of earlier calls,
    which are then part of the result.
    """
    store = store or new_work_dir(spark, "copies")
    land(docs, store, text, key, digest)
    seen = follow(spark, store)
    landed = spark.read.parquet(f"{store}/landed")
    content = normalised(F.col(f"doc.`{text}`"))
    texts = landed.select("digest", content.alias("content")).distinct()
    mixed = materialize(spark, texts.groupBy("digest").count().filter("count > 1").select("digest"), "mixed")
    marks = lambda rows: rows.select("doc", "digest", F.col("kept.id").alias("keep_id"), "group_size", (F.col("locator") == F.col("kept.locator")).alias("kept"))
    if mixed.isEmpty():
        return marks(landed.join(seen, "digest"))
    apart = landed.join(mixed, "digest", "left_semi").withColumn("content", content)
    groups = apart.groupBy("content").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "locator")).alias("kept"))
    return marks(landed.join(mixed, "digest", "left_anti").join(seen, "digest")).union(marks(apart.join(groups, "content")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the id of the equal text that stays, the size of its group and whether it stays itself."""
    marked = mark_copies(spark, read(spark, tables_dir, "documents"))
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: States the result of ``exact_copies`` where document ids don't repeat.
EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY content) AS kept,
       sha256(content) AS text_sha256
FROM texts
"""
