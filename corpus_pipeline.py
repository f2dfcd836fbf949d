"""From raw documents to packed training sequences.

Toxic documents go first, then exact copies, then all but one of each group of near
copies; secrets in what is left are masked, and the texts are packed.  Each stage's
result is written to the shared work folder and read again by the next.

Results for odd input: null and empty texts are equal, so one document of them stays and
becomes a sequence piece of its end mark alone; without labels no document is toxic;
extra columns are carried up to packing; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import copies, near_copies, packing, secrets, toxicity
from vitrine.llm.words import read_vocabulary
from vitrine.session import materialize
from vitrine.tables import read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold; ids held out for testing teach nothing."""
    labels = read(spark, sf_dir, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    rated = toxicity.toxicity(toxicity.learn(docs, labels), docs["text"])
    return docs.filter(rated["score"] < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return copies.mark_copies(spark, docs).filter("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    dropped = near_copies.near_copies(spark, docs).filter("NOT kept").select("id", "content")
    same = docs["doc_id"].eqNullSafe(dropped["id"]) & (F.md5(F.coalesce(docs["text"], F.lit(""))) == dropped["content"])
    return docs.join(dropped, same, "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and the number of characters to match."""
    formats = secrets.learn_formats(spark, F.col("text"), docs)
    masked = docs.select(F.struct(*docs.columns).alias("doc"), secrets.find_secrets(formats, docs["text"]).alias("found"))
    masked = masked.withColumn("masked", secrets.redact(F.col("doc.text"), F.col("found")))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.size("found") > 0, F.char_length("masked")).otherwise(F.col("doc.n_chars"))}
    return masked.select(*[changed.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in pieces, each with its place in a sequence of 2048."""
    packed = packing.pack(docs, read_vocabulary())
    return packed.select("doc.doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
