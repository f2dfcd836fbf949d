"""Entity messages: decoding and encoding of topic values.

A topic row carries the message envelope of Kafka's source
(``key, value, topic, partition, offset, timestamp, timestampType``).  Values
are UTF-8 JSON objects whose field names are the entity's wire names.

Three decoders share one spec:

* ``decode`` (JSON, what producers send): exact, case-sensitive field names,
  lenient typing (``12.0`` is 12, ``NaN`` is null) and soft failure on bad bytes;
* ``decode_delimited``: the naive positional comma split of older loaders,
  kept for compatibility; a comma inside a name shifts later fields;
* ``encode``: the inverse of ``decode``, writing every wire field, nulls included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import utf8_text
from ..spec import Col, Entity

ENVELOPE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def typed(v: Column, c: Col) -> Column:
    """One JSON value as the warehouse column ``c``."""
    if c.kind == "whole":
        return J.whole_number(v, c.dtype)
    if c.kind == "text":
        return J.text(v)
    if c.kind == "number_text":
        return J.number_text(v)
    if c.kind == "decimal":
        precision, scale = (int(x) for x in c.dtype[c.dtype.index("(") + 1 : -1].split(","))
        return J.exact_decimal(v, precision, scale)
    if c.kind == "date":
        s = J.text(v)
        return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), s.try_cast("date"))
    raise ValueError(f"unknown kind {c.kind}")


def overflows(v: Column, c: Col) -> Column:
    """True when a JSON value is a whole number that does not fit the column type."""
    if c.kind != "whole":
        return F.lit(False)
    wide = J.whole_number(v, "decimal(38,0)")
    return F.coalesce(wide.isNotNull() & J.whole_number(v, c.dtype).isNull(), F.lit(False))


def decode(messages: DataFrame, entity: Entity, keep: list[str] | None = None,
           with_overflow: bool = False) -> DataFrame:
    """Decode every message into the entity's typed columns.

    Adds ``decodable``: the value is valid UTF-8 holding a JSON object.  Rows
    that are not decodable keep their envelope columns and null fields, so
    callers can quarantine them.  With ``with_overflow``, ``_overflow_<col>``
    flags whole numbers too large for their column.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    text = utf8_text("value")
    parsed = J.parse_object(text, entity.wire_names)
    step = messages.select(*keep, text.isNotNull().alias("_text_ok"), parsed.alias("_m"))
    decodable = F.col("_text_ok") & F.col("_m").getField(J.CORRUPT).isNull()
    cols = [typed(F.col("_m").getField(c.wire_name), c).alias(c.name) for c in entity.columns]
    extra = (
        [overflows(F.col("_m").getField(c.wire_name), c).alias(f"_overflow_{c.name}") for c in entity.columns]
        if with_overflow
        else []
    )
    return step.select(*keep, decodable.alias("decodable"), *cols, *extra)


def decoded_rows(messages: DataFrame, entity: Entity, keep: list[str] | None = None) -> DataFrame:
    """Only the decodable messages, without the flag."""
    return decode(messages, entity, keep).filter("decodable").drop("decodable")


def encode(rows: DataFrame, entity: Entity, topic: str) -> DataFrame:
    """One unkeyed JSON message per row: ``(key, value, topic)`` with every wire field in wire order.

    Nulls are written as ``null``, integers without a decimal point and text unchanged.
    """
    fields = [F.col(c.name).alias(c.wire_name) for c in entity.columns]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(
        F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(topic).alias("topic")
    )


def render_delimited(rows: DataFrame, entity: Entity) -> Column:
    """A row as the comma-joined text of its values in column order: null as empty, text unquoted."""
    return F.concat_ws(",", *[F.coalesce(F.col(c.name).cast("string"), F.lit("")) for c in entity.columns])


def decode_delimited(text: Column, entity: Entity) -> list[Column]:
    """Positional decode of comma-joined text; field i takes piece i, null when there are fewer pieces.

    Integer columns take a whole number (surrounding spaces ignored), else
    null; text columns take the piece, empty giving null.  A comma inside a
    text value shifts every later field.
    """
    pieces = F.split(text, ",", -1)
    out = []
    for i, c in enumerate(entity.columns):
        piece = F.get(pieces, i)
        if c.kind == "whole":
            trimmed = F.trim(piece)
            out.append(F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast(c.dtype)).alias(c.name))
        elif c.kind == "decimal":
            out.append(F.trim(piece).try_cast(c.dtype).alias(c.name))
        elif c.kind == "date":
            out.append(F.trim(piece).try_cast("date").alias(c.name))
        elif c.kind == "number_text":
            out.append(F.when(piece != "", piece).alias(c.name))
        else:
            out.append(piece.alias(c.name))
    return out


def audit(messages: DataFrame) -> DataFrame:
    """Where messages landed: count, offset range and null values per topic and partition.

    A plain partial aggregate; resent copies count separately.
    """
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(F.col("value").isNull().cast("int")).cast("bigint").alias("null_values"),
    )
