"""Byte-to-text decoding of message values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utf8_text(value: Column | str) -> Column:
    """Message bytes read as UTF-8; null when the bytes are null or not valid UTF-8.

    Invalid input never raises and never yields replacement characters, so one
    bad message cannot stop a load.  Runs in the JVM, with no Python worker.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(v.cast("string"))


DESERIALIZE_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION deserialize(value BINARY) RETURNS STRING "
    "RETURN try_validate_utf8(CAST(value AS STRING))"
)


def register_deserialize(spark: SparkSession) -> None:
    """Make ``deserialize(binary) -> string`` callable from SQL text in this session.

    It is a SQL function, not a Python UDF: the body is inlined into the plan
    and stays inside whole-stage code generation.
    """
    spark.sql(DESERIALIZE_FUNCTION)
