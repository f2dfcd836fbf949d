"""Runs of equal values in the order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def runs_of_equal_values(rows: DataFrame, key: str, value: str, order: list[str], part: Column) -> DataFrame:
    """One row for each run of rows of a ``key`` with the same ``value``, which must not be null.

    ``part`` cuts a key's rows into slices that follow each other in ``order``, so that
    a key with a large share of all rows is spread over many tasks.  Runs are found
    within each slice.  Only the first and last value of each slice then meet, which
    tells where a run goes on from one slice to the next.

    Rows that are equal in all of ``order`` are copies and count once.  Returns ``key``, ``run``
    (from 1), ``value``, ``first`` and ``last`` (the ``order`` columns of its ends) and ``n``.
    """
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    at = F.struct(*order)
    marked = rows.select(key, value, *order, part.alias("_part")).select(
        key, "_part", value, at.alias("_at"),
        (~F.lag(value).over(inside).eqNullSafe(F.col(value))).cast("int").alias("_starts"),
        (~F.lag(at).over(inside).eqNullSafe(at)).cast("int").alias("_counts"),
    )
    numbered = marked.withColumn("_run", F.sum("_starts").over(Window.partitionBy(key, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy(key, "_part", "_run").agg(
        F.min(value).alias(value), F.min("_at").alias("first"), F.max("_at").alias("last"), F.sum("_counts").alias("n")
    )
    slices = found.groupBy(key, "_part").agg(
        F.min_by(value, "_run").alias("_first"), F.max_by(value, "_run").alias("_last"), F.max("_run").alias("_runs")
    )
    along = Window.partitionBy(key).orderBy("_part")
    goes_on = F.lag("_last").over(along).eqNullSafe(F.col("_first")).cast("int")
    slices = slices.select(key, "_part", "_runs", goes_on.alias("_goes_on")).select(
        key, "_part", (F.sum(F.col("_runs") - F.col("_goes_on")).over(along) - F.col("_runs")).alias("_before")
    )
    return found.join(slices, [key, "_part"]).groupBy(key, (F.col("_before") + F.col("_run")).cast("int").alias("run")).agg(
        F.min(value).alias(value), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    )
