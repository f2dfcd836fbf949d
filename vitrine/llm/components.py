"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both long); nodes with one ``component`` are connected.

    Each round merges every node into the first of its neighbours and itself, in
    an order that a hash deals anew, so that also long chains shrink by a constant
    share.  Between rounds links and nodes lie in the shared work folder.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = nodes.select("node", F.col("node").alias("component"))
    links = materialize(spark, links.filter("a != b").distinct(), "links")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("node"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("other"))
        nearest = nearest.select("node", F.least(order("node"), F.col("other"))["node"].alias("into"))
        nearest = materialize(spark, nearest, "merges")
        moved = found.join(nearest.withColumnRenamed("node", "component"), "component", "left")
        found = materialize(spark, moved.select("node", F.coalesce("into", "component").alias("component")), "components")
        ends = links.join(nearest.toDF("a", "x"), "a").join(nearest.toDF("b", "y"), "b")
        links = materialize(spark, ends.filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return found
