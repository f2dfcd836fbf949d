"""Reading the landed and stored tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED = ("listing_responses", "detail_responses", "seller_responses")
TOPICS = ("product_messages", "shop_messages", "brand_messages", "date_messages")
STORED = ("wh_product", "wh_shop", "wh_brand")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of ``root``: ``<root>/<name>.parquet``, read lazily with pushdown."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
