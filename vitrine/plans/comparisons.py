"""Comparisons of stored products: with the topic they came from, and with other shops' offers."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import dedup
from ..sources import messages as M
from ..spec import PRODUCT


def reconcile_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose newest message and stored row disagree: ``missing``, ``extra`` or ``changed`` in the ``differing`` columns."""
    order = ["timestamp", "partition", "offset"]
    sent = M.decoded_rows(tables.read(spark, root, "product_messages"), PRODUCT, order).filter("productid IS NOT NULL")
    newest = dedup.latest_per_key(sent, "productid", order, PRODUCT.names)
    stored = tables.read(spark, root, "wh_product")
    row = lambda df: df.select("productid", F.struct(*PRODUCT.names).alias("row"))
    both = row(newest).withColumnRenamed("row", "sent").join(row(stored).withColumnRenamed("row", "kept"), "productid", "full_outer")
    others = sorted(c for c in PRODUCT.names if c != "productid")
    unequal = [F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"kept.{c}")), F.lit(c)) for c in others]
    state = F.when(F.col("kept").isNull(), "missing").when(F.col("sent").isNull(), "extra").otherwise("changed")
    compared = both.select("productid", state.alias("state"), F.array_compact(F.array(*unequal)).alias("unequal"))
    differing = F.when(F.col("state") == "changed", F.col("unequal")).otherwise(F.array().cast("array<string>"))
    return compared.filter((F.col("state") != "changed") | (F.size("unequal") > 0)).select("productid", "state", differing.alias("differing"))


def plain_name(name: str) -> str:
    """A name in lower case and composed Unicode form, with single spaces."""
    return " ".join(unicodedata.normalize("NFC", name.lower()).split())


def plain_names(name: Column) -> Column:
    """``plain_name`` of a column; each different name of a batch is handled once."""

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        coded = names.dictionary_encode()
        return pa.array([plain_name(n) for n in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

    return plain(name)


def phone_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Lowest, median and highest price of each phone over all its offers, and who makes the cheapest.

    Offers are for the same phone if their names agree but for case, white space and
    Unicode form.  Equal offers of a shop are counted before names are compared, and a
    phone's prices before the median is taken, so a popular phone stays small.
    """
    offers = tables.read(spark, root, "wh_product").filter("price IS NOT NULL")
    counted = offers.groupBy("product_name", "price", "shopid").agg(F.count(F.lit(1)).alias("n"), F.min("productid").alias("productid"))
    named = counted.withColumn("phone", plain_names(F.col("product_name")))
    shops = named.filter("shopid IS NOT NULL").select("phone", "shopid").distinct().groupBy("phone").agg(F.count(F.lit(1)).alias("shops"))
    cheapest = F.min(F.struct("price", "productid", "shopid"))
    prices = named.groupBy("phone", "price").agg(F.sum("n").alias("n"), cheapest.alias("cheapest"))
    phones = prices.groupBy("phone").agg(
        F.sum("n").alias("offers"), F.min("price").alias("lowest_price"), F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"),
        F.max("price").alias("highest_price"), F.min("cheapest").alias("cheapest"),
    )
    names = tables.read(spark, root, "wh_shop").select("shopid", F.col("shop_name").alias("cheapest_shop"))
    found = phones.join(shops, "phone", "left").withColumn("shopid", F.col("cheapest.shopid")).join(names, "shopid", "left")
    return found.select(
        "phone", "offers", F.coalesce("shops", F.lit(0)).cast("bigint").alias("shops"), "lowest_price", "median_price", "highest_price",
        F.col("cheapest.productid").alias("cheapest_productid"), "cheapest_shop",
    )
