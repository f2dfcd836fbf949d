"""Sales reports over the stored star schema.

Every report reads the stored product fact and the dimensions it needs.  The
fact is aggregated on the dimension key before it meets the dimension, so a
shop that owns a large share of all products is collapsed map-side and never
skews a join; attribute groups (shop names, brand names) are then merged
from the small per-key partials.

Ordering rules shared by all reports: the largest total first, ties by name
ascending in code-point order, a null name last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.calendar import year_of_key
from ..operators import aggregates as A
from ..operators import forecast as FC
from ..operators import joins
from ..operators import ranking as RK


def _product(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "wh_product")


def _shop(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "wh_shop")


def _brand(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "wh_brand")


def quantity_by_shop_name(product: DataFrame, shop: DataFrame) -> DataFrame:
    """Total quantity per exact shop name; a null or unmatched shop is the null-name group."""
    return A.grouped_sum(product, shop, "shopid", "shop_name")


def quantity_by_brand_name(product: DataFrame, brand: DataFrame) -> DataFrame:
    """Total quantity per exact brand name; ids sharing a name merge."""
    return A.grouped_sum(product, brand, "brandid", "brand_name")


def quantity_by_product_name(product: DataFrame) -> DataFrame:
    return product.groupBy("product_name").agg(A.total("quantity_sold").alias("sum_quantity"))


# ---------------------------------------------------------------- joins and grouped measures


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each stored product with its brand, shop and calendar attributes (left joins)."""
    j = joins.star_join(_product(spark, root), _brand(spark, root), _shop(spark, root), with_date=True)
    return j.select(
        "productid", "product_name", "brandid", "brand_name", "price", "review_count", "quantity_sold", "shopid",
        "shop_name", "shop_review_count", "total_follower", "dateid", "year",
    )


def set_membership(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each stored product flagged as inside or outside the top-``n`` shop-name set."""
    product, shop = _product(spark, root), _shop(spark, root)
    members = RK.top_n(quantity_by_shop_name(product, shop), "sum_quantity", "shop_name", n).select(
        F.col("shop_name").alias("_member")
    )
    named = joins.with_shop_name(product.select("productid", "shopid"), shop)
    flagged = named.join(F.broadcast(members), F.col("shop_name").eqNullSafe(F.col("_member")), "left")
    return flagged.select("productid", "shop_name", F.col("_member").isNotNull().alias("in_top"))


def grouped_sum(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity sold per shop name."""
    return quantity_by_shop_name(_product(spark, root), _shop(spark, root))


def grouped_avg(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean price per brand name."""
    return A.grouped_avg(_product(spark, root), _brand(spark, root), "brandid", "brand_name", "price", "avg_price")


def default_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Per creation year: summed quantity, counted names, counted rows."""
    return A.default_aggregates(_product(spark, root))


def measure_range_filter(spark: SparkSession, root: str, lo: int = 1000, hi: int = 30262) -> DataFrame:
    """Brand ids whose summed quantity lies in ``[lo, hi]``."""
    g = _product(spark, root).groupBy("brandid").agg(F.sum("quantity_sold").cast("bigint").alias("sum_quantity"))
    return A.measure_range_filter(g, "sum_quantity", lo, hi)


def percent_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each shop name's share of the total quantity."""
    return A.percent_of_total(quantity_by_shop_name(_product(spark, root), _shop(spark, root)), "sum_quantity")


# ---------------------------------------------------------------- ordering and top-N


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored shops in ascending key order with their 1-based position."""
    return RK.sort_by_key(_shop(spark, root), "shopid", ["shopid", "shop_name"])


def sort_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """Product names by total quantity, largest first, with their position."""
    g = quantity_by_product_name(_product(spark, root))
    return RK.sort_by_measure(g, "sum_quantity", "product_name").select("position", "product_name", "sum_quantity")


def top_n_set(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` shop names with the largest total quantity."""
    g = quantity_by_shop_name(_product(spark, root), _shop(spark, root))
    return RK.top_n(g, "sum_quantity", "shop_name", n).select("rank", "shop_name", "sum_quantity")


def top_n_brand_set(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` brand names with the largest total quantity."""
    g = quantity_by_brand_name(_product(spark, root), _brand(spark, root))
    return RK.top_n(g, "sum_quantity", "brand_name", n).select("rank", "brand_name", "sum_quantity")


def top_n_with_others(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Quantity of each top-``n`` shop name and of all other shops as one Others bucket."""
    g = quantity_by_shop_name(_product(spark, root), _shop(spark, root))
    return RK.top_n_with_others(g, "sum_quantity", "shop_name", n).select("bucket", "in_top", "sum_quantity")


def brand_top_n_with_others(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Quantity of each top-``n`` brand name and of all other brands as one Others bucket."""
    g = quantity_by_brand_name(_product(spark, root), _brand(spark, root))
    return RK.top_n_with_others(g, "sum_quantity", "brand_name", n).select("bucket", "in_top", "sum_quantity")


# ---------------------------------------------------------------- series and forecasts


def _brand_year_partials(product: DataFrame, brand: DataFrame) -> DataFrame:
    """Quantity per (brand name, creation year), pre-aggregated on the brand key."""
    per_key = (
        product.filter(F.col("dateid").isNotNull())
        .groupBy("brandid", year_of_key("dateid").alias("year"))
        .agg(F.sum("quantity_sold").alias("quantity_sold"))
    )
    return per_key.join(brand.select("brandid", "brand_name"), "brandid", "left").drop("brandid")


def regular_series(spark: SparkSession, root: str) -> DataFrame:
    """Yearly quantity per brand name, missing years as 0, the last year marked as not fitted."""
    p = _brand_year_partials(_product(spark, root), _brand(spark, root))
    return FC.regular_series(p, ["brand_name"], "year", "quantity_sold", "quantity")


def forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: fitted yearly actuals and a next-year estimate with a 95% band."""
    p = _brand_year_partials(_product(spark, root), _brand(spark, root))
    return FC.forecast(p, ["brand_name"], "year", "quantity_sold", "quantity").select(
        "brand_name", "year", "indicator", "quantity", "lower", "upper"
    )


def sales_by_year_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Report: quantity per creation year over all products, with an estimate for the final year."""
    p = _product(spark, root).filter(F.col("dateid").isNotNull()).select(
        year_of_key("dateid").alias("year"), "quantity_sold"
    )
    f = FC.forecast(p, [], "year", "quantity_sold", "quantity")
    return f.select("year", "indicator", "quantity", "lower", "upper").orderBy(
        (F.col("indicator") == "Estimate"), "year"
    )


# ---------------------------------------------------------------- reports


def sales_by_brand(spark: SparkSession, root: str, lo: int = 1000, hi: int = 30262) -> DataFrame:
    """Report: total and mean quantity per brand name, keeping totals in ``[lo, hi]``."""
    g = A.by_dimension_attribute(_product(spark, root), _brand(spark, root), "brandid", "brand_name",
                                 ["quantity_sold"])
    g = g.filter(F.col("quantity_sold_count") > 0).select(
        "brand_name",
        F.col("quantity_sold_sum").cast("bigint").alias("sum_quantity"),
        A.mean_of("quantity_sold").alias("avg_quantity"),
    )
    return A.measure_range_filter(g, "sum_quantity", lo, hi)


def shop_share(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Report: each shop name's share, labelled with its name if in the top ``n``, else Others."""
    g = quantity_by_shop_name(_product(spark, root), _shop(spark, root))
    flagged = RK.with_top_flag(g, "sum_quantity", "shop_name", n)
    shared = A.percent_of_total(flagged, "sum_quantity")
    return shared.select(
        "shop_name",
        F.when(F.col("in_top"), F.col("shop_name")).otherwise(F.lit("Others")).alias("bucket"),
        "in_top", "sum_quantity", "share",
    )


def shop_share_collapsed(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Report: share of each top-``n`` shop and of all other shops as one Others bucket."""
    g = quantity_by_shop_name(_product(spark, root), _shop(spark, root))
    buckets = RK.top_n_with_others(g, "sum_quantity", "shop_name", n)
    return A.percent_of_total(buckets, "sum_quantity").select("bucket", "in_top", "share")


def top_shop_concentration(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Report: share held by the top-``n`` shops together (In) against all others (Out)."""
    g = quantity_by_shop_name(_product(spark, root), _shop(spark, root))
    flagged = RK.with_top_flag(g, "sum_quantity", "shop_name", n)
    parts = flagged.groupBy(F.when(F.col("in_top"), "In").otherwise("Out").alias("in_out")).agg(
        F.sum("sum_quantity").alias("sum_quantity")
    )
    return A.percent_of_total(parts, "sum_quantity").select("in_out", "share")


def _name_totals(product: DataFrame) -> DataFrame:
    return product.groupBy("product_name").agg(
        F.sum("quantity_sold").cast("bigint").alias("_sum"),
        F.avg("price").alias("avg_price"),
    )


def best_selling_products(spark: SparkSession, root: str, lo: int = 550, hi: int = 16715) -> DataFrame:
    """Report: total quantity and mean price per product name in ``[lo, hi]``, largest first, no row limit."""
    g = _name_totals(_product(spark, root)).withColumnRenamed("_sum", "sum_quantity")
    kept = A.measure_range_filter(g, "sum_quantity", lo, hi)
    return RK.sort_by_measure(kept, "sum_quantity", "product_name").select(
        "position", "product_name", "sum_quantity", "avg_price"
    )


def best_selling_top10(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` product names with the largest total quantity, with their mean price."""
    g = _name_totals(_product(spark, root)).select(
        "product_name", F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("sum_quantity"), "avg_price"
    )
    top = RK.top_n(g, "sum_quantity", "product_name", n, rank="position")
    return top.select("position", "product_name", "sum_quantity", "avg_price").orderBy("position")
