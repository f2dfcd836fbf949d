"""Daily refresh of the stored warehouse from landed responses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.calendar import key_of_day, parse_day, utc_date
from ..operators import dedup
from ..operators import quality as Q
from ..session import materialize, new_work_dir
from ..sources import responses as R
from ..spec import BRAND, PRODUCT, SHOP, Entity
from ..streaming.loaders import Warehouse
from .extract import DEFAULT_AS_OF, DETAIL_VALUES

LATEST = ["fetched_at", "fetch_id"]
PROFILE = ["shop_name", "avg_rating_point", "days_since_joined", "review_count", "total_follower"]
LISTED = [c for c in PRODUCT.names if c not in ("productid", "brandid", "dateid")]


@dataclass
class Crawl:
    """Parsed responses of a crawl: listed items, and all fetches of details and profiles, written once and read several times."""

    items: DataFrame
    details: DataFrame
    profiles: DataFrame
    unusable: DataFrame


def read_crawl(spark: SparkSession, listing: DataFrame, detail: DataFrame, seller: DataFrame) -> Crawl:
    details = materialize(spark, R.detail_fetches(detail).select("fetch_id", "productid", "status", "fetched_at", "usable", *DETAIL_VALUES), "details")
    fetched = R.seller_fetches(seller).withColumnRenamed("name", "shop_name")
    profiles = materialize(spark, fetched.select("fetch_id", "shopid", "status", "fetched_at", "parsed_ok", "usable", *PROFILE), "profiles")
    pages = R.listing_pages(listing).withColumn("complete", F.col("last_page").isNotNull() & F.col("items").isNotNull())

    def unusable(source: str, fetches: DataFrame, parsed: str, complete: str) -> DataFrame:
        reason = F.when(F.col("status") != 200, "http_error").when(~F.col(parsed), "unparsable").when(~F.col(complete), "missing_field")
        reason = reason.when(F.col("page") > F.col("last_page"), "after_last_page") if source == "listing" else reason
        return fetches.select(F.lit(source).alias("source"), "fetch_id", reason.alias("reason")).filter("reason IS NOT NULL").distinct()

    bad = unusable("listing", pages, "parsed_ok", "complete").unionByName(unusable("detail", details, "usable", "usable"))
    bad = bad.unionByName(unusable("seller", profiles, "parsed_ok", "usable"))
    return Crawl(R.listing_products(listing, dedup=False), details.filter("usable"), profiles.filter("usable"), bad)


def checked(rows: DataFrame, entity: Entity, extra: list | None = None) -> DataFrame:
    return Q.conform(rows.withColumn("decodable", F.lit(True)), entity, extra=extra)


def crawled_brands(crawl: Crawl) -> DataFrame:
    """Brands that a detail names within the warehouse's limits, each with its latest such name."""
    named = crawl.details.select(*LATEST, F.col("brand_id").alias("brandid"), "brand_name")
    return dedup.latest_per_key(checked(named, BRAND).filter("valid"), "brandid", LATEST, ["brand_name"]).select(*BRAND.names)


def crawled_shops(crawl: Crawl) -> DataFrame:
    """Latest profiles of the shops that a detail names as current seller, with the rules they break."""
    sellers = crawl.details.select(F.col("seller_id").alias("shopid")).filter("shopid IS NOT NULL").distinct()
    latest = dedup.latest_per_key(crawl.profiles, "shopid", LATEST, PROFILE)
    return checked(latest.join(sellers, "shopid", "left_semi").select(*SHOP.names), SHOP)


def crawled_products(crawl: Crawl, brands: DataFrame, shops: DataFrame, as_of: dt.date) -> DataFrame:
    """Each listed product by its latest item and its latest detail, with the rules it breaks."""
    items = dedup.latest_per_key(crawl.items.filter("productid IS NOT NULL"), "productid", [*LATEST, "pos"], LISTED)
    latest = dedup.latest_per_key(crawl.details, "productid", LATEST, ["day_ago_created", "brand_id"])
    created = F.date_sub(utc_date("fetched_at"), F.col("day_ago_created"))
    details = latest.select("productid", F.col("brand_id").alias("brandid"), key_of_day(created, as_of).alias("dateid"), F.lit(True).alias("detailed"))
    rows = items.drop(*LATEST, "pos").join(details, "productid", "left").select(*PRODUCT.names, F.coalesce("detailed", F.lit(False)).alias("detailed"))
    known = Q.reference_flags(rows, {"brandid": brands.select("brandid"), "shopid": shops.select("shopid")})
    return checked(known, PRODUCT, [("no_usable_detail", ~F.col("detailed")), ("unknown_brandid", ~F.col("brandid_ok")), ("unknown_shopid", ~F.col("shopid_ok"))])


def merge_crawl(warehouse: Warehouse, crawl: Crawl, as_of: dt.date) -> dict[str, bool]:
    """Merge a crawl into the stored tables, brands and shops before products; tell which tables changed.

    Valid rows replace or join the stored ones, and all others stay.  Each table changes
    as one version, and only if a row differs, so a rerun changes nothing.  Unusable
    responses and invalid rows are set aside under ``_set_aside`` with their reasons.
    """
    spark, aside = warehouse.spark, f"{warehouse.root.rstrip('/')}/_set_aside"
    crawl.unusable.write.mode("overwrite").parquet(f"{aside}/responses")
    changed = {"brand": warehouse.table("brand").upsert(crawled_brands(crawl))}
    for entity in (SHOP, PRODUCT):
        found = crawled_shops(crawl) if entity is SHOP else crawled_products(crawl, warehouse.table("brand").read(), warehouse.table("shop").read(), as_of)
        rows = materialize(spark, found.select(*entity.names, "valid", "reasons"), f"crawled-{entity.name}")
        rows.filter("NOT valid").drop("valid").write.mode("overwrite").parquet(f"{aside}/{entity.name}")
        changed[entity.name] = warehouse.table(entity.name).upsert(rows.filter("valid").select(*entity.names))
    return changed


def merge_daily_crawl(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Refresh the stored products from the landed responses; return the product table.

    The warehouse in ``out_dir`` starts as a copy of the stored tables; a later run on the
    same folder merges into what is there.
    """
    warehouse = Warehouse(spark, out_dir or new_work_dir(spark, "daily-merge"))
    for entity in (BRAND, SHOP, PRODUCT):
        if warehouse.table(entity.name).versions.current() is None:
            warehouse.table(entity.name).initialise(tables.read(spark, root, f"wh_{entity.name}").select(*entity.names))
    landed = [tables.read(spark, root, f"{name}_responses") for name in ("listing", "detail", "seller")]
    merge_crawl(warehouse, read_crawl(spark, *landed), parse_day(as_of))
    return warehouse.table("product").read()
