"""Extraction jobs: landed responses to the entity tables of the star schema.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame.  The composition follows the crawler's intent:
listing items are projected to product rows, each product takes its latest
successful detail (brand key, creation day, current seller), the calendar is
generated from parameters, and shops are built only for sellers some detail
names.  Nothing reads the clock: ``as_of`` is a parameter.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions import json as J
from ..functions.calendar import CALENDAR_START, calendar_size, key_of_day, parse_day, utc_date
from ..operators import dedup, joins
from ..session import new_work_dir
from ..sources import responses as R

DEFAULT_AS_OF = dt.date(2026, 6, 30)

PRODUCT_ROW = [
    "productid", "product_name", "original_price", "discount", "price", "discount_percent", "rating",
    "review_count", "quantity_sold", "shopid",
]
DETAIL_VALUES = ["day_ago_created", "brand_id", "brand_name", "seller_id"]


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "listing_responses")


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "detail_responses")


def _seller(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "seller_responses")


# ---------------------------------------------------------------- scans


def listing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each object item of every usable listing page, with page and position as arrival order."""
    items = R.listing_items(_listing(spark, root), dedup=True)
    i = F.col("item")
    return items.select(
        "fetch_id", "category_id", "page", "pos", "fetched_at",
        J.whole_number(J.field(i, "$.id"), "bigint").alias("item_id"),
        J.text(J.field(i, "$.name")).alias("name"),
        J.whole_number(J.field(i, "$.seller_id"), "bigint").alias("seller_id"),
    )


def detail_scan(spark: SparkSession, root: str) -> DataFrame:
    """Listing age, brand and current seller of each usable detail fetch."""
    d = R.usable_details(_detail(spark, root), dedup=False)
    return d.select("fetch_id", "productid", "fetched_at", *DETAIL_VALUES).dropDuplicates(["fetch_id"])


def seller_scan(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per usable seller fetch."""
    s = R.usable_sellers(_seller(spark, root), dedup=False)
    return s.select(
        "fetch_id", "shopid", "fetched_at", "name", "avg_rating_point", "days_since_joined", "review_count",
        "total_follower", "is_official",
    ).dropDuplicates(["fetch_id"])


# ---------------------------------------------------------------- projections and filters


def product_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each listed item as the twelve product columns; brand and date keys still empty."""
    p = R.listing_products(_listing(spark, root), dedup=True)
    return p.drop("fetched_at")


def brand_projection(spark: SparkSession, root: str) -> DataFrame:
    """Brand id and name of each usable detail fetch whose brand is an object."""
    d = R.usable_details(_detail(spark, root)).filter("has_brand")
    return d.select("fetch_id", "productid", F.col("brand_id").alias("brandid"), "brand_name").dropDuplicates(
        ["fetch_id"]
    )


def latest_profiles(seller: DataFrame) -> DataFrame:
    """The latest usable profile per seller id (greatest fetched_at, then fetch_id), in warehouse names."""
    s = R.usable_sellers(seller)
    latest = dedup.latest_per_key(
        s, "shopid", ["fetched_at", "fetch_id"],
        ["name", "avg_rating_point", "days_since_joined", "review_count", "total_follower"],
    )
    return latest.select(
        "shopid", F.col("name").alias("shop_name"), "avg_rating_point", "days_since_joined", "review_count",
        "total_follower",
    )


def shop_projection(spark: SparkSession, root: str) -> DataFrame:
    """One shop row per seller id from its latest usable profile fetch."""
    return latest_profiles(_seller(spark, root))


def ok_response_filter(spark: SparkSession, root: str) -> DataFrame:
    """Detail fetches answered with HTTP 200, one row per fetch; the body is not inspected."""
    d = _detail(spark, root).filter(F.col("status") == 200)
    return d.select("fetch_id", "productid", "fetched_at").dropDuplicates(["fetch_id"])


def seller_present_filter(spark: SparkSession, root: str) -> DataFrame:
    """Usable detail fetches that name a current seller with an id."""
    d = R.usable_details(_detail(spark, root)).filter(F.col("has_seller") & F.col("seller_id").isNotNull())
    return d.select("fetch_id", "productid", "seller_id").dropDuplicates(["fetch_id"])


# ---------------------------------------------------------------- distincts and joins


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Listed items de-duplicated on the whole row, with the first sighting of each version.

    Copies of a fetch cannot change a whole-row distinct or a minimum, so no
    separate de-duplication of fetches is needed.
    """
    p = R.listing_products(_listing(spark, root), dedup=False)
    return dedup.distinct_rows(p, PRODUCT_ROW, "fetched_at", "first_fetched_at")


def distinct_brands(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (brand id, brand name) pairs of usable detail fetches; names compare exactly."""
    d = R.usable_details(_detail(spark, root)).filter("has_brand")
    return d.select(F.col("brand_id").alias("brandid"), "brand_name").distinct()


def distinct_seller_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current-seller ids of usable detail fetches."""
    return joins.referenced_ids(R.usable_details(_detail(spark, root)))


def latest_details(detail: DataFrame) -> DataFrame:
    """The latest usable detail per product, whatever the product's fetch count (partial aggregate)."""
    return latest_of(R.usable_details(detail))


def latest_of(details: DataFrame) -> DataFrame:
    """The latest of parsed details per product."""
    return dedup.latest_per_key(details, "productid", ["fetched_at", "fetch_id"], DETAIL_VALUES)


def latest_detail_per_product(spark: SparkSession, root: str) -> DataFrame:
    """One row per product: its latest usable detail fetch."""
    return latest_details(_detail(spark, root)).select(
        "productid", "fetch_id", "fetched_at", "day_ago_created", F.col("brand_id").alias("brandid"), "brand_name",
        "seller_id",
    )


def enrich_with_detail(spark: SparkSession, root: str) -> DataFrame:
    """Listed items joined to their product's latest usable detail to fill the brand key."""
    items = R.listing_products(_listing(spark, root), dedup=True).select("fetch_id", "pos", "productid")
    latest = latest_details(_detail(spark, root)).select(
        "productid", F.col("fetch_id").alias("detail_fetch_id"), F.col("brand_id").alias("brandid")
    )
    return joins.enrich_with_detail(items, latest).select("fetch_id", "pos", "productid", "detail_fetch_id", "brandid")


def date_key_lookup(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each usable detail fetch with the calendar key of the listing's creation day (null when outside)."""
    d = R.usable_details(_detail(spark, root)).select("fetch_id", "productid", "fetched_at", "day_ago_created")
    d = d.dropDuplicates(["fetch_id"])
    return joins.date_key_lookup(d, parse_day(as_of)).select("fetch_id", "productid", "created_date", "dateid")


def referenced_shops(spark: SparkSession, root: str) -> DataFrame:
    """Latest profiles of the sellers that some usable detail names as current seller."""
    details = R.usable_details(_detail(spark, root))
    return joins.referenced_shops(latest_profiles(_seller(spark, root)), details)


def orphan_shop_report(spark: SparkSession, root: str) -> DataFrame:
    """Listed (product, seller) pairs whose listing seller has no shop row."""
    shops = referenced_shops(spark, root).select("shopid")
    items = R.listing_products(_listing(spark, root), dedup=False).filter(F.col("shopid").isNotNull())
    pairs = items.select("productid", "shopid").distinct()
    return pairs.join(shops, "shopid", "left_anti").select("productid", "shopid")


def approx_distinct_products_per_shop(spark: SparkSession, root: str, log2_size: int = 13) -> DataFrame:
    """Estimated distinct listed products per seller, with a standard error of about 1% (0.9 / sqrt(2 ** ``log2_size``)).

    The sketch is a partial aggregate: small for a small seller, and bounded for
    one with a third of all listings.
    """
    items = R.listing_products(_listing(spark, root), dedup=False).filter(F.col("shopid").isNotNull())
    return items.groupBy("shopid").agg(F.hll_sketch_estimate(F.hll_sketch_agg("productid", log2_size)).alias("distinct_products"))


def resume_listing_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Pages of each crawl run (category, UTC day) that still lack a usable response.

    The page grid of a run is bounded by its largest ``last_page``; it is
    generated per run and compared with the pages held by an anti-join.
    """
    pages = R.listing_pages(_listing(spark, root)).withColumn("run_date", utc_date("fetched_at"))
    good = pages.filter(F.col("parsed_ok") & F.col("last_page").isNotNull())
    runs = pages.select("category_id", "run_date").distinct()
    last = good.groupBy("category_id", "run_date").agg(F.max("last_page").alias("last_page"))
    grid = runs.join(last, ["category_id", "run_date"], "left").select(
        "category_id", "run_date",
        F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce(F.col("last_page"), F.lit(1)), F.lit(1)))).alias("page"),
    )
    held = good.filter(F.col("page") >= 1).select("category_id", "run_date", "page").distinct()
    return grid.join(held, ["category_id", "run_date", "page"], "left_anti").select(
        "category_id", "run_date", F.col("page").cast("int").alias("page")
    )


# ---------------------------------------------------------------- star schema


def calendar_dimension(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` to ``as_of`` with a dense 1-based key; empty when ``as_of < start``."""
    n = calendar_size(as_of, start)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n).select(
        (F.col("id") + 1).cast("int").alias("dateid"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.datediff(F.lit(as_of), d).alias("days_ago"),
    )


def star_tables(listing: DataFrame, detail: DataFrame, seller: DataFrame, as_of: dt.date,
                items: DataFrame | None = None, details: DataFrame | None = None) -> dict[str, DataFrame]:
    """The product, brand, shop and set-aside item tables from landed responses.

    ``items`` (listed products) and ``details`` (usable details) may be passed in already parsed.
    """
    items = items if items is not None else R.listing_products(listing, dedup=False)
    details = details if details is not None else R.usable_details(detail)
    latest = latest_of(details)
    enriched = items.join(
        latest.select("productid", "fetched_at", "day_ago_created", "brand_id").withColumnRenamed(
            "fetched_at", "detail_fetched_at"
        ),
        "productid",
        "left",
    )
    created = F.date_sub(utc_date("detail_fetched_at"), F.col("day_ago_created"))
    kept = enriched.filter(F.col("detail_fetched_at").isNotNull()).select(
        "productid", "product_name", F.col("brand_id").alias("brandid"), "original_price", "discount", "price",
        "discount_percent", "rating", "review_count", "quantity_sold", "shopid",
        key_of_day(created, as_of).alias("dateid"),
    )
    product = kept.distinct()
    set_aside = enriched.filter(F.col("detail_fetched_at").isNull()).select(
        "fetch_id", "pos", "productid", F.lit("no_usable_detail").alias("reason")
    ).distinct()  # a page that landed twice is one fetch
    chosen = latest.join(items.select("productid").distinct(), "productid", "left_semi")
    brand = chosen.filter(F.col("brand_id").isNotNull()).select(
        F.col("brand_id").alias("brandid"), "brand_name"
    ).distinct()
    shop = joins.referenced_shops(latest_profiles(seller), details)
    return {"product": product, "brand": brand, "shop": shop, "set_aside": set_aside}


def build_star_schema(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Build and write the product, brand, shop and calendar tables; return the product table.

    Tables are written as Parquet under ``out_dir`` (a fresh folder under the
    shared checkpoint folder by default).  Items without a usable detail are
    written to ``set_aside`` instead of failing the run.  The returned product
    table is read back from its files, so later use does not recompute it.
    """
    as_of = parse_day(as_of)
    out = out_dir or new_work_dir(spark, "star")
    # Parsed items and details feed several tables; parse each payload once.
    items = R.listing_products(_listing(spark, root), dedup=False).persist()
    details = R.usable_details(_detail(spark, root)).select("fetch_id", "productid", "fetched_at", *DETAIL_VALUES).persist()
    try:
        t = star_tables(_listing(spark, root), _detail(spark, root), _seller(spark, root), as_of,
                        items=items, details=details)
        t["calendar"] = calendar_dimension(spark, as_of)
        for name in ("brand", "shop", "calendar", "set_aside", "product"):
            t[name].write.mode("overwrite").parquet(f"{out}/{name}")
    finally:
        items.unpersist()
        details.unpersist()
    return spark.read.parquet(f"{out}/product")


# ---------------------------------------------------------------- histories


def price_history_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct price each product was listed at, with first and last sighting and sighting count.

    A sighting is one listed item of one fetch, so copies of a landed fetch
    count once.  Partial aggregates keep a product listed on every page of
    every run cheap.
    """
    items = R.listing_products(_listing(spark, root), dedup=True)
    return items.filter(F.col("productid").isNotNull()).groupBy("productid", "price").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )


def price_drop_alerts(spark: SparkSession, root: str, min_drop: float = 0.05) -> DataFrame:
    """Products whose price fell by more than the share ``min_drop`` between their last two crawl days.

    A day's price is that of the product's latest item on it.  A partial ``max``
    leaves one row per product and day, so the window over a product stays short.
    """
    items = R.listing_products(_listing(spark, root), dedup=False).filter("productid IS NOT NULL AND price IS NOT NULL")
    days = items.groupBy("productid", utc_date("fetched_at").alias("date")).agg(
        F.max(F.struct("fetched_at", "fetch_id", "pos", "price", "product_name")).alias("item")
    )
    newest_first = Window.partitionBy("productid").orderBy(F.desc("date"))
    runs = days.select(
        "productid", F.col("item.product_name").alias("product_name"),
        F.lead("date").over(newest_first).alias("previous_date"), F.col("date").alias("latest_date"),
        F.lead("item.price").over(newest_first).alias("previous_price"), F.col("item.price").alias("latest_price"),
        F.row_number().over(newest_first).alias("run"),
    )
    fall = F.col("previous_price").cast("bigint") - F.col("latest_price")
    # The share is an exact decimal, so a fall of just that share gives no row.
    fallen = (F.col("previous_price") > 0) & (fall > F.col("previous_price") * F.lit(Decimal(str(min_drop))))
    return runs.filter(F.col("run") == 1).filter(fallen).withColumn("drop", fall / F.col("previous_price")).drop("run")


def shop_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: rating and followers at its first and latest usable profile fetch, and the change.

    Order within a shop is (fetched_at, fetch_id); copies of a landed fetch
    count once.  Both ends are partial ``min``/``max`` aggregates of a struct,
    so no shop's fetches have to meet in one task.
    """
    s = R.usable_sellers(_seller(spark, root), dedup=True)
    snap = F.struct("fetched_at", "fetch_id", "avg_rating_point", "total_follower")
    per = s.groupBy("shopid").agg(F.min(snap).alias("f"), F.max(snap).alias("l"), F.count(F.lit(1)).alias("fetches"))
    return per.select(
        "shopid",
        F.col("fetches").cast("bigint").alias("fetches"),
        F.col("f.fetched_at").alias("first_fetched_at"),
        F.col("l.fetched_at").alias("last_fetched_at"),
        F.col("f.avg_rating_point").alias("first_rating"),
        F.col("l.avg_rating_point").alias("last_rating"),
        (F.col("l.avg_rating_point") - F.col("f.avg_rating_point")).cast("decimal(9,4)").alias("rating_change"),
        (F.col("l.total_follower") - F.col("f.total_follower")).cast("bigint").alias("follower_change"),
    )
