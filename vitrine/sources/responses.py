"""Landed API responses: listing pages, product details and seller profiles.

The crawler lands every fetch attempt as one row (``fetch_id``, request keys,
``status``, ``fetched_at``, raw ``body``).  These functions turn those rows into
typed DataFrames.  Bad fetches (HTTP errors, truncated or non-object bodies,
missing fields) never raise: they are filtered out by the ``usable`` flag, and
``payload_validation`` reports why each one was set aside.

A row landed twice shares its ``fetch_id``.  De-duplication costs a shuffle, so
it is optional: per-fetch outputs need it, while later whole-row distincts and
latest-per-key aggregates are insensitive to copies and skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J


def _dedup(df: DataFrame, dedup: bool, keys: list[str]) -> DataFrame:
    return df.dropDuplicates(keys) if dedup else df


def answered(fetches: DataFrame, fields: list[str]) -> DataFrame:
    """Fetches answered with status 200 and a JSON object, whose ``fields`` are in the struct ``_p``."""
    good = fetches.filter((F.col("status") == 200) & F.col("body").isNotNull())
    kept = [c for c in fetches.columns if c not in ("status", "body")]
    return good.select(*kept, J.parsed_objects("body", fields).alias("_p"))


# ---------------------------------------------------------------- listing pages


def page_fields() -> list[Column]:
    return [
        J.whole_number(J.field(F.col("_p.paging"), "$.last_page"), "int").alias("last_page"),
        F.try_variant_get(F.col("_p.data"), "$", "array<variant>").alias("items"),
    ]


def usable_pages(listing: DataFrame) -> DataFrame:
    """Listing pages that hold items: answered, with an integer ``last_page`` not below their own number."""
    pages = answered(listing, ["paging", "data"]).select("fetch_id", "category_id", "page", "fetched_at", *page_fields())
    return pages.filter(F.col("items").isNotNull() & (F.col("page") <= F.col("last_page")))


def listing_pages(listing: DataFrame) -> DataFrame:
    """One row per listing fetch with its parsed paging and item array.

    Adds ``parsed_ok`` (status 200 and the body is a JSON object), ``last_page``
    (an integer ``paging.last_page`` or null), ``items`` (``data`` as an array of
    variants, or null when it is not an array) and ``usable`` (``page <= last_page``
    on top of all that; later pages repeat the last one and are ignored).
    """
    parsed = J.parse_object("body", ["paging", "data"])
    return (
        listing.select(
            "fetch_id", "category_id", "page", "status", "fetched_at", F.col("body").isNull().alias("_no_body"),
            parsed.alias("_p"),
        )
        .select(
            "fetch_id", "category_id", "page", "status", "fetched_at",
            ((F.col("status") == 200) & ~F.col("_no_body") & F.col("_p").getField(J.CORRUPT).isNull()).alias(
                "parsed_ok"
            ),
            *page_fields(),
        )
        .withColumn(
            "usable",
            F.col("parsed_ok")
            & F.col("last_page").isNotNull()
            & F.col("items").isNotNull()
            & (F.col("page") <= F.col("last_page")),
        )
    )


def listing_items(listing: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per JSON-object element of ``data`` of every usable page.

    Columns: fetch_id, category_id, page, pos (0-based index in ``data``),
    fetched_at, item (variant).  ``(fetch_id, pos)`` is the arrival order.
    """
    pages = _dedup(usable_pages(listing), dedup, ["fetch_id"])
    return (
        pages.select("fetch_id", "category_id", "page", "fetched_at", F.posexplode("items").alias("pos", "item"))
        .filter(J.is_object(F.col("item")))
        .select("fetch_id", "category_id", "page", F.col("pos").cast("int").alias("pos"), "fetched_at", "item")
    )


def quantity_sold(item: Column) -> Column:
    """``quantity_sold.value``: 0 when the object is missing or null, null when its value is null."""
    qs = J.field(item, "$.quantity_sold")
    return F.when(qs.isNull() | (J.json_type(qs) == "VOID"), F.lit(0)).otherwise(
        J.whole_number(J.field(qs, "$.value"), "int")
    )


def item_product_columns(item: Column) -> list[Column]:
    """The product columns a listing item gives, in warehouse names; brand and date keys stay null."""
    def g(path: str) -> Column:
        return J.field(item, path)

    return [
        J.whole_number(g("$.id"), "bigint").alias("productid"),
        J.text(g("$.name")).alias("product_name"),
        F.lit(None).cast("bigint").alias("brandid"),
        J.whole_number(g("$.original_price"), "int").alias("original_price"),
        J.whole_number(g("$.discount"), "int").alias("discount"),
        J.whole_number(g("$.price"), "int").alias("price"),
        J.number_text(g("$.discount_rate")).alias("discount_percent"),
        J.number_text(g("$.rating_average")).alias("rating"),
        J.whole_number(g("$.review_count"), "int").alias("review_count"),
        quantity_sold(item).alias("quantity_sold"),
        J.whole_number(g("$.seller_id"), "bigint").alias("shopid"),
        F.lit(None).cast("int").alias("dateid"),
    ]


def listing_products(listing: DataFrame, dedup: bool = True) -> DataFrame:
    """Listed items mapped to the twelve product columns, keyed by (fetch_id, pos)."""
    items = listing_items(listing, dedup)
    return items.select("fetch_id", "pos", "fetched_at", *item_product_columns(F.col("item")))


# ---------------------------------------------------------------- product details


DETAIL_FIELDS = ["day_ago_created", "brand", "current_seller"]


def detail_values() -> list[Column]:
    return [
        J.whole_number(F.col("_p.day_ago_created"), "int").alias("day_ago_created"),
        J.is_object(F.col("_p.brand")).alias("has_brand"),
        J.whole_number(J.field(F.col("_p.brand"), "$.id"), "bigint").alias("brand_id"),
        J.text(J.field(F.col("_p.brand"), "$.name")).alias("brand_name"),
        J.is_object(F.col("_p.current_seller")).alias("has_seller"),
        J.whole_number(J.field(F.col("_p.current_seller"), "$.id"), "bigint").alias("seller_id"),
    ]


def detail_fetches(detail: DataFrame, dedup: bool = False) -> DataFrame:
    """Every detail fetch with its typed fields and a ``usable`` flag.

    ``usable`` is status 200 with a body that parses as a JSON object.  Brand
    and seller fields are null when the nested object is null or missing.
    """
    parsed = J.parse_object("body", DETAIL_FIELDS)
    out = detail.select(
        "fetch_id", "productid", "status", "fetched_at", F.col("body").isNull().alias("_no_body"), parsed.alias("_p")
    ).select(
        "fetch_id", "productid", "status", "fetched_at",
        ((F.col("status") == 200) & ~F.col("_no_body") & F.col("_p").getField(J.CORRUPT).isNull()).alias("usable"),
        *detail_values(),
        # Presence checks used by payload validation.
        J.present(J.field(F.col("_p.brand"), "$.id")).alias("brand_id_present"),
        J.present(F.col("_p.day_ago_created")).alias("day_ago_created_present"),
    )
    return _dedup(out, dedup, ["fetch_id"])


def usable_details(detail: DataFrame, dedup: bool = False) -> DataFrame:
    """The fetches with a JSON object, with their typed fields; each body is parsed once."""
    return _dedup(answered(detail, DETAIL_FIELDS).select("fetch_id", "productid", "fetched_at", *detail_values()), dedup, ["fetch_id"])


# ---------------------------------------------------------------- seller profiles


def profile_values() -> list[Column]:
    def s(path: str) -> Column:
        return J.field(F.col("_s"), path)

    return [
        J.text(s("$.name")).alias("name"),
        J.exact_decimal(s("$.avg_rating_point"), 8, 4).alias("avg_rating_point"),
        J.whole_number(s("$.days_since_joined"), "int").alias("days_since_joined"),
        J.whole_number(s("$.review_count"), "int").alias("review_count"),
        J.whole_number(s("$.total_follower"), "int").alias("total_follower"),
        J.boolean(s("$.is_official")).alias("is_official"),
    ]


def seller_fetches(seller: DataFrame, dedup: bool = False) -> DataFrame:
    """Every seller-profile fetch with typed profile fields and a ``usable`` flag.

    ``usable``: status 200, the body is a JSON object and ``data.seller`` is an
    object.  ``shopid`` is the requested id, not a payload field.
    """
    parsed = J.parse_object("body", ["data"])
    out = (
        seller.select(
            "fetch_id", "shopid", "status", "fetched_at", F.col("body").isNull().alias("_no_body"), parsed.alias("_p")
        )
        .select(
            "fetch_id", "shopid", "status", "fetched_at",
            ((F.col("status") == 200) & ~F.col("_no_body") & F.col("_p").getField(J.CORRUPT).isNull()).alias(
                "parsed_ok"
            ),
            J.field(F.col("_p.data"), "$.seller").alias("_s"),
        )
        .select(
            "fetch_id", "shopid", "status", "fetched_at", "parsed_ok",
            (F.col("parsed_ok") & J.is_object(F.col("_s"))).alias("usable"),
            *profile_values(),
        )
    )
    return _dedup(out, dedup, ["fetch_id"])


def usable_sellers(seller: DataFrame, dedup: bool = False) -> DataFrame:
    """The fetches with a profile, with its typed fields; each body is parsed once."""
    found = answered(seller, ["data"]).select("fetch_id", "shopid", "fetched_at", J.field(F.col("_p.data"), "$.seller").alias("_s"))
    return _dedup(found.filter(J.is_object(F.col("_s"))).select("fetch_id", "shopid", "fetched_at", *profile_values()), dedup, ["fetch_id"])


# ---------------------------------------------------------------- validation


def payload_validation(listing: DataFrame, detail: DataFrame, seller: DataFrame) -> DataFrame:
    """Classify every distinct fetch of the three response tables.

    ``outcome`` is ``http_error`` (status is not 200), else ``unparsable`` (null
    body or not a JSON object), else ``missing_field`` (a listing without an
    integer ``paging.last_page`` or an array ``data``; a detail without
    ``brand.id`` or ``day_ago_created``; a seller without an object
    ``data.seller``), else ``ok``.  Nothing here raises on bad input.
    """

    def outcome(parsed: Column, complete: Column) -> Column:
        return (
            F.when(F.col("status") != 200, "http_error")
            .when(~parsed, "unparsable")
            .when(~complete, "missing_field")
            .otherwise("ok")
        )

    lp = listing_pages(listing).select(
        F.lit("listing").alias("source"), "fetch_id", "status",
        outcome(
            F.col("parsed_ok"), F.col("last_page").isNotNull() & F.col("items").isNotNull()
        ).alias("outcome"),
    )
    dp = detail_fetches(detail).select(
        F.lit("detail").alias("source"), "fetch_id", "status",
        outcome(F.col("usable"), F.col("brand_id_present") & F.col("day_ago_created_present")).alias("outcome"),
    )
    sp = seller_fetches(seller).select(
        F.lit("seller").alias("source"), "fetch_id", "status",
        outcome(F.col("parsed_ok"), F.col("usable")).alias("outcome"),
    )
    return lp.unionByName(dp).unionByName(sp).dropDuplicates(["source", "fetch_id"])
