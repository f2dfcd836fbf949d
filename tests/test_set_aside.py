"""Rows and topics that jobs set aside, and price drops between crawl days."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vitrine.plans import extract

from .helpers import assert_same


def test_price_drops(spark, tmp_path):
    """Made-up listings: a drop, a drop of just the threshold, a rise, and a product seen on one day only."""
    prices = {1: (100, 80), 2: (100, 95), 3: (100, 120), 4: (None, 50), 5: (0, -5)}
    rows = []
    for day in (0, 1):
        data = [{"id": i, "name": f"n{i}", "price": p[day]} for i, p in prices.items() if p[day] is not None]
        body = json.dumps({"paging": {"last_page": 1}, "data": data})
        rows.append((f"f{day}", 7, 1, 200, dt.datetime(2026, 1, 1 + 3 * day, 12), body))
    listing = spark.createDataFrame(rows, "fetch_id string, category_id int, page int, status int, fetched_at timestamp, body string")
    listing.write.parquet(f"{tmp_path}/listing_responses.parquet")
    assert_same(extract.price_drop_alerts(spark, str(tmp_path)), [(1, "n1", dt.date(2026, 1, 1), dt.date(2026, 1, 4), 100, 80, 0.2)])


def test_distinct_estimate_stays_close(spark, root):
    exact = {r.shopid: r.n for r in extract.R.listing_products(spark.read.parquet(os.path.join(root, "listing_responses.parquet"))).filter("shopid IS NOT NULL").groupBy("shopid").agg(F.countDistinct("productid").alias("n")).collect()}
    found = {r.shopid: r.distinct_products for r in extract.approx_distinct_products_per_shop(spark, root).collect()}
    assert found.keys() == exact.keys() and all(abs(found[s] - n) <= 0.1 * n for s, n in exact.items())


def test_items_of_a_page_landed_twice_are_set_aside_once(spark, sf001):
    listing, detail, seller = (spark.read.parquet(f"{sf001}/{t}_responses.parquet") for t in ("listing", "detail", "seller"))
    tables = extract.star_tables(listing.union(listing), detail.limit(0), seller, dt.date(2026, 6, 30))
    items = extract.R.listing_products(listing.dropDuplicates(["fetch_id"]), dedup=False)
    assert tables["set_aside"].count() == items.count() > 0
