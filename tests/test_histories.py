"""Histories and comparisons against plain-Python versions, on given tables and on small made-up ones."""

import datetime as dt
import json
import statistics
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.operators.runs import runs_of_equal_values
from vitrine.plans import comparisons

from . import brute
from .helpers import assert_same

DAY = dt.datetime(2026, 5, 1, 12)
LISTING = "fetch_id bigint, category_id bigint, page int, status int, fetched_at timestamp, body string"
DETAIL = "fetch_id bigint, productid bigint, status int, fetched_at timestamp, body string"


@pytest.fixture
def tables_of(spark, tmp_path):
    """Writes tables made up by a test as a tables folder."""

    def write(**made):
        for name, (rows, ddl) in made.items():
            spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(str(tmp_path / f"spark/{name}"))
            part = next((tmp_path / f"spark/{name}").glob("part-*.parquet"))
            (tmp_path / f"{name}.parquet").write_bytes(part.read_bytes())
        return str(tmp_path)

    return write


def page(fetch, category, number, day, ids, last=1, status=200, sold=None):
    data = [{"id": i, "price": 10 * i, "quantity_sold": {"value": (sold or {}).get(i)}} for i in ids]
    return fetch, category, number, status, DAY + dt.timedelta(days=day), json.dumps({"paging": {"last_page": last}, "data": data})


def detail(fetch, product, hours, seller=None, brand=1, status=200):
    body = {"brand": {"id": brand}, "current_seller": {"id": seller}}
    return fetch, product, status, DAY + dt.timedelta(hours=hours), json.dumps(body)


def seller_history(root):
    fetches = defaultdict(list)
    for d in brute.detail_rows(root):
        if d["seller_id"] is not None:
            fetches[d["productid"]].append((d["fetched_at"], d["fetch_id"], d["seller_id"]))
    out = []
    for product, found in fetches.items():
        periods = []
        for at, _, seller in sorted(found):
            if not periods or periods[-1][0] != seller:
                periods.append([seller, at, at, 0])
            periods[-1][2:] = [at, periods[-1][3] + 1]
        out += [(product, i + 1, *p) for i, p in enumerate(periods)]
    return out


def test_one_key_spans_several_tasks(spark):
    rows = spark.range(4000).select(F.lit(1).alias("k"), (F.col("id") / 700).cast("int").alias("v"), "id")
    found = runs_of_equal_values(rows, "k", "v", ["id"], F.floor(F.col("id") / 100))
    assert sorted((r.run, r.v, r.first.id, r.n) for r in found.collect()) == [(i + 1, i, 700 * i, min(700, 4000 - 700 * i)) for i in range(6)]
    sliced = rows.repartition(8, "k", F.floor(F.col("id") / 100))
    assert sliced.select(F.spark_partition_id()).distinct().count() > 4


def changes(root):
    runs = defaultdict(lambda: (set(), set(), set()))
    for r, data in brute.usable_pages(root):
        pages, lasts, ids = runs[r["category_id"], r["fetched_at"].date()]
        pages.add(r["page"])
        lasts.add(json.loads(r["body"])["paging"]["last_page"])
        ids |= {brute.whole(i.get("id")) for i in data if isinstance(i, dict)} - {None}
    out, before = [], {}
    for (category, day), (pages, lasts, ids) in sorted(runs.items()):
        if pages < set(range(1, int(max(lasts)) + 1)):
            continue
        if category in before:
            out += [(category, day, i, "added") for i in ids - before[category]] + [(category, day, i, "removed") for i in before[category] - ids]
        before[category] = ids
    return out


def sales(root):
    seen, brands = {}, {k: d["brand_id"] for k, d in brute.latest_details(root).items()}
    for r, pos, item in brute.items(root):
        sold = item.get("quantity_sold")
        product, value = brute.whole(item.get("id")), brute.whole(sold.get("value")) if isinstance(sold, dict) else None
        if product in brands and value is not None:
            key = product, r["fetched_at"].date()
            seen[key] = max(seen.get(key, ()), (r["fetched_at"], r["fetch_id"], pos, value, brute.whole(item.get("price"), "int") or 0))
    out, last = defaultdict(lambda: [0.0, 0.0]), {}
    for (product, day), (*_, value, price) in sorted(seen.items()):
        if product in last:
            since, before = last[product]
            days = (day - since).days
            for k in range(days):
                total = out[brands[product], day - dt.timedelta(days=k)]
                total[0] += max(value - before, 0) / days
                total[1] += max(value - before, 0) * price / days
        last[product] = day, value
    return out


def same_sales(found, expected):
    got = {(r.brandid, r.day): [r.units, r.revenue] for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9), key


NAMES = ["productid", "product_name", "brandid", "original_price", "discount", "price", "discount_percent", "rating", "review_count", "quantity_sold", "shopid", "dateid"]


def test_reconcile_products(spark, root):
    newest = {}
    for m in brute.rows(root, "product_messages"):
        d = brute.decode_value(m["value"], brute.PRODUCT_WIRE)
        if d is not None and d[0] is not None:
            at = m["timestamp"], m["partition"], m["offset"]
            if d[0] not in newest or at > newest[d[0]][0]:
                newest[d[0]] = at, dict(zip(NAMES, d, strict=True))
    stored = {r["productid"]: r for r in brute.rows(root, "wh_product")}
    expected = [(k, "missing", []) for k in newest.keys() - stored.keys()] + [(k, "extra", []) for k in stored.keys() - newest.keys()]
    for k in newest.keys() & stored.keys():
        if differing := sorted(n for n in NAMES if newest[k][1][n] != stored[k][n]):
            expected.append((k, "changed", differing))
    assert newest.keys() & stored.keys() and expected
    assert_same(comparisons.reconcile_products(spark, root), expected)


def compared_prices(root):
    phones, shops = defaultdict(list), {r["shopid"]: r["shop_name"] for r in brute.rows(root, "wh_shop")}
    for r in brute.rows(root, "wh_product"):
        if r["price"] is not None:
            phones[" ".join(unicodedata.normalize("NFC", r["product_name"].lower()).split())].append((r["price"], r["productid"], r["shopid"]))
    out = []
    for phone, offers in phones.items():
        prices, best = [o[0] for o in offers], min(offers, key=lambda o: o[:2])
        out.append((phone, len(offers), len({o[2] for o in offers} - {None}), min(prices), float(statistics.median(prices)), max(prices), best[1], shops.get(best[2])))
    return out


def test_phone_price_comparison(spark, root):
    assert_same(comparisons.phone_price_comparison(spark, root), compared_prices(root))


def test_names_in_two_unicode_forms_meet(spark, tables_of):
    names = ["Điện thoại  X", unicodedata.normalize("NFD", "ĐIỆN THOẠI x "), "Dien thoai X"]
    rows = [(i, n, 10 + i, None if i == 1 else i) for i, n in enumerate(names)]
    root = tables_of(wh_product=(rows, "productid bigint, product_name string, price int, shopid bigint"), wh_shop=([(0, "Zero ")], "shopid bigint, shop_name string"))
    found = {r.phone: (r.offers, r.shops, r.median_price, r.cheapest_shop) for r in comparisons.phone_price_comparison(spark, root).collect()}
    assert found == {"điện thoại x": (2, 1, 10.5, "Zero "), "dien thoai x": (1, 1, 12.0, None)}


def month_sales(root):
    seen, sellers = {}, defaultdict(list)
    for r, pos, item in brute.items(root):
        sold = item.get("quantity_sold")
        product, value = brute.whole(item.get("id")), brute.whole(sold.get("value")) if isinstance(sold, dict) else None
        if product is not None and value is not None:
            key = product, r["fetched_at"].date()
            seen[key] = max(seen.get(key, ()), (r["fetched_at"], r["fetch_id"], pos, value, brute.whole(item.get("price"), "int") or 0))
    for d in brute.detail_rows(root):
        if d["seller_id"] is not None:
            sellers[d["productid"]].append((d["fetched_at"], d["fetch_id"], d["seller_id"]))
    out, last = defaultdict(lambda: [0.0, 0.0]), {}
    for (product, day), (*_, value, price) in sorted(seen.items()):
        if product in last:
            since, before = last[product]
            for k in range((day - since).days):
                on = day - dt.timedelta(days=k)
                seller = max((s for s in sellers[product] if s[0].date() <= on), default=(0, 0, None))[2]
                total, units = out[seller, on.replace(day=1)], max(value - before, 0) / (day - since).days
                total[0] += units
                total[1] += units * price
        last[product] = day, value
    return out
