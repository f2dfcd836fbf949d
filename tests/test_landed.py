"""Landed-response jobs against their plain-Python statement, on small and odd tables."""

from vitrine.plans import extract

from . import brute
from .helpers import assert_same


def test_listing_scan(spark, root):
    assert_same(extract.listing_scan(spark, root), brute.listing_scan(root))


def test_product_projection(spark, root):
    assert_same(extract.product_projection(spark, root), brute.product_projection(root))


def test_detail_scan(spark, root):
    assert_same(extract.detail_scan(spark, root), brute.detail_scan(root))


def test_latest_detail_per_product(spark, root):
    assert_same(extract.latest_detail_per_product(spark, root), brute.latest_detail_per_product(root))


def test_shop_projection(spark, root):
    assert_same(extract.shop_projection(spark, root), list(brute.shop_projection(root).values()))


def test_referenced_shops(spark, root):
    assert_same(extract.referenced_shops(spark, root), brute.referenced_shops(root))


def test_distinct_products(spark, root):
    assert_same(extract.distinct_products(spark, root), brute.distinct_products(root))


def test_build_star_schema_products(spark, root):
    assert_same(extract.build_star_schema(spark, root), brute.build_star_product(root))


def test_date_key_lookup(spark, root):
    assert_same(extract.date_key_lookup(spark, root), brute.date_key_lookup(root))


def test_orphan_shop_report(spark, root):
    assert_same(extract.orphan_shop_report(spark, root), brute.orphan_shop_report(root))


def test_resume_listing_crawl(spark, root):
    assert_same(extract.resume_listing_crawl(spark, root), brute.resume_listing_crawl(root))


def test_approx_distinct_within_error(spark, root):
    exact = {}
    for r, _, i in brute.items(root):
        c = brute.product_columns(i)
        if c[10] is not None:
            exact.setdefault(c[10], set()).add(c[0])
    got = {r.shopid: r.distinct_products for r in extract.approx_distinct_products_per_shop(spark, root).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - len(v)) / max(len(v), 1) for k, v in exact.items()]
    assert all(e <= 0.10 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_price_history_per_product(spark, root):
    acc = {}
    for r, _, i in brute.items(root):
        c = brute.product_columns(i)
        if c[0] is None:
            continue
        k = (c[0], c[5])
        lo, hi, n = acc.get(k, (r["fetched_at"], r["fetched_at"], 0))
        acc[k] = (min(lo, r["fetched_at"]), max(hi, r["fetched_at"]), n + 1)
    assert_same(extract.price_history_per_product(spark, root), [(*k, *v) for k, v in acc.items()])


def test_shop_rating_trend(spark, root):
    per = {}
    for s in brute.seller_rows(root):
        per.setdefault(s["shopid"], []).append(s)
    expected = []
    for k, ss in per.items():
        ss.sort(key=lambda s: (s["fetched_at"], s["fetch_id"]))
        f, last = ss[0], ss[-1]
        rc = None if f["avg_rating_point"] is None or last["avg_rating_point"] is None else (
            last["avg_rating_point"] - f["avg_rating_point"])
        fc = None if f["total_follower"] is None or last["total_follower"] is None else (
            last["total_follower"] - f["total_follower"])
        expected.append((k, len(ss), f["fetched_at"], last["fetched_at"], f["avg_rating_point"],
                         last["avg_rating_point"], rc, fc))
    assert_same(extract.shop_rating_trend(spark, root), expected)


def test_days_do_not_depend_on_session_time_zone(spark, root):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        keys = sorted((r.fetch_id, r.created_date, r.dateid) for r in extract.date_key_lookup(spark, root).collect())
        runs = sorted(tuple(r) for r in extract.resume_listing_crawl(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert keys == sorted((r[0], r[2], r[3]) for r in brute.date_key_lookup(root))
    assert runs == sorted(brute.resume_listing_crawl(root))


def test_bodies_are_parsed_once(spark, root):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    for job in (extract.detail_scan, extract.seller_scan, extract.listing_scan, extract.latest_detail_per_product, extract.product_projection):
        assert plan(job(spark, root)).count("from_json") == 1, job.__name__
