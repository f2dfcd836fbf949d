"""Plain-Python versions of the jobs, for checking the Spark plans on small tables.

They read whole tables into memory with pyarrow and apply the rules row by
row with ``json.loads``, the simplest possible statement of each rule.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc
START = dt.date(2018, 1, 1)
AS_OF = dt.date(2026, 6, 30)

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def rows(root: str, name: str) -> list[dict]:
    out = pq.read_table(f"{root}/{name}.parquet").to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
    return out


def parse_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def whole(v, dtype="bigint"):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v) or not v.is_integer():
            return None
        n = int(v)
    else:
        return None
    lo, hi = INT_RANGE[dtype]
    return n if lo <= n <= hi else None


def number_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        if v.is_integer():
            return str(int(v))
        return repr(v)
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def rating4(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return None
    if isinstance(v, float) and not math.isfinite(v):
        return None
    d = Decimal(str(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("10000") else None


def once(rs, key="fetch_id"):
    seen, out = set(), []
    for r in rs:
        if r[key] in seen:
            continue
        seen.add(r[key])
        out.append(r)
    return out


def utc_day(ts: dt.datetime) -> dt.date:
    return ts.date()


def key_of(day):
    if day is None or day < START or day > AS_OF:
        return None
    return (day - START).days + 1


# ---------------------------------------------------------------- landed responses


def usable_pages(root):
    out = []
    for r in once(rows(root, "listing_responses")):
        if r["status"] != 200:
            continue
        b = parse_object(r["body"])
        if b is None:
            continue
        paging = b.get("paging")
        last = whole(paging.get("last_page"), "int") if isinstance(paging, dict) else None
        data = b.get("data")
        if last is None or not isinstance(data, list) or r["page"] > last:
            continue
        out.append((r, data))
    return out


def items(root):
    for r, data in usable_pages(root):
        for pos, item in enumerate(data):
            if isinstance(item, dict):
                yield r, pos, item


def quantity(item):
    if "quantity_sold" not in item or item["quantity_sold"] is None:
        return 0
    q = item["quantity_sold"]
    return whole(q.get("value"), "int") if isinstance(q, dict) else None


def product_columns(item):
    return (
        whole(item.get("id")), text(item.get("name")), None, whole(item.get("original_price"), "int"),
        whole(item.get("discount"), "int"), whole(item.get("price"), "int"), number_text(item.get("discount_rate")),
        number_text(item.get("rating_average")), whole(item.get("review_count"), "int"), quantity(item),
        whole(item.get("seller_id")), None,
    )


def listing_scan(root):
    return [
        (r["fetch_id"], r["category_id"], r["page"], pos, r["fetched_at"], whole(i.get("id")), text(i.get("name")),
         whole(i.get("seller_id")))
        for r, pos, i in items(root)
    ]


def product_projection(root):
    return [(r["fetch_id"], pos, *product_columns(i)) for r, pos, i in items(root)]


def detail_rows(root, dedup=True):
    rs = rows(root, "detail_responses")
    out = []
    for r in (once(rs) if dedup else rs):
        if r["status"] != 200:
            continue
        b = parse_object(r["body"])
        if b is None:
            continue
        brand = b.get("brand") if isinstance(b.get("brand"), dict) else None
        seller = b.get("current_seller") if isinstance(b.get("current_seller"), dict) else None
        out.append({
            "fetch_id": r["fetch_id"], "productid": r["productid"], "fetched_at": r["fetched_at"],
            "day_ago_created": whole(b.get("day_ago_created"), "int"),
            "has_brand": brand is not None,
            "brand_id": whole(brand.get("id")) if brand else None,
            "brand_name": text(brand.get("name")) if brand else None,
            "seller_id": whole(seller.get("id")) if seller else None,
        })
    return out


def detail_scan(root):
    return [
        (d["fetch_id"], d["productid"], d["fetched_at"], d["day_ago_created"], d["brand_id"], d["brand_name"],
         d["seller_id"])
        for d in detail_rows(root)
    ]


def latest_details(root):
    best = {}
    for d in detail_rows(root):
        k = d["productid"]
        if k not in best or (d["fetched_at"], d["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = d
    return best


def latest_detail_per_product(root):
    return [
        (k, d["fetch_id"], d["fetched_at"], d["day_ago_created"], d["brand_id"], d["brand_name"], d["seller_id"])
        for k, d in latest_details(root).items()
    ]


def seller_rows(root):
    out = []
    for r in once(rows(root, "seller_responses")):
        if r["status"] != 200:
            continue
        b = parse_object(r["body"])
        if b is None or not isinstance(b.get("data"), dict) or not isinstance(b["data"].get("seller"), dict):
            continue
        s = b["data"]["seller"]
        out.append({
            "fetch_id": r["fetch_id"], "shopid": r["shopid"], "fetched_at": r["fetched_at"],
            "name": text(s.get("name")), "avg_rating_point": rating4(s.get("avg_rating_point")),
            "days_since_joined": whole(s.get("days_since_joined"), "int"),
            "review_count": whole(s.get("review_count"), "int"),
            "total_follower": whole(s.get("total_follower"), "int"),
            "is_official": s.get("is_official") if isinstance(s.get("is_official"), bool) else None,
        })
    return out


def shop_projection(root):
    best = {}
    for s in seller_rows(root):
        k = s["shopid"]
        if k not in best or (s["fetched_at"], s["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = s
    return {
        k: (k, s["name"], s["avg_rating_point"], s["days_since_joined"], s["review_count"], s["total_follower"])
        for k, s in best.items()
    }


def referenced_shops(root):
    ids = {d["seller_id"] for d in detail_rows(root) if d["seller_id"] is not None}
    return [v for k, v in shop_projection(root).items() if k in ids]


def distinct_products(root):
    first = {}
    for r, _, i in items(root):
        c = product_columns(i)
        key = (c[0], c[1], c[3], c[4], c[5], c[6], c[7], c[8], c[9], c[10])
        first[key] = min(first.get(key, r["fetched_at"]), r["fetched_at"])
    return [(*k, v) for k, v in first.items()]


def build_star_product(root):
    latest = latest_details(root)
    out = set()
    for r, _, i in items(root):
        c = list(product_columns(i))
        d = latest.get(c[0])
        if d is None:
            continue
        c[2] = d["brand_id"]
        created = None
        if d["day_ago_created"] is not None:
            try:
                created = utc_day(d["fetched_at"]) - dt.timedelta(days=d["day_ago_created"])
            except OverflowError:
                created = None
        c[11] = key_of(created)
        out.add(tuple(c))
    return list(out)


def date_key_lookup(root):
    out = []
    for d in detail_rows(root):
        created = None
        if d["day_ago_created"] is not None:
            created = utc_day(d["fetched_at"]) - dt.timedelta(days=d["day_ago_created"])
        out.append((d["fetch_id"], d["productid"], created, key_of(created)))
    return out


def orphan_shop_report(root):
    shops = {r[0] for r in referenced_shops(root)}
    return sorted({(c[0], c[10]) for _, _, i in items(root) for c in [product_columns(i)]
                   if c[10] is not None and c[10] not in shops})


def resume_listing_crawl(root):
    runs = defaultdict(lambda: {"last": None, "pages": set()})
    for r in once(rows(root, "listing_responses")):
        run = runs[(r["category_id"], utc_day(r["fetched_at"]))]
        if r["status"] != 200:
            continue
        b = parse_object(r["body"])
        if b is None:
            continue
        paging = b.get("paging")
        last = whole(paging.get("last_page"), "int") if isinstance(paging, dict) else None
        if last is None:
            continue
        run["last"] = max(run["last"] or last, last)
        run["pages"].add(r["page"])
    out = []
    for (cat, day), run in runs.items():
        last = run["last"] or 1
        out += [(cat, day, p) for p in range(1, last + 1) if p not in run["pages"]]
    return out


def payload_validation(root):
    out = []
    for r in once(rows(root, "listing_responses")):
        b = parse_object(r["body"]) if r["status"] == 200 else None
        if r["status"] != 200:
            o = "http_error"
        elif b is None:
            o = "unparsable"
        else:
            paging = b.get("paging")
            last = whole(paging.get("last_page"), "int") if isinstance(paging, dict) else None
            o = "ok" if last is not None and isinstance(b.get("data"), list) else "missing_field"
        out.append(("listing", r["fetch_id"], r["status"], o))
    for r in once(rows(root, "detail_responses")):
        b = parse_object(r["body"]) if r["status"] == 200 else None
        if r["status"] != 200:
            o = "http_error"
        elif b is None:
            o = "unparsable"
        else:
            brand = b.get("brand")
            has_id = isinstance(brand, dict) and brand.get("id") is not None
            o = "ok" if has_id and b.get("day_ago_created") is not None else "missing_field"
        out.append(("detail", r["fetch_id"], r["status"], o))
    for r in once(rows(root, "seller_responses")):
        b = parse_object(r["body"]) if r["status"] == 200 else None
        if r["status"] != 200:
            o = "http_error"
        elif b is None:
            o = "unparsable"
        else:
            ok = isinstance(b.get("data"), dict) and isinstance(b["data"].get("seller"), dict)
            o = "ok" if ok else "missing_field"
        out.append(("seller", r["fetch_id"], r["status"], o))
    return out


# ---------------------------------------------------------------- messages

PRODUCT_WIRE = [
    ("productID", "bigint"), ("product_name", "text"), ("brandID", "bigint"), ("original_price", "int"),
    ("discount", "int"), ("price", "int"), ("discount_percent", "ntext"), ("rating", "ntext"),
    ("review_count", "int"), ("quantity_sold", "int"), ("shopID", "bigint"), ("dateID", "int"),
]


def decode_value(value, fields):
    t = utf8(value)
    obj = parse_object(t)
    if obj is None:
        return None
    out = []
    for name, kind in fields:
        v = obj.get(name)
        if kind in ("bigint", "int"):
            out.append(whole(v, kind))
        elif kind == "ntext":
            out.append(number_text(v))
        elif kind == "text":
            out.append(text(v))
        elif kind == "rating":
            out.append(rating4(v))
        elif kind == "date":
            s = v if isinstance(v, str) else None
            try:
                out.append(dt.date.fromisoformat(s) if s and len(s) == 10 else None)
            except ValueError:
                out.append(None)
    return tuple(out)


def decode_product(root):
    out = []
    for m in rows(root, "product_messages"):
        d = decode_value(m["value"], PRODUCT_WIRE)
        if d is not None:
            out.append((m["partition"], m["offset"], *d))
    return out


def conform_product(root):
    out = []
    for m in rows(root, "product_messages"):
        d = decode_value(m["value"], PRODUCT_WIRE)
        if d is None:
            out.append((m["partition"], m["offset"], None, False, ["undecodable"]))
            continue
        pid, name, bid, _, _, _, dp, rt, rc, qs, _, _ = d
        reasons = []
        if pid is None:
            reasons.append("null_productid")
        elif abs(pid) >= 10**15:
            reasons.append("productid_digits")
        if name is None:
            reasons.append("null_product_name")
        elif len(name) > 250:
            reasons.append("long_product_name")
        if bid is None:
            reasons.append("null_brandid")
        elif abs(bid) >= 10**10:
            reasons.append("brandid_digits")
        if rc is not None and not -32768 <= rc <= 32767:
            reasons.append("review_count_range")
        if qs is not None and not -32768 <= qs <= 32767:
            reasons.append("quantity_sold_range")
        if dp is not None and len(dp) > 10:
            reasons.append("long_discount_percent")
        if rt is not None and len(rt) > 10:
            reasons.append("long_rating")
        out.append((m["partition"], m["offset"], pid, not reasons, sorted(reasons)))
    return out


def primary_key_check(root):
    considered = []
    for m in rows(root, "product_messages"):
        d = decode_value(m["value"], PRODUCT_WIRE)
        if d is not None and d[0] is not None:
            considered.append((m["timestamp"], m["partition"], m["offset"], d[0]))
    first = {}
    for c in sorted(considered):
        first.setdefault(c[3], c)
    return [(p, o, pid, first[pid] == (ts, p, o, pid)) for ts, p, o, pid in considered]


def constrained_append(root):
    brands = {r["brandid"] for r in rows(root, "wh_brand")}
    shops = {r["shopid"] for r in rows(root, "wh_shop")}
    stored = {r["productid"]: r for r in rows(root, "wh_product")}
    names = ["productid", "product_name", "brandid", "original_price", "discount", "price", "discount_percent",
             "rating", "review_count", "quantity_sold", "shopid", "dateid"]
    valid = []
    for m in rows(root, "product_messages"):
        d = decode_value(m["value"], PRODUCT_WIRE)
        if d is None:
            continue
        pid, name, bid, _, _, _, dp, rt, rc, qs, sid, did = d
        ok = (pid is not None and name is not None and bid is not None and len(name) <= 250
              and (rc is None or -32768 <= rc <= 32767) and (qs is None or -32768 <= qs <= 32767)
              and abs(pid) < 10**15 and abs(bid) < 10**10 and len(dp or "") <= 10 and len(rt or "") <= 10
              and bid in brands and (sid is None or sid in shops) and (did is None or 1 <= did <= 3103))
        if ok:
            valid.append(((m["timestamp"], m["partition"], m["offset"]), d))
    first = {}
    for arrival, d in sorted(valid, key=lambda x: x[0]):
        first.setdefault(d[0], d)
    out = [tuple(r[n] for n in names) for r in stored.values()]
    out += [d for k, d in first.items() if k not in stored]
    return out


def brand_name_conflicts(root):
    names, counts = defaultdict(set), defaultdict(int)
    for m in rows(root, "brand_messages"):
        d = decode_value(m["value"], [("brandID", "bigint"), ("brand_name", "text")])
        if d is None or d[0] is None or d[1] is None:
            continue
        names[d[0]].add(d[1])
        counts[d[0]] += 1
    return [(k, sorted(v), counts[k]) for k, v in names.items() if len(v) >= 2]


def refresh_product_counters(root):
    latest = {}
    for r, pos, i in items(root):
        c = product_columns(i)
        k = (r["fetched_at"], r["fetch_id"], pos)
        if c[0] not in latest or k > latest[c[0]][0]:
            latest[c[0]] = (k, c)
    names = ["productid", "product_name", "brandid", "original_price", "discount", "price", "discount_percent",
             "rating", "review_count", "quantity_sold", "shopid", "dateid"]
    out = []
    for r in rows(root, "wh_product"):
        row = [r[n] for n in names]
        if r["productid"] in latest:
            c = latest[r["productid"]][1]
            for idx in (3, 4, 5, 6, 7, 8, 9):
                row[idx] = c[idx]
        out.append(tuple(row))
    return out
