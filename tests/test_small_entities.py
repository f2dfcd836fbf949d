"""Brands, shops, dates and seller ids against their plain-Python statement."""

import pytest

from vitrine.plans import extract

from . import brute
from .helpers import assert_same

#: Names in the messages and kinds of value, in the order of the decoded columns.
BRAND = [("brandID", "bigint"), ("brand_name", "text")]
SHOP = [
    ("Shop_ID", "bigint"), ("shopName", "text"), ("avg_rating_point", "rating"), ("days_since_joined", "int"),
    ("review_count", "int"), ("total_follower", "int"),
]
DATE = [
    ("dateID", "int"), ("date", "date"), ("day", "int"), ("month", "int"), ("year", "int"), ("month_name", "text"),
    ("quarter", "int"), ("days_ago", "int"),
]


def test_distinct_brands(spark, root):
    assert_same(extract.distinct_brands(spark, root), {(d["brand_id"], d["brand_name"]) for d in brute.detail_rows(root) if d["has_brand"]})


def test_distinct_seller_ids(spark, root):
    assert_same(extract.distinct_seller_ids(spark, root), {(d["seller_id"],) for d in brute.detail_rows(root) if d["seller_id"] is not None})
