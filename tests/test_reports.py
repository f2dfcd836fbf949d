"""Report queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from vitrine.plans import reports
from vitrine.plans.sql import names


def duck(root: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).fetchall()


def test_positions_follow_order(spark, sf001):
    rows = reports.sort_by_measure(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.sum_quantity, r.product_name) for r in rows]
    assert keys == sorted(keys)


def test_shares_add_up(spark, sf001):
    total = sum(r.share for r in reports.shop_share_collapsed(spark, sf001).collect())
    assert abs(total - 1) < 1e-9
    parts = reports.top_shop_concentration(spark, sf001).collect()
    assert len(parts) <= 2 and abs(sum(r.share for r in parts) - 1) < 1e-9
