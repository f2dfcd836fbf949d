"""Comparison helpers: results compared as multisets of plain tuples."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def plain(v):
    if isinstance(v, list):
        return tuple(plain(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    return v


def tuples(rows) -> Counter:
    return Counter(tuple(plain(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def assert_same(spark_df, expected, columns=None):
    got = spark_df.select(*columns).collect() if columns else spark_df.collect()
    g, e = tuples(got), tuples(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
