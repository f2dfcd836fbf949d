"""Forecasts against a plain-Python fit of the same model, and the model on hand-made series."""

import math

from pyspark.sql import functions as F

from vitrine.operators import forecast as FC
from vitrine.plans import reports

Z = 1.959964


def fit(y):
    """Grid-searched simple and Holt smoothing selected by AIC, as documented in the operator."""
    n, m = len(y), len(y) - 2
    best = None
    grid = [(2, a / 10, 0.0) for a in range(1, 10)] + [(4, a / 10, b / 10) for a in range(1, 10) for b in range(1, 10)]
    for k, a, b in grid:
        level, trend, sse = y[1], (0.0 if k == 2 else y[1] - y[0]), 0.0
        for t in range(2, n):
            e = y[t] - (level + trend)
            level, trend = level + trend + a * e, trend + a * b * e
            sse += e * e
        score = round(m * math.log(max(sse, 1e-12) / m) + 2 * k, 9)
        cand = (score, k, a, b, level, trend, sse)
        if best is None or cand[:4] < best[:4]:
            best = cand
    _, _, _, _, level, trend, sse = best
    half = Z * math.sqrt(sse / m)
    return level + trend, level + trend - half, level + trend + half


def series_of(spark, rows):
    return spark.createDataFrame(rows, "s string, year int, quantity_sold int")


def test_matches_python_fit(spark):
    # Made-up yearly totals for two series.
    a = [120, 180, 150, 260, 240, 330, 310]
    b = [5, 7, 6, 9, 8]
    rows = [("a", 2018 + i, v) for i, v in enumerate(a)] + [("b", 2019 + i, v) for i, v in enumerate(b)]
    out = {(r.s, r.indicator): r for r in FC.forecast(series_of(spark, rows), ["s"]).collect()}
    for name, ys in (("a", a), ("b", b)):
        q, lo, hi = fit([float(v) for v in ys[:-1]])
        est = out[(name, "Estimate")]
        assert math.isclose(est.quantity, q, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(est.lower, lo, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(est.upper, hi, rel_tol=1e-9, abs_tol=1e-9)


def test_gap_filled_short_series_and_linear(spark):
    rows = [("gap", 2018, 10), ("gap", 2021, 40), ("gap", 2022, 50), ("gap", 2023, 60),
            ("short", 2020, 3), ("short", 2021, 4), ("short", 2022, 5),
            ("line", 2018, 10), ("line", 2019, 20), ("line", 2020, 30), ("line", 2021, 40), ("line", 2022, 50)]
    df = series_of(spark, rows)
    reg = {(r.s, r.year): (r.quantity, r.fitted) for r in FC.regular_series(df, ["s"]).collect()}
    assert reg[("gap", 2019)] == (0, True) and reg[("gap", 2023)] == (60, False)
    f = FC.forecast(df, ["s"]).collect()
    assert not [r for r in f if r.s == "short" and r.indicator == "Estimate"]
    assert len([r for r in f if r.s == "short"]) == 2
    line = [r for r in f if r.s == "line" and r.indicator == "Estimate"][0]
    assert line.year == 2022 and math.isclose(line.quantity, 50.0) and math.isclose(line.upper - line.lower, 0.0,
                                                                                      abs_tol=1e-6)


def test_report_estimate_replaces_last_year(spark, sf001):
    rows = reports.sales_by_year_forecast(spark, sf001).collect()
    actual = [r for r in rows if r.indicator == "Actual"]
    est = [r for r in rows if r.indicator == "Estimate"]
    assert rows[: len(actual)] == actual
    assert len(est) == 1 and est[0].year == actual[-1].year + 1
    assert est[0].lower <= est[0].quantity <= est[0].upper
    per_brand = reports.forecast(spark, sf001)
    bad = per_brand.filter((F.col("indicator") == "Estimate") & ~((F.col("lower") <= F.col("quantity")) & (F.col("quantity") <= F.col("upper"))))
    assert bad.count() == 0
