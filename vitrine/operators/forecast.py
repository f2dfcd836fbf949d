"""Regular yearly series and exponential-smoothing forecasts, one model per series.

A series is the yearly total of a measure per group (a brand, or all
products).  Each series becomes one row holding a map of year to total; its
size is bounded by the number of calendar years, not by the data, so the
per-series arrays stay small however many facts there are.  The fit runs in
the JVM with higher-order functions (``transform``, ``aggregate``), in
parallel across series, with no Python worker.

Model (non-seasonal exponential smoothing, selected by AIC):

* start at t = 2 with level l = y2 and trend b = y2 - y1 (Holt) or b = 0
  (simple smoothing);
* for t = 3..n: e = yt - (l + b); l <- l + b + alpha*e; b <- b + alpha*beta*e;
* alpha and beta range over 0.1, 0.2, ..., 0.9 (simple smoothing has beta = 0),
  90 candidates in all;
* with m = n - 2, minimise m*ln(max(SSE, 1e-12)/m) + 2k, k = 2 (simple) or 4
  (Holt), score rounded to 9 places, ties by (k, alpha, beta);
* the h-step forecast is l + h*b with a 95% band of
  +- 1.959964*sqrt(SSE/m*(1 + sum_{j<h} alpha^2*(1 + j*beta)^2)).

The last period of a series is incomplete, so it is left out of the fit and
the one-step estimate stands in for it.  Series with fewer than four fitted
periods get no estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z95 = 1.959964
MIN_FITTED = 4

_CANDIDATES = """transform(sequence(0, 89), i -> named_struct(
    'k', if(i < 9, 2, 4),
    'alpha', cast(if(i < 9, i + 1, div(i - 9, 9) + 1) AS DOUBLE) / 10D,
    'beta', if(i < 9, 0D, cast(pmod(i - 9, 9) + 1 AS DOUBLE) / 10D)))"""

_FIT = f"""array_min(transform({_CANDIDATES}, c -> aggregate(
    slice(y, 3, greatest(size(y) - 2, 0)),
    named_struct('l', get(y, 1), 'b', if(c.k = 2, 0D, get(y, 1) - get(y, 0)), 'sse', 0D),
    (acc, yt) -> named_struct(
        'l', acc.l + acc.b + c.alpha * (yt - acc.l - acc.b),
        'b', acc.b + c.alpha * c.beta * (yt - acc.l - acc.b),
        'sse', acc.sse + (yt - acc.l - acc.b) * (yt - acc.l - acc.b)),
    acc -> named_struct(
        'score', round(greatest(size(y) - 2, 1) * ln(greatest(acc.sse, 1e-12D) / greatest(size(y) - 2, 1)) + 2 * c.k, 9),
        'k', c.k, 'alpha', c.alpha, 'beta', c.beta, 'l', acc.l, 'b', acc.b, 'sse', acc.sse))))"""


def yearly_series(df: DataFrame, series: list[str], period: str, measure: str) -> DataFrame:
    """One row per series: ``first``, ``last`` period and a map of period to total (partial aggregates)."""
    per_period = df.filter(F.col(period).isNotNull()).groupBy(*series, period).agg(
        F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("_total")
    )
    return per_period.groupBy(*series).agg(
        F.min(period).alias("_first"),
        F.max(period).alias("_last"),
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col("_total")))).alias("_totals"),
    )


def _filled(first: str = "_first", last: str = "_last") -> F.Column:
    return F.expr(f"transform(sequence({first}, {last}), p -> coalesce(_totals[p], 0L))")


def regular_series(df: DataFrame, series: list[str], period: str = "year", measure: str = "quantity_sold",
                   value: str = "quantity") -> DataFrame:
    """Every period from a series' first to its last, missing periods as 0; ``fitted`` is false for the last."""
    s = yearly_series(df, series, period, measure)
    exploded = s.select(
        *series, "_first", "_last", F.posexplode(_filled()).alias("_i", value)
    )
    return exploded.select(
        *series,
        (F.col("_first") + F.col("_i")).cast("int").alias(period),
        F.col(value).cast("bigint").alias(value),
        ((F.col("_first") + F.col("_i")) < F.col("_last")).alias("fitted"),
    )


def forecast(df: DataFrame, series: list[str], period: str = "year", measure: str = "quantity_sold",
             value: str = "quantity") -> DataFrame:
    """Actual rows for the fitted periods, then one Estimate with a 95% band per series with enough history.

    Columns: series…, period, indicator (``Actual`` or ``Estimate``), value,
    lower, upper (null on Actual rows).
    """
    s = yearly_series(df, series, period, measure).withColumn(
        "y", F.expr("transform(sequence(_first, _last - 1), p -> cast(coalesce(_totals[p], 0L) AS DOUBLE))")
    )
    s = s.withColumn("y", F.when(F.col("_last") > F.col("_first"), F.col("y")).otherwise(F.array().cast("array<double>")))
    actual = s.select(
        *series, "_first", F.posexplode("y").alias("_i", value)
    ).select(
        *series,
        (F.col("_first") + F.col("_i")).cast("int").alias(period),
        F.lit("Actual").alias("indicator"),
        F.col(value),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    # The guard sits inside the expression too: the optimizer may evaluate it before the filter.
    enough = F.size("y") >= MIN_FITTED
    fitted = s.filter(enough).withColumn("_fit", F.when(enough, F.expr(_FIT)))
    half = F.lit(Z95) * F.sqrt(F.col("_fit.sse") / F.greatest(F.size("y") - 2, F.lit(1)))
    point = F.col("_fit.l") + F.col("_fit.b")
    estimate = fitted.select(
        *series,
        (F.col("_first") + F.size("y")).cast("int").alias(period),
        F.lit("Estimate").alias("indicator"),
        point.alias(value),
        (point - half).alias("lower"),
        (point + half).alias("upper"),
    )
    return actual.unionByName(estimate)
