"""Grouped measures of the star schema.

Reports group facts by a dimension attribute (shop name, brand name).  A
naive plan joins every fact row to the dimension and then aggregates, which
sends all rows of a hot key through one join task.  Here the fact is first
aggregated on the dimension key (a partial, map-side aggregate that collapses
hot keys), the small per-key result is joined to the dimension, and the
partials are merged per attribute.  Sums and counts merge exactly, so means
computed as ``sum / count`` equal a direct ``avg``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_of_key


def total(col: str) -> Column:
    """Sum ignoring nulls, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def by_dimension_attribute(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attribute: str,
    measures: list[str],
) -> DataFrame:
    """Per ``attribute`` of ``dim``: partial sums and non-null counts of ``measures``.

    Output columns: ``attribute``, ``<m>_sum`` (null when every value is null)
    and ``<m>_count`` for each measure.  Facts with a null or unmatched key form
    the null attribute group.  Ids sharing an attribute value merge.
    """
    per_key = fact.groupBy(key).agg(
        *[F.sum(m).alias(f"{m}_sum") for m in measures], *[F.count(m).alias(f"{m}_count") for m in measures]
    )
    joined = per_key.join(dim.select(key, attribute), key, "left")
    return joined.groupBy(attribute).agg(
        *[F.sum(f"{m}_sum").alias(f"{m}_sum") for m in measures],
        *[F.sum(f"{m}_count").alias(f"{m}_count") for m in measures],
    )


def mean_of(measure: str) -> Column:
    """Mean from merged partials: null when there are no non-null values."""
    return F.try_divide(F.col(f"{measure}_sum").cast("double"), F.col(f"{measure}_count"))


def grouped_sum(fact: DataFrame, dim: DataFrame, key: str, attribute: str, measure: str = "quantity_sold",
                alias: str = "sum_quantity") -> DataFrame:
    """Total ``measure`` per dimension attribute, 0 for a group of nulls."""
    g = by_dimension_attribute(fact, dim, key, attribute, [measure])
    return g.select(attribute, F.coalesce(F.col(f"{measure}_sum"), F.lit(0)).cast("bigint").alias(alias))


def grouped_avg(fact: DataFrame, dim: DataFrame, key: str, attribute: str, measure: str = "price",
                alias: str = "avg_price") -> DataFrame:
    """Unweighted mean of ``measure`` over fact rows per dimension attribute."""
    g = by_dimension_attribute(fact, dim, key, attribute, [measure])
    return g.select(attribute, mean_of(measure).alias(alias))


def grouped(df: DataFrame, dims: list[str | Column], sums: dict[str, str] | None = None,
            means: dict[str, str] | None = None, counts: dict[str, str] | None = None,
            row_count: str | None = None) -> DataFrame:
    """General roll-up: ``groupBy(dims)`` with named sums, means, non-null counts and a row count."""
    aggs: list[Column] = []
    for out, m in (sums or {}).items():
        aggs.append(F.sum(m).cast("bigint").alias(out))
    for out, m in (means or {}).items():
        aggs.append(F.avg(m).alias(out))
    for out, m in (counts or {}).items():
        aggs.append(F.count(m).alias(out))
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    return df.groupBy(*dims).agg(*aggs)


def default_aggregates(product: DataFrame) -> DataFrame:
    """Per creation year: summed quantity, counted names and counted rows; a null year is its own group."""
    return product.groupBy(year_of_key("dateid").alias("year")).agg(
        total("quantity_sold").alias("sum_quantity"),
        F.count("product_name").alias("product_name_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def measure_range_filter(grouped_df: DataFrame, measure: str, lo: int | float, hi: int | float) -> DataFrame:
    """Keep groups with ``lo <= measure <= hi`` (both inclusive); null measures are dropped."""
    return grouped_df.filter(F.col(measure).between(lo, hi))


def percent_of_total(grouped_df: DataFrame, measure: str, alias: str = "share") -> DataFrame:
    """Each group's fraction of the grand total; null when the total is 0.

    The total is a scalar subquery, evaluated once and folded into the
    projection, so no window moves all groups to one partition.
    """
    grand = grouped_df.select(F.sum(measure)).scalar()
    return grouped_df.withColumn(alias, F.try_divide(F.col(measure).cast("double"), grand))
