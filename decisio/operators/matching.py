"""Nearest-value joins: each row with the row of another table whose value is closest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from decisio.operators.cumulative import value_band_edges, with_band


def nearest_matches(rows: DataFrame, others: DataFrame, value: str) -> DataFrame:
    """``rows`` with a struct ``match``: the row of ``others`` whose ``value`` is nearest, above or below.

    Both tables are reduced to their distinct values first, so a value shared by
    very many rows is one row, and are cut into bands of the value. Inside a band
    a window carries the nearest others from below and from above; where a band
    has none on one side, they come from the nearest band that has. No pairs are
    formed. One other row may match many rows. Of equally near ones the lower
    value wins, then the smallest row. Without others, and for a NULL value,
    ``match`` is NULL.
    """
    other = F.struct(F.col(value), F.struct(*others.columns).alias("row"))
    known = others.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(other).alias("other"))
    points = rows.where(F.col(value).isNotNull()).select(value).distinct().join(known, value, "full")
    edges = value_band_edges(rows.select(value).unionByName(others.select(value)), value)
    points = with_band(points, value, edges, "band")

    # Bands count from the highest value down.
    ends = points.groupBy("band").agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))

    def latest(column: str, order: WindowSpec, until: int) -> Column:
        # A frame that starts at the first row is carried on from row to row; one that ends at the last is read anew for each.
        return F.last(column, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, until))

    ends = ends.select(  # a row per band
        "band", latest("lowest", Window.orderBy("band"), -1).alias("next_above"),
        latest("highest", Window.orderBy(F.desc("band")), -1).alias("next_below"))
    within = Window.partitionBy("band")
    near = points.select(
        value, "band", latest("other", within.orderBy(value), 0).alias("below"),
        latest("other", within.orderBy(F.desc(value)), 0).alias("above"))
    near = near.join(ends, "band").select(
        F.col(value).alias("__value"), F.coalesce("below", "next_below").alias("below"), F.coalesce("above", "next_above").alias("above"))
    lower = F.col("above").isNull() | (F.col("__value") - F.col(f"below.{value}") <= F.col(f"above.{value}") - F.col("__value"))
    matched = near.select("__value", F.when(lower, F.col("below.row")).otherwise(F.col("above.row")).alias("match"))
    return rows.join(matched, F.col(value) == F.col("__value"), "left").drop("__value")
