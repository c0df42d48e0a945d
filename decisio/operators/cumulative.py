"""Running totals in priority order that scale past one partition.

A RANGE window ``ORDER BY k1, k2, value DESC`` with no PARTITION BY sends every
row through a single task. Here the same totals are computed in four
distributed steps:

1. Pre-aggregate to distinct sort keys (map-side combine, so a key holding a
   third of all rows costs one row after the partial aggregate).
2. Give each distinct key a bucket that is a monotone function of the sort
   order: the leading keys plus a band of the descending value. Band edges are
   approximate quantiles of the values, fixed as literals, so ties always
   share a bucket.
3. Take exclusive running offsets over the bucket table (its size is bounded
   by leading-key combinations times ``bands``), and a running sum inside each
   bucket over its distinct keys.
4. Join the key-level totals back to the rows on the null-safe sort key. A hot
   key is one row on the key side; adaptive skew-join splitting handles its
   many rows on the other side.

Ties share totals (RANGE semantics) because totals are computed per distinct
key. NULL leading keys sort first, a NULL value sorts last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_S = "__rt_sum"
_N = "__rt_cnt"
_BAND = "__rt_band"

BAND_ROWS = 1_000_000  # rows that one band of values should hold
FEWEST_BANDS = 64
FINEST_BANDS = 4096  # beyond this many million rows, bands hold an equal share of the table


def value_band_edges(rows: DataFrame, value: str, bands: int | None = None, accuracy: int = 20000) -> list[float]:
    """Approximate quantile edges of ``value`` over ``rows``, ascending and distinct.

    Without ``bands`` their number follows the rows: about ``BAND_ROWS`` in a
    band, and no fewer than ``FEWEST_BANDS`` of them.

    Runs one small aggregate eagerly: a scan of the value column alone with a
    quantile sketch merged map-side, so no shuffle. The edges become literals,
    so the band of a key is the same in every branch of the plan. A value
    holding many rows takes several quantiles; they collapse into one edge and
    that value gets a band of its own.
    """
    steps = bands or FINEST_BANDS
    if steps <= 1:
        return []
    found = rows.select(
        F.percentile_approx(F.col(value).cast("double"), [i / steps for i in range(1, steps)], accuracy).alias("edges"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    every = 1 if bands else max(1, steps // max(FEWEST_BANDS, found["rows"] // BAND_ROWS))
    return sorted({e for e in (found["edges"] or [])[every - 1 :: every] if math.isfinite(e)})


def with_band(df: DataFrame, value: str, edges: list[float], name: str) -> DataFrame:
    """``df`` with the band of ``value`` in descending order: 0 holds the largest values, NULL goes last.

    Each band is found by binary search, so many edges cost little.
    """
    last = len(edges)
    if not edges:
        return df.withColumn(name, F.when(F.col(value).isNull(), 1).otherwise(0))
    cut = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol=value, outputCol=name, handleInvalid="keep")
    # NaN sorts above every number and has a bucket of its own above the others.
    return cut.transform(df).withColumn(name, F.coalesce(last - F.col(name), F.lit(last + 1)).cast("int"))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    amount: str,
    by: Sequence[str] = (),
    sum_name: str = "running_sum",
    count_name: str = "running_count",
    bands: int | None = None,
    sum_type: str = "decimal(38,2)",
) -> DataFrame:
    """Append RANGE running totals of ``amount`` and of rows to ``df``.

    Order: ``keys`` ascending with NULLs first, then ``value`` descending with
    NULLs last; within each group of ``by`` when given. Each row gets the sum
    of ``amount`` and the row count over all rows before it or tied with it on
    (keys, value). The result does not depend on row order or partitioning.

    ``bands`` sets how many value bands split each leading-key combination; by
    default their number grows with the rows. Bands are cut over the whole
    table, so no group has more rows in a band than the table has.
    """
    by = list(by)
    keys = list(keys)
    sort_cols = by + keys + [value]

    distinct = df.groupBy(*sort_cols).agg(F.sum(amount).alias(_S), F.count(F.lit(1)).alias(_N))
    edges = value_band_edges(df, value, bands)
    distinct = with_band(distinct, value, edges, _BAND)

    bucket_cols = by + keys + [_BAND]
    buckets = distinct.groupBy(*bucket_cols).agg(F.sum(_S).alias("__b_s"), F.sum(_N).alias("__b_n"))
    before = Window.partitionBy(*by).orderBy(
        *[F.col(k).asc_nulls_first() for k in keys], F.col(_BAND).asc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        *bucket_cols,
        F.coalesce(F.sum("__b_s").over(before), F.lit(0)).alias("__off_s"),
        F.coalesce(F.sum("__b_n").over(before), F.lit(0)).alias("__off_n"),
    )

    within = Window.partitionBy(*bucket_cols).orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_totals = distinct.select(
        *bucket_cols, value,
        F.sum(_S).over(within).alias("__in_s"),
        F.sum(_N).over(within).alias("__in_n"),
    )
    offsets = offsets.select(*[F.col(c).alias("__o_" + c) for c in bucket_cols], "__off_s", "__off_n")
    key_totals = key_totals.join(offsets, on=_null_safe(bucket_cols, "__o_"), how="inner")
    key_totals = key_totals.select(
        *[F.col(c).alias("__k_" + c) for c in sort_cols],
        (F.col("__off_s") + F.col("__in_s")).cast(sum_type).alias(sum_name),
        (F.col("__off_n") + F.col("__in_n")).cast("bigint").alias(count_name),
    )

    joined = df.join(key_totals, on=_null_safe(sort_cols, "__k_"), how="inner")
    return joined.select(*df.columns, sum_name, count_name)


def running_totals_of_groups(groups: DataFrame, keys: Sequence[str], value: str, amount: str, count: str, by: Sequence[str] = (),
                             sum_name: str = "running_sum", count_name: str = "running_count") -> DataFrame:
    """:func:`running_totals` of a table whose rows each stand for ``count`` equal rows.

    Equal rows are counted before, so no value fills a band, and totals need no
    join back to the rows.
    """
    bucket = [*by, *keys, _BAND]
    banded = with_band(groups, value, value_band_edges(groups, value), _BAND).withColumn(_S, F.col(amount) * F.col(count))
    before = Window.partitionBy(*by).orderBy(*[F.col(k).asc_nulls_first() for k in keys], _BAND).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = banded.groupBy(*bucket).agg(F.sum(_S).alias("__b_s"), F.sum(count).alias("__b_n")).select(
        *(F.col(c).alias("__o_" + c) for c in bucket), F.coalesce(F.sum("__b_s").over(before), F.lit(0)).alias("__off_s"),
        F.coalesce(F.sum("__b_n").over(before), F.lit(0)).alias("__off_n"))
    within = Window.partitionBy(*bucket).orderBy(F.col(value).desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = banded.withColumns({"__in_s": F.sum(_S).over(within), "__in_n": F.sum(count).over(within)})
    return inside.join(offsets, _null_safe(bucket, "__o_")).select(
        *groups.columns, (F.col("__off_s") + F.col("__in_s")).cast("decimal(38,2)").alias(sum_name),
        (F.col("__off_n") + F.col("__in_n")).cast("bigint").alias(count_name))


def running_by_value(rows: DataFrame, value: str, totals: dict[str, tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """Append running aggregates to a table with one row per ``value`` (and group of ``by``), from the highest value down.

    ``totals`` maps a new column to ``("sum" | "min" | "max", column)``; each row
    gets the aggregate over itself and all rows with a higher value. NULL values
    come last. As in :func:`running_totals`, rows are ordered inside bands of the
    value only, and what the bands before hold is added to them.
    """
    by = list(by)
    banded = with_band(rows, value, value_band_edges(rows, value), _BAND)
    bands = banded.groupBy(*by, _BAND).agg(*(getattr(F, how)(column).alias(name) for name, (how, column) in totals.items()))
    before = Window.partitionBy(*by).orderBy(_BAND).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(*(F.col(c).alias("__b_" + c) for c in (*by, _BAND)),
                         *(getattr(F, how)(name).over(before).alias("__b_" + name) for name, (how, _) in totals.items()))
    within = Window.partitionBy(*by, _BAND).orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = banded.select("*", *(getattr(F, how)(column).over(within).alias(name) for name, (how, column) in totals.items()))

    def joined(how: str, name: str) -> Column:
        inner, outer = F.col(name), F.col("__b_" + name)
        if how == "sum":
            return F.coalesce(inner, F.lit(0)) + F.coalesce(outer, F.lit(0))
        return F.least(inner, outer) if how == "min" else F.greatest(inner, outer)

    return inside.join(bands, _null_safe([*by, _BAND], "__b_")).select(
        *rows.columns, *(joined(how, name).alias(name) for name, (how, _) in totals.items()))


def _null_safe(cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = eq if cond is None else cond & eq
    return cond
