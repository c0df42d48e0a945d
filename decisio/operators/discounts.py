"""Two-tier allocation of a discount budget.

Items are priced in priority order (lower bands first, higher value first
within a band). Items reached while the running net value is within the value
target, or the running item count within the count target, form tier 1 and
get their rate times a fixed multiplier. Everything else is tier 2, whose rates
are then scaled by one closed-form multiplier so that the overall discount
meets the cap:

    m = (cap * G - U1) / U2

with G the gross value and U1, U2 the first-pass spend of each tier. When the
first pass already exceeds the cap, or tier 2 spends nothing, m is 1. Rates
above 100% are kept (clamping would miss the cap) and can be listed with
:func:`over_discount_rows`.

Where only totals are wanted, :func:`alike_items` counts equal items first. The
functions below then take its ``count`` column, and the items are read once.

With ``by`` the whole allocation runs independently inside every group, each
with its own running totals, budget and multiplier.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decisio.functions.money import (
    APPLIED_RATE_TYPE,
    SUM_TYPE,
    WIDE_MULTIPLIER_TYPE,
    net,
    net_value,
    rate_of,
    round_half_up_ratio,
)
from decisio.operators.cumulative import running_totals, running_totals_of_groups
from decisio.session import checkpointed

PRIORITY_KEYS = ("cluster1", "cluster2")

# Parameters of the standard allocation: value target, count target, discount
# cap and tier-1 multiplier.
VALUE_TARGET = 5_000_000
COUNT_TARGET = 3_000
CAP = Decimal("0.7")
MULTIPLIER = 2


def _as_col(v) -> Column:
    """A parameter as a column; floats become the decimals they are written as, so products stay exact."""
    return v if isinstance(v, Column) else F.lit(Decimal(repr(v)) if isinstance(v, float) else v)


def boosted_discount(df: DataFrame, multiplier=MULTIPLIER, rate: str = "rate", value: str = "value") -> DataFrame:
    """Rate times the multiplier, and the net value at that rate, for every row."""
    boosted = (F.col(rate) * _as_col(multiplier)).cast("decimal(10,4)")
    return df.withColumns({"boosted_rate": boosted, "boosted_net": net(F.col(value), boosted)})


def alike_items(items: DataFrame, by: Sequence[str] = (), keys: Sequence[str] = PRIORITY_KEYS, value: str = "value",
                rate: str = "rate") -> DataFrame:
    """One row per distinct item with the number of ``items`` like it, written to the shared checkpoint folder."""
    return checkpointed(items.groupBy(*by, *keys, value, rate).agg(F.count(F.lit(1)).alias("alike")))


def _weighed(column: Column, count: str | None) -> Column:
    return column if count is None else column * F.col(count)


def tier_items(
    items: DataFrame,
    value_target=VALUE_TARGET,
    count_target=COUNT_TARGET,
    multiplier=MULTIPLIER,
    by: Sequence[str] = (),
    keys: Sequence[str] = PRIORITY_KEYS,
    value: str = "value",
    rate: str = "rate",
    bands: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Net value, running totals, tier and first-pass price of every item.

    Adds ``net_value``, ``running_net``, ``running_count``, ``tier``,
    ``first_rate`` and ``first_net``. Targets may be numbers or Columns (for
    instance scalar subqueries of the items themselves). A NULL comparison
    puts an item in tier 2. ``count`` names the number of items that a row stands
    for, if not one.
    """
    with_net = items.withColumn("net_value", net_value(F.col(value), F.col(rate)))
    names = {"by": by, "sum_name": "running_net", "count_name": "running_count"}
    if count is None:
        totals = running_totals(with_net, keys, value, "net_value", bands=bands, **names)
    else:
        totals = running_totals_of_groups(with_net, keys, value, "net_value", count, **names)
    in_tier1 = (F.col("running_net") <= _as_col(value_target)) | (F.col("running_count") <= _as_col(count_target))
    tier = F.when(in_tier1, F.lit(1)).otherwise(F.lit(2))
    first_rate = F.when(F.col("tier") == 1, F.col(rate) * _as_col(multiplier)).otherwise(F.col(rate))
    return (
        totals.withColumn("tier", tier)
        .withColumn("first_rate", first_rate.cast("decimal(10,4)"))
        .withColumn("first_net", net(F.col(value), F.col("first_rate")))
    )


def tier_budget(tiered: DataFrame, cap=CAP, by: Sequence[str] = (), value: str = "value", count: str | None = None) -> DataFrame:
    """One row per group: allowances, first-pass spend per tier and the multiplier.

    ``multiplier`` is ``available / tier2_spend`` rounded half-up to 9 places,
    or 1 when the first pass exceeds the cap or tier 2 spends nothing. Sums
    over an empty tier are 0. Computed in one aggregate with map-side partial
    sums, so a hot group costs one partial row per task.
    """
    t1 = F.col("tier") == 1
    t2 = F.col("tier") == 2
    zero = F.lit(0)
    spend = _weighed(F.col(value) - F.col("first_net"), count)
    one, gross = _weighed(F.lit(1), count), _weighed(F.col(value), count)
    cap_c = _as_col(cap)
    agg = tiered.groupBy(*by).agg(
        F.coalesce(F.sum(one), zero).cast("bigint").alias("items"),
        F.sum(F.when(t1, one).otherwise(0)).cast("bigint").alias("tier1_items"),
        F.sum(F.when(t2, one).otherwise(0)).cast("bigint").alias("tier2_items"),
        F.sum(gross).cast(SUM_TYPE).alias("gross"),
        F.coalesce(F.sum(F.when(t1, gross)), zero).cast(SUM_TYPE).alias("tier1_gross"),
        F.coalesce(F.sum(F.when(t2, gross)), zero).cast(SUM_TYPE).alias("tier2_gross"),
        F.coalesce(F.sum(F.when(t1, spend)), zero).cast(SUM_TYPE).alias("tier1_spend"),
        F.coalesce(F.sum(F.when(t2, spend)), zero).cast(SUM_TYPE).alias("tier2_spend"),
        F.sum(_weighed(F.col("first_net"), count)).cast(SUM_TYPE).alias("first_net_total"),
    )
    allowance_type = "decimal(38,3)"
    available = (
        F.col("tier1_allowance") + F.col("tier2_allowance") - F.col("tier1_spend")
    ).cast(allowance_type)
    # 1 - first_net_total / gross <= cap, compared exactly in decimals.
    within_cap = F.col("first_net_total") >= (F.lit(1) - cap_c) * F.col("gross")
    multiplier = F.when(
        within_cap & (F.col("tier2_spend") != 0),
        round_half_up_ratio(F.col("available"), F.col("tier2_spend"), 9),
    ).otherwise(F.lit(1))
    return (
        agg.withColumn("tier1_allowance", (cap_c * F.col("tier1_gross")).cast(allowance_type))
        .withColumn("tier2_allowance", (cap_c * F.col("tier2_gross")).cast(allowance_type))
        .withColumn("available", available)
        .withColumn("first_pass_rate", rate_of(F.col("first_net_total"), F.col("gross")))
        .withColumn("multiplier", multiplier.cast(WIDE_MULTIPLIER_TYPE))
    )


def allocate_discounts(
    items: DataFrame,
    value_target=VALUE_TARGET,
    count_target=COUNT_TARGET,
    cap=CAP,
    multiplier=MULTIPLIER,
    by: Sequence[str] = (),
    keys: Sequence[str] = PRIORITY_KEYS,
    value: str = "value",
    rate: str = "rate",
    bands: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """The whole allocation: tiers, first pass, budget and repricing of tier 2.

    Adds the columns of :func:`tier_items` plus ``multiplier`` (the group's
    tier-2 multiplier m), ``applied_rate`` and ``final_net``. Without ``by``
    the budget is a scalar subquery, evaluated once and inlined as a literal;
    with ``by`` it is joined on the group keys (Spark broadcasts it at run time
    when it is small, and shuffles it otherwise).
    """
    tiered = tier_items(items, value_target, count_target, multiplier, by, keys, value, rate, bands, count)
    budget = tier_budget(tiered, cap, by, value, count)
    if by:
        m = budget.select(*[F.col(c).alias("__m_" + c) for c in by], F.col("multiplier"))
        cond = None
        for c in by:
            eq = F.col(c).eqNullSafe(F.col("__m_" + c))
            cond = eq if cond is None else cond & eq
        priced = tiered.join(m, on=cond, how="inner").drop(*["__m_" + c for c in by])
    else:
        priced = tiered.withColumn("multiplier", budget.select("multiplier").scalar())
    applied = F.when(F.col("tier") == 1, F.col(rate) * _as_col(multiplier)).otherwise(
        F.col(rate) * F.col("multiplier")
    )
    return priced.withColumn("applied_rate", applied.cast(APPLIED_RATE_TYPE)).withColumn(
        "final_net", net(F.col(value), F.col("applied_rate"))
    )


def capped_multiplier(tiered: DataFrame, budget: Column, value: str = "value", rate: str = "rate") -> DataFrame:
    """One row with the ``multiplier`` at which tier 2 spends ``budget`` while no rate passes 100%.

    From the highest rate down, each rate is tried as the first one left below
    100%: all above it spend their whole value, and the rest share what remains.
    The highest rate at which that suffices is the right one. The multiplier is
    rounded half-up to 9 places and at least 1; NULL if even 100% on every item
    with a rate spends less than the budget. Equal rates are summed first. A rate
    has 4 places, so the ordered table has at most 10,000 rows.
    """
    r = F.col(rate)
    rates = tiered.where((F.col("tier") == 2) & (r > 0)).groupBy(rate).agg(F.sum(value).cast("decimal(28,2)").alias("gross"))
    down = Window.orderBy(r.desc())
    above = F.coalesce(F.sum("gross").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("gross") * r).over(down.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = rates.select(rate, (budget - above).cast("decimal(28,3)").alias("left"), rest.cast("decimal(34,6)").alias("rest"))
    enough = steps.where(F.col("rest") >= F.col("left") * r)
    # Both sides times 10,000, so that the divisor has whole cents.
    sides = F.struct((F.col("left") * 10_000).cast("decimal(37,3)").alias("left"), (F.col("rest") * 10_000).cast("decimal(36,2)").alias("rest"))
    first = enough.agg(F.max_by(sides, r).alias("first")).select("first.*")
    ratio = round_half_up_ratio(F.col("left"), F.col("rest"), 9)
    return first.select(F.when(F.col("left").isNotNull(), F.greatest(ratio, F.lit(1))).cast(WIDE_MULTIPLIER_TYPE).alias("multiplier"))


def allocate_capped(tiered: DataFrame, cap=CAP, multiplier=MULTIPLIER, value: str = "value", rate: str = "rate") -> DataFrame:
    """Price the items of :func:`tier_items` so that the budget is spent and no price falls below zero.

    As :func:`allocate_discounts`, but rates end at 100%, and the other tier-2 items
    take up what that leaves. Adds ``applied_rate`` and ``final_net``. ``tiered`` is
    read three times, so pass a written table.
    """
    r, first = F.col(rate), F.col("tier") == 1
    boosted = F.least(r * _as_col(multiplier), F.lit(1)).cast(APPLIED_RATE_TYPE)
    spent = F.coalesce(F.sum(F.when(first, F.col(value) - net(F.col(value), boosted))), F.lit(0))
    budget = tiered.agg((_as_col(cap) * F.sum(value) - spent).cast("decimal(28,3)")).scalar()
    # One value: as a literal, its long division is not compiled into the pricing of the items.
    m = F.lit(capped_multiplier(tiered, budget, value, rate).first()["multiplier"]).cast(WIDE_MULTIPLIER_TYPE)
    scaled = F.when(r > 0, F.coalesce(F.least(r * m, F.lit(1)), F.lit(1))).otherwise(0)
    return tiered.withColumn("applied_rate", F.when(first, boosted).otherwise(scaled.cast(APPLIED_RATE_TYPE))).withColumn(
        "final_net", net(F.col(value), F.col("applied_rate")))


def discount_audit(allocated: DataFrame, value: str = "value", count: str | None = None) -> DataFrame:
    """Realised rate per tier and overall: three rows, tier 1, tier 2 and NULL.

    One aggregate of conditional sums, unpivoted with ``stack``; a tier with no
    items still gets its row, with zero sums and a NULL rate.
    """
    zero = F.lit(0)
    sums = {}
    for t in (1, 2):
        cond = F.col("tier") == t
        sums[f"i{t}"] = F.sum(F.when(cond, _weighed(F.lit(1), count)).otherwise(0)).cast("bigint")
        sums[f"g{t}"] = F.coalesce(F.sum(F.when(cond, _weighed(F.col(value), count))), zero).cast(SUM_TYPE)
        sums[f"n{t}"] = F.coalesce(F.sum(F.when(cond, _weighed(F.col("final_net"), count))), zero).cast(SUM_TYPE)
    agg = allocated.agg(*[c.alias(k) for k, c in sums.items()])
    agg = agg.select(
        "*",
        (F.col("i1") + F.col("i2")).alias("i0"),
        (F.col("g1") + F.col("g2")).cast(SUM_TYPE).alias("g0"),
        (F.col("n1") + F.col("n2")).cast(SUM_TYPE).alias("n0"),
    )
    rows = agg.selectExpr(
        "stack(3, 1, i1, g1, n1, 2, i2, g2, n2, cast(null as int), i0, g0, n0) as (tier, items, gross, final_net)"
    )
    return rows.select(
        F.col("tier").cast("int"),
        F.col("items").cast("bigint"),
        F.col("gross").cast(SUM_TYPE),
        F.col("final_net").cast(SUM_TYPE),
        F.when(F.col("items") > 0, rate_of(F.col("final_net"), F.col("gross"))).alias("realised_rate"),
    )


def discount_rates(allocated: DataFrame, value: str = "value", count: str | None = None) -> DataFrame:
    """Overall rate at the base rate, after the first pass and after repricing."""
    agg = allocated.agg(
        *(F.sum(_weighed(F.col(column), count)).cast(SUM_TYPE).alias(name)
          for name, column in (("g", value), ("b", "net_value"), ("f", "first_net"), ("n", "final_net"))))
    return agg.select(
        rate_of(F.col("b"), F.col("g")).alias("base_rate"),
        rate_of(F.col("f"), F.col("g")).alias("first_pass_rate"),
        rate_of(F.col("n"), F.col("g")).alias("final_rate"),
    )


def over_discount_rows(allocated: DataFrame) -> DataFrame:
    """Items whose applied rate exceeds 100%, so their final net is negative."""
    return allocated.where(F.col("applied_rate") > 1)
