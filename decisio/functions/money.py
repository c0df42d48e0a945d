"""Exact decimal money arithmetic.

Values are ``decimal(18,2)`` and rates ``decimal(9,4)``; every net value is
``value * (1 - rate)`` rounded half-up to cents. Spark rounds decimals half-up
(away from zero), so keeping the arithmetic in decimals gives the same cents on
every engine, where binary doubles would drift on ties.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(9,4)"
MULTIPLIER_TYPE = "decimal(18,9)"  # as reported
WIDE_MULTIPLIER_TYPE = "decimal(28,9)"  # as computed with; its product with a rate still fits 38 digits
APPLIED_RATE_TYPE = "decimal(38,13)"
SUM_TYPE = "decimal(38,2)"

def net(value: Column, rate: Column) -> Column:
    """``value * (1 - rate)`` rounded half-up to cents, exactly, for rates of up to 13 decimal places.

    The whole part of the factor and its fraction are multiplied apart: the
    first product has whole cents, and the second fits its type at full scale.
    """
    factor = F.lit(1) - rate.cast("decimal(32,13)")
    whole = F.when(factor < 0, F.ceil(factor)).otherwise(F.floor(factor)).cast("decimal(19,0)")
    part = (factor - whole).cast("decimal(14,13)")
    value = value.cast(VALUE_TYPE)
    return ((value * whole).cast(SUM_TYPE) + F.round(value * part, 2)).cast(SUM_TYPE)


def net_value(value: Column, rate: Column) -> Column:
    """Net value at a base rate, typed as a value (``decimal(18,2)``)."""
    return F.round(value.cast(VALUE_TYPE) * (F.lit(1) - rate.cast(RATE_TYPE)), 2).cast(VALUE_TYPE)


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 9) -> Column:
    """``numerator / denominator`` rounded half-up to ``scale`` places; NULL when the denominator is 0.

    Long division in decimals, one place at a time after the whole part, so the
    result is exact for totals of any size.
    """
    left = F.abs(numerator).cast("decimal(37,3)")
    by = F.nullif(F.abs(denominator).cast("decimal(36,2)"), F.lit(0).cast("decimal(36,2)"))
    kept = f"decimal(28,{scale})"
    quotient = F.call_function("div", left, by).cast(kept)
    left = (left % by).cast("decimal(37,3)")
    for place in range(1, scale + 1):
        left = (left * 10).cast("decimal(37,3)")
        digit = F.call_function("div", left, by).cast("decimal(1,0)") * F.lit(Decimal(1).scaleb(-place))
        quotient = (quotient + digit).cast(kept)
        left = (left % by).cast("decimal(37,3)")
    up = F.when(left * 2 >= by, F.lit(Decimal(1).scaleb(-scale))).otherwise(F.lit(Decimal(0)))
    quotient = (quotient + up).cast(kept)
    return F.when((numerator < 0) != (denominator < 0), -quotient).otherwise(quotient)


def rate_of(net_total: Column, gross: Column) -> Column:
    """Realised discount rate ``1 - net / gross`` as a double; NULL for gross 0."""
    return F.lit(1.0) - F.try_divide(net_total.cast("double"), gross.cast("double"))
