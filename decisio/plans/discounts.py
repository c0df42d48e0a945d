"""Discount allocation jobs over the offer feed and over order lines.

Every function takes a session and the folder holding the input tables and
returns a lazy DataFrame; the ``run_*`` jobs also write their outputs.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.functions.money import MULTIPLIER_TYPE, SUM_TYPE, net_value, rate_of
from decisio.operators import discounts as D
from decisio.operators.cumulative import running_totals
from decisio.sources.ingest import current_offers, load_current_offers, quarantined_offers
from decisio.sources.storage import new_run_id, save_run, shared_folder
from decisio.sources.tables import read_table

OFFER_KEYS = ["cluster1", "cluster2"]


def _reported_multiplier() -> Column:
    """The tier-2 multiplier in its reported type, which ends at a billion; NULL beyond."""
    return F.col("multiplier").try_cast(MULTIPLIER_TYPE).alias("multiplier")


def offer_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current offer per item: the latest valid load, columns unchanged."""
    return load_current_offers(spark, root)


def offer_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every offer feed row unfit for allocation, copies included, with the reason.

    The first failing check names the reason: ``null_value``, ``null_rate``,
    ``non_positive_value`` or ``rate_out_of_range``. These rows never become
    or replace a current offer.
    """
    return quarantined_offers(read_table(spark, root, "offer_lines"))


def offer_net_value(spark: SparkSession, root: str) -> DataFrame:
    """Net value of every current offer at its own rate, rounded to cents."""
    offers = load_current_offers(spark, root)
    return offers.select("item_id", "value", "rate", net_value(F.col("value"), F.col("rate")).alias("net_value"))


def offer_priority_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every current offer in allocation priority; ties share a rank.

    rank = 1 + items strictly before = running count - tie count + 1, where
    both counts come from the distributed running totals (no global sort).
    """
    offers = load_current_offers(spark, root).select("item_id", "cluster1", "cluster2", "value")
    ties = offers.groupBy(*OFFER_KEYS, "value").agg(F.count(F.lit(1)).alias("__ties"))
    ranked = running_totals(offers.withColumn("__one", F.lit(1)), OFFER_KEYS, "value", "__one",
                            count_name="__through")
    ranked = ranked.join(
        ties.select(*[F.col(c).alias("__t_" + c) for c in OFFER_KEYS + ["value"]], "__ties"),
        on=_null_safe_eq(OFFER_KEYS + ["value"], "__t_"),
    )
    return ranked.select(
        "item_id", "cluster1", "cluster2", "value",
        (F.col("__through") - F.col("__ties") + 1).cast("bigint").alias("priority_rank"),
    )


def offer_boosted_discount(spark: SparkSession, root: str) -> DataFrame:
    """Boosted rate (rate x 2) and the net value at it, for every current offer."""
    offers = load_current_offers(spark, root)
    return D.boosted_discount(offers).select("item_id", "boosted_rate", "boosted_net")


def offer_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running net value and item count over all current offers in priority order."""
    offers = load_current_offers(spark, root).withColumn("net_value", net_value(F.col("value"), F.col("rate")))
    totals = running_totals(offers, OFFER_KEYS, "value", "net_value", sum_name="running_net",
                            count_name="running_count")
    return totals.select("item_id", "running_net", "running_count")


def campaign_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running net value and item count in priority order within each campaign."""
    offers = load_current_offers(spark, root).withColumn("net_value", net_value(F.col("value"), F.col("rate")))
    totals = running_totals(offers, OFFER_KEYS, "value", "net_value", by=["campaign_id"],
                            sum_name="running_net", count_name="running_count")
    return totals.select("item_id", "campaign_id", "running_net", "running_count")


def offer_tier_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Tier of every current offer by the value and count targets, and its first-pass price."""
    tiered = D.tier_items(load_current_offers(spark, root))
    return tiered.select("item_id", "running_net", "running_count", "tier", "first_rate", "first_net")


def allocated_offers(spark: SparkSession, root: str, by: tuple = ()) -> DataFrame:
    """All current offers with tiers, multiplier, applied rate and final net value."""
    return D.allocate_discounts(load_current_offers(spark, root), by=by)


def _alike_offers(spark: SparkSession, root: str, by: tuple = ()) -> DataFrame:
    return D.alike_items(load_current_offers(spark, root), by=by)


ALLOCATION_COLUMNS = [
    "item_id", "campaign_id", "cluster1", "cluster2", "value", "rate", "net_value",
    "running_net", "running_count", "tier", "applied_rate", "final_net",
]


def discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Global allocation of the discount budget across all current offers."""
    return allocated_offers(spark, root).select(*ALLOCATION_COLUMNS)


def campaign_discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The allocation run independently inside every campaign."""
    allocated = allocated_offers(spark, root, by=("campaign_id",))
    return allocated.select("item_id", "campaign_id", "running_net", "running_count", "tier",
                            _reported_multiplier(), "applied_rate", "final_net")


def campaign_discount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, tier split, multiplier and realised rates of every campaign's allocation."""
    by = ("campaign_id",)
    allocated = D.allocate_discounts(_alike_offers(spark, root, by), by=by, count="alike")
    alike = F.col("alike")
    agg = allocated.groupBy("campaign_id").agg(
        F.sum(alike).alias("items"),
        F.sum(F.col("value") * alike).cast(SUM_TYPE).alias("gross"),
        F.sum(F.when(F.col("tier") == 1, alike).otherwise(0)).cast("bigint").alias("tier1_items"),
        F.sum(F.when(F.col("tier") == 2, alike).otherwise(0)).cast("bigint").alias("tier2_items"),
        F.max("multiplier").try_cast(MULTIPLIER_TYPE).alias("multiplier"),
        F.sum(F.col("first_net") * alike).cast(SUM_TYPE).alias("__first"),
        F.sum(F.col("final_net") * alike).cast(SUM_TYPE).alias("__final"),
    )
    return agg.select(
        "campaign_id", "items", "gross", "tier1_items", "tier2_items", "multiplier",
        rate_of(F.col("__first"), F.col("gross")).alias("first_pass_rate"),
        rate_of(F.col("__final"), F.col("gross")).alias("final_rate"),
    )


def tier_budget(spark: SparkSession, root: str) -> DataFrame:
    """Allowances, first-pass spend per tier, available budget and tier-2 multiplier."""
    tiered = D.tier_items(_alike_offers(spark, root), count="alike")
    return D.tier_budget(tiered, count="alike").select(
        "gross", "tier1_gross", "tier2_gross", "tier1_allowance", "tier2_allowance",
        "tier1_spend", "tier2_spend", "available", "first_pass_rate", _reported_multiplier(),
    )


def campaign_tier_budget(spark: SparkSession, root: str) -> DataFrame:
    """The budget figures of every campaign's own allocation, one row per campaign.

    Each campaign has its own running totals, tiers, allowances and tier-2
    multiplier, as in :func:`campaign_discount_allocation`; this is the
    per-campaign counterpart of :func:`tier_budget`.
    """
    by = ("campaign_id",)
    tiered = D.tier_items(_alike_offers(spark, root, by), by=by, count="alike")
    return D.tier_budget(tiered, by=by, count="alike").select(
        "campaign_id", "items", "tier1_items", "tier2_items", "gross", "tier1_gross", "tier2_gross",
        "tier1_allowance", "tier2_allowance", "tier1_spend", "tier2_spend", "available",
        "first_pass_rate", _reported_multiplier(),
    )


def tier_discount_audit(spark: SparkSession, root: str) -> DataFrame:
    """Realised discount rate in tier 1, tier 2 and overall."""
    return D.discount_audit(D.allocate_discounts(_alike_offers(spark, root), count="alike"), count="alike")


def global_discount_rate(spark: SparkSession, root: str) -> DataFrame:
    """Overall discount rate at the base rate, after the first pass and after repricing."""
    return D.discount_rates(D.allocate_discounts(_alike_offers(spark, root), count="alike"), count="alike")


def over_discount_rows(spark: SparkSession, root: str) -> DataFrame:
    """Allocated offers whose applied rate exceeds 100%."""
    return D.over_discount_rows(allocated_offers(spark, root)).select(
        "item_id", "campaign_id", "tier", "rate", "applied_rate", "final_net"
    )


def capped_discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The allocation without prices below zero, written with its realised rates per tier, and read back."""
    run, base = new_run_id(), f"{shared_folder(spark)}/capped_allocation"
    tiered = save_run(D.tier_items(load_current_offers(spark, root)), f"{base}/tiers", run)
    allocated = save_run(D.allocate_capped(tiered), f"{base}/offers", run)
    save_run(D.discount_audit(allocated), f"{base}/audit", run)
    return allocated.select("item_id", "campaign_id", "value", "rate", "tier", "applied_rate", "final_net")


def price_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Items of the allocation ``new`` that ``old`` lacks, or whose tier or final price differs."""
    before = old.select(F.col("item_id").alias("__old_id"), F.col("tier").alias("old_tier"), F.col("final_net").alias("old_net"))
    after = new.select("item_id", F.col("tier").alias("new_tier"), F.col("final_net").alias("new_net"))
    change = (
        F.when(F.col("__old_id").isNull(), F.lit("new"))
        .when(F.col("old_tier") != F.col("new_tier"), F.lit("tier"))
        .when(F.col("old_net") != F.col("new_net"), F.lit("price"))
    )
    both = after.join(before, F.col("item_id") == F.col("__old_id"), "left").withColumn("change", change)
    return both.where(F.col("change").isNotNull()).select("item_id", "change", "old_tier", "old_net", "new_tier", "new_net")


PREVIOUS_RUN = datetime.datetime(2026, 6, 1)


def discount_price_changes(spark: SparkSession, root: str, previous: datetime.datetime = PREVIOUS_RUN) -> DataFrame:
    """Write the prices that changed since the allocation as it stood at ``previous``, and read them back.

    Both allocations follow from the feed: the old one from the rows loaded before
    that moment.
    """
    feed = read_table(spark, root, "offer_lines")
    then = feed.where(F.col("loaded_at") < F.lit(previous.isoformat(" ")).cast("timestamp_ntz"))
    old, new = (D.allocate_discounts(current_offers(rows)) for rows in (then, feed))
    return save_run(price_changes(old, new), f"{shared_folder(spark)}/price_changes", new_run_id())


def run_discount_allocation(spark: SparkSession, root: str, out: str, by: tuple = ()) -> DataFrame:
    """Batch job: quarantine, allocated offers and the audit, in new run folders under ``out``.

    The audit is computed from the written table, so the allocation runs once.
    Output by group is first gathered by group, and only large groups are split,
    so a group's folder holds few files.
    """
    run = new_run_id()
    save_run(quarantined_offers(read_table(spark, root, "offer_lines")), f"{out}/quarantine", run)
    allocated = allocated_offers(spark, root, by=by)
    if by:
        allocated = allocated.hint("rebalance", *by)
    written = save_run(allocated, f"{out}/allocated_offers", run, partition_by=tuple(by))
    save_run(D.discount_audit(written), f"{out}/allocation_audit", run)
    return written


# -- order lines ------------------------------------------------------------------

def lineitem_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines as priced items: every row one item, repeats included.

    cluster1 = return flag, cluster2 = line number, value = extended price in
    cents, rate = 0.2 + 2 x discount at 4 places. Lines without a price or a
    discount are left out.
    """
    li = read_table(spark, root, "lineitem").where(
        F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull()
    )
    return li.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey",
        F.col("l_returnflag").alias("cluster1"),
        F.col("l_linenumber").alias("cluster2"),
        F.round(F.col("l_extendedprice"), 2).cast("decimal(18,2)").alias("value"),
        F.round(F.lit(0.2) + F.lit(2) * F.col("l_discount"), 4).cast("decimal(9,4)").alias("rate"),
    )


def lineitem_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running net value and line count over all order lines in priority order."""
    items = lineitem_items(spark, root).withColumn("net_value", net_value(F.col("value"), F.col("rate")))
    totals = running_totals(items, OFFER_KEYS, "value", "net_value", sum_name="running_net",
                            count_name="running_count")
    return totals.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "value", "net_value",
                         "running_net", "running_count")


def lineitem_discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Budget figures of a 70% discount budget spent across all order lines.

    Targets are 20% of value and 30% of lines. Lines are read once and equal ones
    counted; all figures come from that table: tier-1 size, gross value, the
    first-pass spend of each tier, the tier-2 multiplier and the final rate.
    """
    lines, alike = D.alike_items(lineitem_items(spark, root)), F.col("alike")
    targets = lines.select(F.struct(
        (F.sum(F.col("value") * alike).cast(SUM_TYPE) * F.lit(Decimal("0.2"))).alias("value_target"),
        (F.sum(alike) * F.lit(Decimal("0.3"))).alias("count_target"),
    )).scalar()
    allocated = D.allocate_discounts(lines, targets["value_target"], targets["count_target"], count="alike")
    spend = (F.col("value") - F.col("first_net")) * alike
    zero = F.lit(0)
    agg = allocated.agg(
        F.sum(F.when(F.col("tier") == 1, alike).otherwise(0)).cast("bigint").alias("tier1_rows"),
        F.sum(F.col("value") * alike).cast(SUM_TYPE).alias("gross"),
        F.coalesce(F.sum(F.when(F.col("tier") == 1, spend)), zero).cast(SUM_TYPE).alias("tier1_spend"),
        F.coalesce(F.sum(F.when(F.col("tier") == 2, spend)), zero).cast(SUM_TYPE).alias("tier2_first_spend"),
        F.max("multiplier").try_cast(MULTIPLIER_TYPE).alias("multiplier"),
        F.sum(F.col("final_net") * alike).cast(SUM_TYPE).alias("__final"),
    )
    return agg.select(
        "tier1_rows", "gross", "tier1_spend", "tier2_first_spend", "multiplier",
        rate_of(F.col("__final"), F.col("gross")).alias("final_rate"),
    )


def _null_safe_eq(cols, prefix):
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = eq if cond is None else cond & eq
    return cond
