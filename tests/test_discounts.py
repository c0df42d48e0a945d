import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from decisio.operators import cumulative
from decisio.operators import discounts as D
from decisio.plans import discounts as P
from decisio.plans import discounts_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("offer_ingest", P.offer_ingest, S.OFFER_INGEST),
    ("offer_quarantine", P.offer_quarantine, S.OFFER_QUARANTINE),
    ("offer_net_value", P.offer_net_value, S.OFFER_NET_VALUE),
    ("offer_priority_rank", P.offer_priority_rank, S.OFFER_PRIORITY_RANK),
    ("offer_boosted_discount", P.offer_boosted_discount, S.OFFER_BOOSTED_DISCOUNT),
    ("offer_running_totals", P.offer_running_totals, S.OFFER_RUNNING_TOTALS),
    ("campaign_running_totals", P.campaign_running_totals, S.CAMPAIGN_RUNNING_TOTALS),
    ("offer_tier_assignment", P.offer_tier_assignment, S.OFFER_TIER_ASSIGNMENT),
    ("discount_allocation", P.discount_allocation, S.DISCOUNT_ALLOCATION),
    ("campaign_discount_allocation", P.campaign_discount_allocation, S.CAMPAIGN_DISCOUNT_ALLOCATION),
    ("campaign_discount_summary", P.campaign_discount_summary, S.CAMPAIGN_DISCOUNT_SUMMARY),
    ("tier_budget", P.tier_budget, S.TIER_BUDGET),
    ("campaign_tier_budget", P.campaign_tier_budget, S.CAMPAIGN_TIER_BUDGET),
    ("tier_discount_audit", P.tier_discount_audit, S.TIER_DISCOUNT_AUDIT),
    ("global_discount_rate", P.global_discount_rate, S.GLOBAL_DISCOUNT_RATE),
    ("discount_price_changes", P.discount_price_changes, S.DISCOUNT_PRICE_CHANGES),
    ("over_discount_rows", P.over_discount_rows, S.OVER_DISCOUNT_ROWS),
    ("lineitem_running_totals", P.lineitem_running_totals, S.LINEITEM_RUNNING_TOTALS),
    ("lineitem_discount_allocation", P.lineitem_discount_allocation, S.LINEITEM_DISCOUNT_ALLOCATION),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def test_flagship_figures(spark, small_root):
    row = P.lineitem_discount_allocation(spark, small_root).first()
    assert row.tier1_rows == 1800
    assert row.gross == Decimal("317364757.31")
    assert row.tier1_spend == Decimal("57861425.98")
    assert row.tier2_first_spend == Decimal("66730072.57")
    assert abs(row.multiplier - Decimal("2.462067")) < Decimal("0.000001")
    assert abs(row.final_rate - 0.7) < 1e-6


SMALL = [
    (1, 1, 1, "1000.00", "0.2000"),
    (2, 1, 1, "500.00", "0.3000"),
    (3, 1, 1, "500.00", "0.4000"),
    (4, 1, 2, "2000.00", "0.2500"),
    (5, 2, 1, "800.00", "0.2000"),
    (6, 2, 1, "200.00", "0.4000"),
]


def small_items(spark):
    rows = [(i, c1, c2, Decimal(v), Decimal(r)) for i, c1, c2, v, r in SMALL]
    return spark.createDataFrame(rows, "item_id long, cluster1 int, cluster2 int, value decimal(18,2), rate decimal(9,4)")


def test_running_totals_share_ties(spark):
    got = {r.item_id: (r.running_net, r.running_count) for r in D.tier_items(small_items(spark)).collect()}
    assert got[2] == got[3] == (Decimal("1450.00"), 3)
    assert got[1] == (Decimal("800.00"), 1)
    assert got[6] == (Decimal("3710.00"), 6)


@pytest.mark.parametrize(
    "vt,ct,cap,tier1,mult,finals,rate",
    [
        (1450, 0, 0.4, {1, 2, 3}, "1.216216", ["600", "200", "100", "1391.89", "605.41", "102.70"], 0.40),
        (1200, 3, 0.7, {1, 2, 3}, "3.243243", ["600", "200", "100", "378.38", "281.08", "-59.46"], 0.70),
        (1200, 3, 0.3, {1, 2, 3}, "1", ["600", "200", "100", "1500", "640", "120"], 0.368),
        (0, 0, 0.7, set(), "2.713178", ["457.36", "93.02", "-42.64", "643.41", "365.89", "-17.05"], 0.700002),
        (99999, 0, 0.7, {1, 2, 3, 4, 5, 6}, "1", ["600", "200", "100", "1000", "480", "40"], 0.516),
    ],
)
def test_small_allocation_cases(spark, vt, ct, cap, tier1, mult, finals, rate):
    out = D.allocate_discounts(small_items(spark), value_target=vt, count_target=ct, cap=cap, multiplier=2)
    rows = sorted(out.collect(), key=lambda r: r.item_id)
    assert {r.item_id for r in rows if r.tier == 1} == tier1
    assert abs(rows[0].multiplier - Decimal(mult)) < Decimal("0.000001")
    assert [r.final_net for r in rows] == [Decimal(f) for f in finals]
    audit = {r.tier: r for r in D.discount_audit(out).collect()}
    assert abs(audit[None].realised_rate - rate) < 1e-6
    assert audit[None].items == 6


def test_partitioning_does_not_change_totals(spark, small_root):
    a = P.offer_running_totals(spark, small_root)
    offers = P.offer_ingest(spark, small_root).repartition(7, "campaign_id")
    from decisio.functions.money import net_value
    from decisio.operators.cumulative import running_totals

    b = running_totals(offers.withColumn("net_value", net_value(F.col("value"), F.col("rate"))),
                       ["cluster1", "cluster2"], "value", "net_value", sum_name="running_net",
                       count_name="running_count", bands=3)
    assert sorted(a.collect()) == sorted(b.select("item_id", "running_net", "running_count").collect())


def test_bands_follow_the_order_and_grow_with_the_rows(spark, monkeypatch):
    # Made-up values with ties, NaN, infinities and NULL.
    values = [float(i % 700) for i in range(5000)] + [float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    few = cumulative.value_band_edges(df, "v")
    monkeypatch.setattr(cumulative, "BAND_ROWS", 10)
    many = cumulative.value_band_edges(df, "v")
    assert 55 <= len(few) <= 70 and len(many) > 400
    for edges in ([], few, many):
        rows = cumulative.with_band(df, "v", edges, "band").orderBy(F.col("v").desc_nulls_last()).collect()
        bands = [r.band for r in rows]
        assert bands == sorted(bands)
        assert len({(r.v, r.band) for r in rows if r.v == r.v}) == 703


def test_a_multiplier_beyond_a_billion(spark):
    rows = [(i, 1, 1, Decimal("900000.00"), Decimal("0.3")) for i in range(3)] + [
        (i, 2, 2, Decimal("9000000000.00"), Decimal("0.0000")) for i in range(10, 3300)] + [(9999, 3, 3, Decimal("0.01"), Decimal("1.0000"))]
    items = spark.createDataFrame(rows, "item_id long, cluster1 int, cluster2 int, value decimal(18,2), rate decimal(9,4)")
    (last,) = D.allocate_discounts(items).where("item_id = 9999").collect()
    assert last.tier == 2 and last.multiplier > 10**12 and last.applied_rate == last.multiplier


def test_nothing_loaded_since_changes_no_price(spark, small_root):
    assert P.discount_price_changes(spark, small_root, datetime.datetime(2027, 1, 1)).count() == 0
