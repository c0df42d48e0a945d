"""Decisive criteria, capped discounts, treatment policies and tuned models against plain loops."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from decisio.operators import discounts as D
from decisio.operators import uplift as U
from decisio.plans import discounts, ranking, uplift
from decisio.sources.tables import CRITERIA, FEATURES


def test_every_scored_model_has_its_criteria(spark, small_root):
    scored = ranking.ahp_scores(spark, small_root).where("score IS NOT NULL")
    found = ranking.ahp_sensitivity(spark, small_root).collect()
    assert len(found) == scored.select("model_id").distinct().count() * len(CRITERIA)
    winners = {r.model_id: r.alt_id for r in ranking.ahp_top_alternatives(spark, small_root).where("position = 1").collect()}
    agree = [winners[r.model_id] == r.best_alt_id for r in found]
    assert sum(agree) >= 0.99 * len(agree)  # scores that differ by rounding alone may change places


@pytest.mark.parametrize("budget", ["-5", "10", "900.055", "2500.5", "4000.123", "4999.995", "90000"])
def test_capped_multiplier_spends_the_budget(spark, budget):
    luck = random.Random(8)
    rows = [(2, Decimal(luck.randrange(1, 30_000)) / 100, Decimal(luck.randrange(0, 10_001, 500)) / 10_000) for _ in range(40)]
    rows.append((1, Decimal(10**6), Decimal("0.9")))
    tiered = spark.createDataFrame(rows, "tier int, value decimal(18,2), rate decimal(9,4)")
    got = D.capped_multiplier(tiered, F.lit(Decimal(budget)).cast("decimal(28,3)")).first().multiplier

    def spent(m):
        return sum(Fraction(v) * min(Fraction(1), Fraction(r) * m) for t, v, r in rows if t == 2)

    if spent(Fraction(10**5)) < Fraction(budget):
        assert got is None
        return
    low, high = Fraction(0), Fraction(10**5)
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (low, middle) if spent(middle) >= Fraction(budget) else (middle, high)
    assert abs(Fraction(got) - max(high, Fraction(1))) <= Fraction(1, 10**9)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_capped_allocation_has_no_price_below_zero(spark, request, which):
    root = request.getfixturevalue(which)
    rows = discounts.capped_discount_allocation(spark, root).collect()
    tiers = {r.item_id: r.tier for r in discounts.discount_allocation(spark, root).select("item_id", "tier").collect()}
    assert {r.item_id: r.tier for r in rows} == tiers and len(rows) == len(tiers)
    for r in rows:
        assert r.rate <= r.applied_rate <= 1
        assert r.final_net == (r.value * (1 - r.applied_rate)).quantize(Decimal("0.01"), ROUND_HALF_UP) >= 0
    scaled = [r.applied_rate / r.rate for r in rows if r.tier == 2 and r.rate and r.applied_rate < 1]
    if scaled and min(scaled) > 1:
        assert max(scaled) == min(scaled)
        assert math.isclose(1 - sum(r.final_net for r in rows) / sum(r.value for r in rows), 0.7, abs_tol=1e-6)


def test_policies_equal_a_loop(spark):
    luck = random.Random(6)
    rows = [(luck.randrange(2), luck.randrange(2), luck.uniform(0.1, 0.9), luck.gauss(0, 1)) for _ in range(300)]
    scored = spark.createDataFrame(rows, "arm int, label int, propensity double, uplift double")
    policies = {"nobody": F.lit(False), "everybody": F.lit(True), "model": F.col("uplift") > 0}
    got = {r.policy: r for r in U.policy_value(scored, policies).collect()}
    for name, treats in {"nobody": lambda r: 0, "everybody": lambda r: 1, "model": lambda r: int(r[3] > 0)}.items():
        follow = [(1 / r[2] if r[0] else 1 / (1 - r[2]), r[1]) for r in rows if r[0] == treats(r)]
        assert got[name].followed_rows == len(follow)
        assert math.isclose(got[name].treated_share, sum(map(treats, rows)) / len(rows))
        assert math.isclose(got[name].outcome_rate, sum(w * y for w, y in follow) / sum(w for w, _ in follow))
    alone = {r.policy: r for r in U.policy_value(scored.where("arm = 1"), policies).collect()}
    assert alone["nobody"].followed_rows == 0 and alone["nobody"].outcome_rate is None


def test_policy_job_covers_the_test_rows(spark, small_root):
    got = {r.policy: r for r in uplift.treatment_policy_value(spark, small_root).collect()}
    tested = uplift.experiment_split(spark, small_root).where("split = 'test'").count()
    assert got["nobody"].followed_rows + got["everybody"].followed_rows == tested
    assert (got["nobody"].treated_share, got["everybody"].treated_share) == (0, 1)
    assert all(0 <= r.outcome_rate <= 1 for r in got.values())


def test_tuning_keeps_the_best_setting(spark, small_root):
    with U.persisted(uplift.modelling_table(spark, small_root)) as data:
        found, models = U.tune_arm_models(data, FEATURES, (0.01, 0.1), folds=2)
        rows = found.collect()
    assert len(rows) == len(models) == 4
    for arm in (0, 1):
        mine = [r for r in rows if r.arm == arm]
        assert [r.regularisation for r in mine if r.chosen] == [max(mine, key=lambda r: (r.cv_auc, r.regularisation)).regularisation]
    standard = {r.arm: r.auc for r in uplift.logistic_uplift_auc(spark, small_root).collect()}
    assert all(math.isclose(r.test_auc, standard[r.arm], abs_tol=1e-6) for r in rows if r.regularisation == 0.1)
