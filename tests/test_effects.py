"""Matching, adjusted effects, balance and uplift ranking against plain loops over small rows."""

import math
import random

import pytest

from decisio.operators import uplift as U
from decisio.operators.cumulative import running_by_value
from decisio.operators.matching import nearest_matches
from decisio.plans import uplift


@pytest.fixture(scope="module")
def people():
    luck = random.Random(3)
    rows = []
    for i in range(400):
        treated = int(luck.random() < 0.4)
        e = 0.5 if luck.random() < 0.3 else round(luck.uniform(0.05, 0.95), 3)  # a score that very many share
        rows.append((i, luck.randrange(2), treated, luck.randrange(2), e, luck.gauss(0, 2) + treated, 7.0))
    return rows


@pytest.fixture(scope="module")
def scored(spark, people):
    return spark.createDataFrame(
        people, "id long, segment int, treatment int, label int, propensity double, f01 double, flat double").repartition(4)


def test_every_row_gets_its_nearest_match(spark, people, scored):
    treated, controls = scored.where("treatment = 1"), scored.where("treatment = 0 AND propensity NOT BETWEEN 0.3 AND 0.8")
    known = [r for r in people if not r[2] and not 0.3 <= r[4] <= 0.8]
    found = nearest_matches(treated, controls.select("id", "propensity"), "propensity").collect()
    assert sorted(r.id for r in found) == [r[0] for r in people if r[2]]
    scores = {r[0]: r[4] for r in known}
    for r in found:
        assert scores[r.match.id] == r.match.propensity
        assert abs(r.match.propensity - r.propensity) == min(abs(e - r.propensity) for e in scores.values())
    alone = nearest_matches(treated, controls.where("false"), "propensity").collect()
    assert len(alone) == len(found) and all(r.match is None for r in alone)
    assert nearest_matches(treated.where("false"), controls, "propensity").count() == 0


def test_running_values_equal_a_loop(spark):
    luck = random.Random(5)
    rows = [(g, float(v), luck.randrange(-5, 99)) for g in range(3) for v in luck.sample(range(500), 120)] + [(0, None, 4)]
    df = spark.createDataFrame(rows, "g int, v double, n long").repartition(5)
    got = {(r.g, r.v): (r.total, r.low, r.high) for r in running_by_value(
        df, "v", {"total": ("sum", "n"), "low": ("min", "n"), "high": ("max", "n")}, by=["g"]).collect()}
    for g, v, _ in rows:
        before = [n for h, w, n in rows if h == g and (v is None or (w is not None and w >= v))]
        assert got[(g, v)] == (sum(before), min(before), max(before))


def test_effects_and_balance(people, scored):
    def mean(rows, column, weigh=lambda r: 1):
        return sum(weigh(r) * r[column] for r in rows) / sum(map(weigh, rows))

    def weight(r):
        return 1 / r[4] if r[2] else 1 / (1 - r[4])

    got = {r.segment: r for r in U.effect_by_weighting(scored, "segment").collect()}
    assert len(got) == 3
    for segment, r in got.items():
        arms = [[p for p in people if p[2] == arm and segment in (None, p[1])] for arm in (1, 0)]
        assert (r.treated_rows, r.control_rows) == tuple(map(len, arms))
        assert math.isclose(r.naive_effect, mean(arms[0], 3) - mean(arms[1], 3))
        assert math.isclose(r.adjusted_effect, mean(arms[0], 3, weight) - mean(arms[1], 3, weight))
    one_arm = U.effect_by_weighting(scored.where("treatment = 1"), "segment").collect()
    assert all(r.naive_effect is None and r.adjusted_effect is None for r in one_arm)

    balance = {r.feature: r for r in U.balance(scored, ["f01", "flat"]).collect()}
    arms = [[p for p in people if p[2] == arm] for arm in (1, 0)]
    spread = math.sqrt(sum(sum((p[5] - mean(arm, 5)) ** 2 for p in arm) / (len(arm) - 1) for arm in arms) / 2)
    assert math.isclose(balance["f01"].raw_difference, (mean(arms[0], 5) - mean(arms[1], 5)) / spread)
    assert math.isclose(balance["f01"].adjusted_difference, (mean(arms[0], 5, weight) - mean(arms[1], 5, weight)) / spread)
    assert balance["flat"].raw_difference is None and balance["flat"].balanced is None


def test_qini_equals_the_area_under_the_curve(spark, people, scored):
    ranked = scored.withColumnRenamed("treatment", "arm").withColumnRenamed("propensity", "uplift")
    points, rows = [(0, 0.0)], sorted(people, key=lambda p: -p[4])
    for at in range(1, len(rows) + 1):
        if at == len(rows) or rows[at][4] != rows[at - 1][4]:
            taken = rows[:at]
            n1, r1 = sum(p[2] for p in taken), sum(p[2] * p[3] for p in taken)
            n0, r0 = at - n1, sum(p[3] for p in taken) - r1
            points.append((at, r1 - (r0 * n1 / n0 if n0 else 0)))
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:], strict=False))
    want = (area - len(rows) * points[-1][1] / 2) / len(rows) ** 2
    (got,) = U.qini(ranked).collect()
    assert got.test_rows == len(rows) and math.isclose(got.qini, want, abs_tol=1e-12)
    (flat,) = U.qini(ranked.withColumn("uplift", ranked.arm * 0.0)).collect()
    assert abs(flat.qini) < 1e-12


def test_propensity_jobs(spark, small_root):
    scores = {r.id: r.propensity for r in uplift.propensity_scoring(spark, small_root).collect()}
    clean = {r.id: r for r in uplift.experiment_ingest(spark, small_root).collect()}
    controls = [scores[i] for i, r in clean.items() if r.treatment == 0]
    matched = uplift.propensity_matching(spark, small_root).collect()
    assert sorted(r.id for r in matched) == sorted(i for i, r in clean.items() if r.treatment == 1)
    for r in matched:
        assert clean[r.control_id].treatment == 0 and clean[r.control_id].label == r.control_label
        assert abs(scores[r.control_id] - scores[r.id]) <= min(abs(c - scores[r.id]) for c in controls) + 1e-6
    effects = {r.segment: r for r in uplift.treatment_effect_adjusted(spark, small_root).collect()}
    assert effects[None].treated_rows == len(matched) == effects[0].treated_rows + effects[1].treated_rows
    assert len(uplift.covariate_balance(spark, small_root).collect()) == 11


def test_matching_reads_each_band_once(spark, scored):
    treated, controls = (scored.where(f"treatment = {arm}").select("id", "propensity") for arm in (1, 0))
    plan = nearest_matches(treated, controls, "propensity")._jdf.queryExecution().optimizedPlan().toString().lower()
    # A frame up to the last row is read anew for every row, so its work grows with the square of a band's rows.
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
