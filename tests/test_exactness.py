"""Exact money at any size, verdicts per series, wall-clock hours, and results that follow reloaded input."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal, getcontext

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from decisio.functions.money import net, round_half_up_ratio
from decisio.operators.causality import series_report
from decisio.plans import causality, uplift


def test_net_and_ratio_equal_decimal_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(getcontext(), "prec", 60)
    rows = [(Decimal("9999999999999.99"), Decimal("-12345678.1234567890123")), (Decimal("10.05"), Decimal("0.5")),
            (Decimal("-3.33"), Decimal("2.5000000000001")), (Decimal("100.00"), Decimal("0.3"))]
    df = spark.createDataFrame(rows, "value decimal(18,2), rate decimal(38,13)")
    for r in df.select("value", "rate", net(F.col("value"), F.col("rate")).alias("net")).collect():
        assert r.net == (r.value * (1 - r.rate)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    totals = [(Decimal("12345678901234567890123.457"), Decimal("98765432109876543210987.65")),
              (Decimal("1.000"), Decimal("3.00")), (Decimal("-2.000"), Decimal("3.00")), (Decimal("1.000"), Decimal("0.00"))]
    df = spark.createDataFrame(totals, "a decimal(38,3), b decimal(38,2)")
    for r in df.select("a", "b", round_half_up_ratio(F.col("a"), F.col("b")).alias("q")).collect():
        assert r.q == (None if r.b == 0 else (r.a / r.b).quantize(Decimal("1e-9"), ROUND_HALF_UP))


def report(y, x):
    hours = pd.date_range("2026-01-01", periods=len(y), freq="h")
    return series_report(pd.DataFrame({"key": "k", "t": hours, "y": np.asarray(y, float), "x": np.asarray(x, float)})).iloc[0]


def test_every_series_gets_its_own_verdict():
    noise = np.random.default_rng(0).normal(size=(2, 300))
    constant = report(np.ones(300), noise[1])
    assert constant.status == "constant" and constant.x_p < 0.05
    trend = report(np.arange(300), noise[1])
    assert trend.status != "too_short" and trend.y_p == 1 and trend.model_type
    deep = report(np.cumsum(np.cumsum(np.cumsum(np.cumsum(np.cumsum(noise[0]))))), noise[1])
    assert deep.status == "ok" and deep["diff"] > 3


def test_hours_do_not_depend_on_the_session_zone(spark, tmp_path):
    events = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:15.5' ts, 1L user_id, 'click' event_type")
    events.write.parquet(str(tmp_path / "events.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append({str(r.hour) for r in causality.event_hourly_panel(spark, str(tmp_path)).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [{"2026-03-08 02:00:00"}] * 2


def test_scores_follow_reloaded_input(spark, small_root, tmp_path):
    path = str(tmp_path / "experiment.parquet")
    rows = spark.read.parquet(os.path.join(small_root, "experiment.parquet"))
    rows.write.parquet(path)
    before = uplift.uplift_scoring(spark, str(tmp_path)).count()
    rows.where("id % 2 = 0").write.mode("overwrite").parquet(path)
    after = uplift.uplift_scoring(spark, str(tmp_path)).count()
    assert after < before
    assert after == uplift.modelling_table(spark, str(tmp_path)).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
