"""Causality in both directions, the correction for many tests, and forecasts."""

import datetime
import math

import numpy as np
import pytest

from decisio.operators import causality as C
from decisio.plans import causality


@pytest.mark.parametrize("values", [[0.01, 0.04, 0.03, 0.04, 0.9, 1e-12, None, 0.2], [None], [0.3], [0.5] * 4])
def test_q_values_equal_their_definition(spark, values):
    tests = spark.createDataFrame([(i, p) for i, p in enumerate(values)], "i int, p_value double")
    known = [p for p in values if p is not None]
    for r in C.false_discovery(tests).collect():
        if r.p_value is None:
            assert r.q_value is None and r.linked is None
            continue
        want = min(p * len(known) / sum(q <= p for q in known) for p in known if p >= r.p_value)
        assert math.isclose(r.q_value, want) and r.linked == (want < 0.05)
    assert C.false_discovery(tests).count() == len(values)


def test_swapping_the_series_swaps_the_directions(spark, small_root):
    panel = causality.observation_ingest(spark, small_root)
    swapped = panel.select("series_key", "t", panel.x.alias("y"), panel.y.alias("x"))
    one, two = ({(r.key, r.direction): (r.model, r.p_value) for r in C.report_both_ways(p, "series_key").collect()} for p in (panel, swapped))
    turned = {"x_to_y": "y_to_x", "y_to_x": "x_to_y"}
    assert one == {(key, turned[direction]): found for (key, direction), found in two.items()}
    report = {r.series_key: (r.model_type, r.p_value) for r in causality.causality_report(spark, small_root).collect()}
    assert {key: found for (key, direction), found in one.items() if direction == "x_to_y"} == report
    screen = causality.causality_screen(spark, small_root).collect()
    assert {(r.series_key, r.direction): (r.model, r.p_value) for r in screen} == one


def test_forecasts_follow_the_fitted_model(spark):
    noise, start = np.random.default_rng(2).normal(size=(200, 2)).tolist(), datetime.datetime(2026, 1, 1)
    path = [(1.0, 2.0)]
    for a, b in noise:
        path.append((0.5 * path[-1][0] + 0.2 * path[-1][1] + a, 1 + 0.7 * path[-1][1] + b))
    rows = [("k", start + datetime.timedelta(hours=i), y, x) for i, (y, x) in enumerate(path)] + [("short", start, 1.0, 2.0)]
    rows += [("shifted", t, y + 50, x) for k, t, y, x in rows if k == "k"]
    points = spark.createDataFrame(rows, "key string, t timestamp_ntz, y double, x double")
    fits = C.var_coefficients(C.lag_moments(points, "key"), "key")
    f = {r.key: r for r in fits.collect()}["k"]
    got = {(r.key, r.step): r for r in C.forecast(points, fits, "key", 24).collect()}
    assert len(got) == 48
    y, x = path[-1]
    for step in range(1, 25):
        y, x = f.y_const + f.y_lag_y * y + f.y_lag_x * x, f.x_const + f.x_lag_y * y + f.x_lag_x * x
        r = got[("k", step)]
        assert math.isclose(r.y, y, rel_tol=1e-9) and math.isclose(r.x, x, rel_tol=1e-9)
        assert r.t == start + datetime.timedelta(hours=200 + step)
        assert math.isclose(got[("shifted", step)].y, y + 50, rel_tol=1e-6) and math.isclose(got[("shifted", step)].x, x, rel_tol=1e-6, abs_tol=1e-9)


def test_single_tests_agree_with_the_whole_report(spark, small_root):
    whole = {r.series_key: r for r in causality.report(spark, small_root).collect()}
    for part in (causality.adf_stationarity(spark, small_root), causality.cointegration_test(spark, small_root)):
        found = part.collect()
        assert len(found) == len(whole)
        for name in set(part.columns) & {"n_points", "y_tau", "y_lag", "y_p", "x_tau", "x_lag", "x_p", "coint_tau", "coint_lag", "coint_p"}:
            assert all(r[name] == whole[r.series_key][name] for r in found)
    assert {r.series_key for r in causality.vecm_fit(spark, small_root).collect()} == {k for k, r in whole.items() if r.model_type == "VEC"}


def test_p_values_of_the_autoregression_are_tail_areas(spark, small_root):
    checked = 0
    for r in causality.var_causality(spark, small_root).collect():
        if r.f_stat is None or r.f_stat > 200:
            continue
        # F(1, d) is the square of Student's t with d degrees of freedom.
        d, at = 2 * (r.t_obs - 3), np.linspace(0, math.sqrt(r.f_stat), 200_001)
        height = math.exp(math.lgamma((d + 1) / 2) - math.lgamma(d / 2)) / math.sqrt(d * math.pi)
        inside = np.trapezoid(height * (1 + at**2 / d) ** (-(d + 1) / 2), at)
        assert math.isclose(r.p_value, 1 - 2 * inside, abs_tol=1e-8)
        checked += 1
    assert checked


@pytest.fixture(scope="module")
def noisy(spark):
    """Series of a known model with two planted outliers; a short one, a constant one, one with equal lags and one without noise."""
    luck, start, rows = np.random.default_rng(7), datetime.datetime(2026, 1, 1), []
    y, x = [1.0], [2.0]
    for a, b in luck.normal(size=(300, 2)):
        y.append(0.5 * y[-1] + 0.2 * x[-1] + a)
        x.append(1 + 0.7 * x[-1] + b)
    y[100] += 30
    x[250] -= 30
    exact = [5 + 3 * math.sin(i) for i in range(60)]
    series = {"k": (y, x), "shifted": ([v + 50 for v in y], x), "short": (y[:28], x[:28]), "tiny": (y[:9], x[:9]),
              "flat": ([4.0] * 60, x[:60]), "same": (y, y), "exact": ([2 * v for v in [5 + 3 * math.sin(-1), *exact[:-1]]], exact)}
    for key, (ys, xs) in series.items():
        rows += [(key, start + datetime.timedelta(hours=i + i // 50 * 9), float(a), float(b)) for i, (a, b) in enumerate(zip(ys, xs, strict=True))]
    table = spark.createDataFrame(rows, "key string, t timestamp_ntz, y double, x double").repartition(4).cache()
    yield series, table
    table.unpersist()


def fitted(ys, xs):
    lags = np.column_stack([np.ones(len(ys) - 1), ys[:-1], xs[:-1]])
    return lags, *(np.linalg.lstsq(lags, np.array(v[1:]), rcond=None)[0] for v in (ys, xs))


def test_backtest_equals_a_loop(noisy):
    series, points = noisy
    got = {r.key: r for r in C.backtest(points, "key").collect()}
    assert set(got) == set(series)
    for key in ("k", "shifted"):
        ys, xs = series[key]
        _, for_y, for_x = fitted(ys[:-24], xs[:-24])
        at, errors = (ys[-25], xs[-25]), []
        for want in zip(ys[-24:], xs[-24:], strict=True):
            at = tuple(float(f @ (1, *at)) for f in (for_y, for_x))
            errors.append([abs(a - w) for a, w in zip(at, want, strict=True)] + [abs(ys[-25] - want[0]), abs(xs[-25] - want[1])])
        r, want = got[key], np.mean(errors, axis=0)
        assert r.train_points == len(ys) - 24 and np.allclose((r.y_error, r.x_error, r.y_naive, r.x_naive), want, rtol=1e-6)
    sizes = {"short": 4, "tiny": 0, "flat": 36, "same": 277}
    for key, size in sizes.items():
        assert tuple(got[key])[1:] == (size, None, None, None, None)


def test_anomalies_equal_a_loop(noisy):
    series, points = noisy
    rows = C.anomalies(C.lagged(points, "key"), "key").collect()
    assert {r.key for r in rows} == {"k", "shifted"}
    for key in ("k", "shifted"):
        ys, xs = series[key]
        lags, *models = fitted(ys, xs)
        want = set()
        for name, values, model in zip("yx", (ys, xs), models, strict=True):
            off = np.array(values[1:]) - lags @ model
            score = off / math.sqrt(off @ off / (len(off) - 3))
            want |= {(name, round(values[i + 1], 6), round(float(score[i]), 6)) for i in np.flatnonzero(abs(score) > 4)}
        assert {(r.variable, round(r.observed, 6), round(r.score, 6)) for r in rows if r.key == key} == want
        assert len(want) >= 2


def test_checks_of_fits_cover_the_panel(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        fits = {r.series_key: r for r in causality.var_fit(spark, root).collect()}
        tested = {r.series_key: r for r in causality.forecast_backtest(spark, root).collect()}
        assert set(tested) == set(fits)
        assert all(r.train_points == max(fits[k].t_obs + 1 - 24, 0) for k, r in tested.items())
        for r in causality.series_anomalies(spark, root).collect():
            assert abs(r.score) > 4 and fits[r.series_key].t_obs >= 20
