import hashlib
import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from decisio.operators import causality as C
from decisio.plans import causality as P
from decisio.plans import causality_sql as S
from tests.compare import assert_same, duck


def unit(tag, t):
    return int(hashlib.md5(f"{tag}:{t}".encode()).hexdigest()[:8], 16) / 2**32 - 0.5


N = 400
A = np.array([unit("a", t) for t in range(N)])
B = np.array([unit("b", t) for t in range(N)])


def lag(v):
    return np.concatenate([[0.0], v[:-1]])


S_ = 0.8 * lag(A) + B
PAIRS = {
    "causal": (S_, A),
    "unrelated": (B, A),
    "cointegrated": (2 * lag(np.cumsum(A)) + B, np.cumsum(A)),
    "walk": (np.cumsum(S_), np.cumsum(A)),
    "double_walk": (np.cumsum(np.cumsum(S_)), np.cumsum(np.cumsum(A))),
}
EXPECTED = {
    "causal": ("VAR", 268.1172),
    "unrelated": ("VAR", 0.1190),
    "cointegrated": ("VEC", 2114.0328),
    "walk": ("VAR_DIFF_1", 265.1414),
    "double_walk": ("VAR_DIFF_2", 264.3233),
}


def panel(spark, pairs, shuffle=True):
    start = datetime(2026, 1, 5)
    rows = [(k, start + timedelta(hours=i), float(y[i]), float(x[i])) for k, (y, x) in pairs.items() for i in range(len(y))]
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, "key string, t timestamp_ntz, y double, x double")


def test_fixture_inputs():
    assert abs(A[0] - -0.42551581) < 1e-8 and abs(B[0] - -0.25466815) < 1e-8


def test_adf_statistics():
    tau, lag_y, _ = C.adf_test(S_)
    assert abs(tau - -21.39) < 0.01 and lag_y == 0
    tau, lag_x, _ = C.adf_test(A)
    assert abs(tau - -15.36) < 0.01 and lag_x == 1
    assert abs(C.coint_test(*PAIRS["cointegrated"])[0] - -21.49) < 0.01


def test_report_reaches_every_branch(spark):
    got = {r.key: r for r in C.grouped_report(panel(spark, PAIRS), "key").collect()}
    for k, (model, f) in EXPECTED.items():
        assert got[k].model_type == model, (k, got[k])
        assert abs(got[k].f_stat - f) < 1e-3, (k, got[k].f_stat)


def test_degenerate_keys_do_not_fail(spark):
    pairs = {
        "constant": (np.ones(50), A[:50]),
        "short": (A[:3], B[:3]),
        "same": (np.cumsum(A), np.cumsum(A)),
    }
    got = {r.key: r for r in C.grouped_report(panel(spark, pairs), "key").collect()}
    assert got["constant"].status == "constant" and got["constant"].p_value is None
    assert got["short"].status == "too_short"
    assert got["same"].model_type == "VEC"


def test_native_var_matches_lstsq(spark, small_root):
    con = duck(small_root)
    rows = con.execute(
        f"SELECT series_key, t, y, x FROM ({S.OBSERVATION_INGEST}) WHERE y IS NOT NULL AND x IS NOT NULL ORDER BY 1, 2"
    ).fetchall()
    series = {}
    for k, _, y, x in rows:
        series.setdefault(k, []).append((y, x))
    got = {r.series_key: r for r in P.var_fit(spark, small_root).collect()}
    assert set(got) == set(series)
    for k, pts in series.items():
        arr = np.array(pts)
        r = got[k]
        assert r.t_obs == len(arr) - 1
        if len(arr) - 1 < 4 or r.y_const is None:
            continue
        X = np.column_stack([np.ones(len(arr) - 1), arr[:-1, 0], arr[:-1, 1]])
        by = np.linalg.lstsq(X, arr[1:, 0], rcond=None)[0]
        bx = np.linalg.lstsq(X, arr[1:, 1], rcond=None)[0]
        np.testing.assert_allclose([r.y_const, r.y_lag_y, r.y_lag_x], by, rtol=1e-6, atol=1e-6)
        np.testing.assert_allclose([r.x_const, r.x_lag_y, r.x_lag_x], bx, rtol=1e-6, atol=1e-6)


def test_var_fit_nulls_for_dependent_regressors(spark):
    pairs = {"same": (np.cumsum(A), np.cumsum(A)), "constant": (np.ones(30), A[:30])}
    got = {r.key: r for r in C.var_coefficients(C.lag_moments(panel(spark, pairs), "key"), "key").collect()}
    assert got["same"].y_const is None and got["constant"].y_lag_y is None


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("name,query,sql", [
    ("observation_ingest", P.observation_ingest, S.OBSERVATION_INGEST),
    ("panel_first_difference", P.panel_first_difference, S.PANEL_FIRST_DIFFERENCE),
    ("series_quality_check", P.series_quality_check, S.SERIES_QUALITY_CHECK),
    ("event_hourly_panel", P.event_hourly_panel, S.EVENT_HOURLY_PANEL),
])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def test_event_reports_have_every_bucket(spark, small_root):
    assert sorted(r.bucket for r in P.event_granger_test(spark, small_root).collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.bucket for r in P.event_causality_report(spark, small_root).collect()) == [0, 1, 2, 3, 4]


def test_blocked_lag_matches_series_order(spark):
    # Made-up hourly series with gaps inside blocks, whole empty weeks and one-point series.
    start = datetime(2026, 1, 1)
    rows = []
    series = {"gappy": [0, 1, 5, 160, 170, 171, 700, 701, 2000], "single": [42], "dense": range(0, 900, 3),
              None: [3, 400, 401]}
    for key, hours in series.items():
        for h in hours:
            rows.append((key, start + timedelta(hours=h), float(h), float(-h)))
    df = spark.createDataFrame(rows, "series_key string, t timestamp_ntz, y double, x double")
    got = sorted(((r.series_key or ""), r.t, r.y_lag, r.x_lag) for r in C.lagged(df, "series_key").collect())
    rows = [((k or ""), t, y, x) for k, t, y, x in rows]
    want = []
    for key in sorted({r[0] for r in rows}):
        pts = sorted(r for r in rows if r[0] == key)
        want += [(key, cur[1], prev[2], prev[3]) for prev, cur in zip(pts, pts[1:])]
    assert got == sorted(want)


def test_vecm_recovers_a_planted_relation(spark):
    """y follows 2x and closes 0.4 of the gap every hour; x is a random walk of its own."""
    random = np.random.default_rng(5)
    x = np.cumsum(random.normal(size=3000))
    gap = np.zeros(3000)
    for t in range(1, 3000):
        gap[t] = 0.6 * gap[t - 1] + random.normal()
    start = datetime(2026, 1, 5)
    rows = [("k", start + timedelta(hours=t), float(2 * x[t] + gap[t]), float(x[t])) for t in range(3000)]
    panel = spark.createDataFrame(rows, "series_key string, t timestamp_ntz, y double, x double")
    fit = C.vecm_report(panel, "series_key").first()
    assert fit.n_obs == 2998
    assert abs(fit.beta_x + 2) < 0.05
    assert abs(fit.alpha_y + 0.4) < 0.1 and abs(fit.alpha_x) < 0.05
