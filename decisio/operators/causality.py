"""Stationarity, cointegration and Granger causality for many series pairs at once.

A panel holds ``(key, t, y, x)`` rows for any number of series pairs. Two
families of operators work on it:

* **Native** (:func:`lag_moments`, :func:`var_coefficients`,
  :func:`granger_f`, :func:`first_difference`): the one-lag VAR and the lag-1
  Granger F-test have closed forms in a handful of means and covariances, so
  they are a blocked ``lag`` plus one mergeable aggregate (Spark's
  numerically stable ``covar_pop``) per key. They scale with the number of
  series and with series length alike.
* **Grouped** (:func:`series_report`, :func:`differenced_series`,
  :func:`vecm_report`): lag-order search by AIC, the Dickey-Fuller
  regressions, Engle-Granger and Johansen need the ordered series, so each
  series is one NumPy problem in ``applyInPandas``. A series is bounded by
  its time span (hours), not by the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decisio.functions.stats import f_pvalue, f_sf, mackinnon_p, ols
from decisio.operators.cumulative import running_by_value
from decisio.operators.ranking import top_k

# Relative tolerance under which regressors count as linearly dependent.
COLLINEAR = 1e-10
# The same where a fit is put to use, which needs steadier coefficients: a correlation of the lags beyond 0.99999995.
NEARLY_COLLINEAR = 1 - 0.99999995**2


def complete_points(panel: DataFrame) -> DataFrame:
    """Points where both series are present (NaN counts as missing)."""
    ok = F.col("y").isNotNull() & F.col("x").isNotNull() & ~F.isnan("y") & ~F.isnan("x")
    return panel.where(ok)


def lagged(points: DataFrame, key: str, t: str = "t", block_days: int = 7) -> DataFrame:
    """Each point with the previous point of its series as lag; the first point is dropped.

    A window over a whole series would sort it in one task. Here the lag is
    taken inside blocks of ``block_days`` days, so a task holds one block of
    one series. The first point of a block takes the last point of the
    nearest earlier non-empty block, from a table with one row per series and
    block; empty blocks are bridged like any other gap.
    """
    days = F.datediff(F.to_date(F.col(t)), F.lit("1970-01-01").cast("date"))
    pts = points.select(key, t, "y", "x").withColumn("__blk", F.floor(days / F.lit(block_days)))
    w = Window.partitionBy(key, "__blk").orderBy(t)
    inner = pts.select(
        key, t, "y", "x", "__blk",
        F.lag("y").over(w).alias("y_lag"),
        F.lag("x").over(w).alias("x_lag"),
        F.row_number().over(w).alias("__rn"),
    )
    last = pts.groupBy(key, "__blk").agg(F.max_by(F.struct("y", "x"), t).alias("__last"))
    prev = last.select(
        F.col(key).alias("__pkey"), F.col("__blk").alias("__pblk"),
        F.lag("__last").over(Window.partitionBy(key).orderBy("__blk")).alias("__prev"),
    )
    same_block = F.col(key).eqNullSafe(F.col("__pkey")) & (F.col("__blk") == F.col("__pblk"))
    firsts = inner.where(F.col("__rn") == 1).join(prev, same_block).where(F.col("__prev").isNotNull())
    firsts = firsts.select(key, t, "y", "x", F.col("__prev.y").alias("y_lag"), F.col("__prev.x").alias("x_lag"))
    rest = inner.where(F.col("__rn") > 1).select(key, t, "y", "x", "y_lag", "x_lag")
    return rest.unionByName(firsts)


def first_difference(points: DataFrame, key: str, t: str = "t") -> DataFrame:
    """``dy``, ``dx`` against the previous complete point, however far back it lies."""
    lag = lagged(points, key, t)
    return lag.select(key, t, (F.col("y") - F.col("y_lag")).alias("dy"), (F.col("x") - F.col("x_lag")).alias("dx"))


def lag_moments(points: DataFrame, key: str, t: str = "t") -> DataFrame:
    """Per key: ``t_obs`` lag rows, means and population covariances of (y, x, y_lag, x_lag).

    Keys with a single complete point get ``t_obs = 0`` and NULL moments.
    """
    moments = moments_of_lags(lagged(points, key, t), key)
    keys = points.select(key).distinct()
    return keys.join(moments, key, "left").withColumn("t_obs", F.coalesce(F.col("t_obs"), F.lit(0)).cast("bigint"))


def moments_of_lags(lag: DataFrame, key: str) -> DataFrame:
    """:func:`lag_moments` of rows that :func:`lagged` has already joined to the point before them."""
    pairs = {
        "yl_yl": ("y_lag", "y_lag"), "yl_xl": ("y_lag", "x_lag"), "xl_xl": ("x_lag", "x_lag"),
        "y_yl": ("y", "y_lag"), "y_xl": ("y", "x_lag"), "x_yl": ("x", "y_lag"), "x_xl": ("x", "x_lag"),
        "y_y": ("y", "y"), "x_x": ("x", "x"),
    }
    return lag.groupBy(key).agg(
        F.count(F.lit(1)).alias("t_obs"),
        *[F.avg(c).alias("m_" + c) for c in ("y", "x", "y_lag", "x_lag")],
        *[F.covar_pop(a, b).alias("c_" + name) for name, (a, b) in pairs.items()],
    )


def _dependent(tolerance: float = COLLINEAR) -> Column:
    """Constant, y_lag and x_lag are (numerically) linearly dependent."""
    det = F.col("c_yl_yl") * F.col("c_xl_xl") - F.col("c_yl_xl") * F.col("c_yl_xl")
    scale = F.col("c_yl_yl") * F.col("c_xl_xl")
    return (F.col("c_yl_yl") <= 0) | (F.col("c_xl_xl") <= 0) | (det <= F.lit(tolerance) * scale)


def var_coefficients(moments: DataFrame, key: str, tolerance: float = COLLINEAR) -> DataFrame:
    """OLS of y_t and x_t on (1, y_{t-1}, x_{t-1}) from the lag moments.

    Coefficients are NULL when ``t_obs < 4`` or the regressors are dependent.
    """
    det = F.col("c_yl_yl") * F.col("c_xl_xl") - F.col("c_yl_xl") * F.col("c_yl_xl")
    valid = (F.col("t_obs") >= 4) & ~F.coalesce(_dependent(tolerance), F.lit(True))

    def eq(target: str):
        c1, c2 = F.col(f"c_{target}_yl"), F.col(f"c_{target}_xl")
        b_y = F.try_divide(F.col("c_xl_xl") * c1 - F.col("c_yl_xl") * c2, det)
        b_x = F.try_divide(F.col("c_yl_yl") * c2 - F.col("c_yl_xl") * c1, det)
        const = F.col("m_" + target) - b_y * F.col("m_y_lag") - b_x * F.col("m_x_lag")
        return [F.when(valid, e) for e in (const, b_y, b_x)]

    yc, yy, yx = eq("y")
    xc, xy, xx = eq("x")
    return moments.select(
        key, "t_obs",
        yc.alias("y_const"), yy.alias("y_lag_y"), yx.alias("y_lag_x"),
        xc.alias("x_const"), xy.alias("x_lag_y"), xx.alias("x_lag_x"),
    )


def forecast(points: DataFrame, coefficients: DataFrame, key: str, steps: int, t: str = "t") -> DataFrame:
    """``key, step, t, y, x``: the next ``steps`` hours of every pair by its one-lag VAR.

    Starts from the last of ``points`` and feeds each forecast into the next,
    inside the row of the series. Pairs without coefficients have no rows.
    """
    fitted = coefficients.where(F.col("y_const").isNotNull()).select(F.col(key).alias("__key"), *(
        f"{target}_{part}" for target in "yx" for part in ("const", "lag_y", "lag_x")))
    last = points.groupBy(key).agg(F.max_by(F.struct(F.col("y").cast("double").alias("y"), F.col("x").cast("double").alias("x")), t).alias("last"),
                                   F.max(t).alias("__t"))

    def following(path: Column, _: Column) -> Column:
        now = F.element_at(path, -1)
        return F.concat(path, F.array(F.struct(*(
            (F.col(f"{target}_const") + F.col(f"{target}_lag_y") * now["y"] + F.col(f"{target}_lag_x") * now["x"]).alias(target)
            for target in "yx"))))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.array("last"), following)
    ahead = last.join(fitted, F.col(key).eqNullSafe(F.col("__key"))).select(key, "__t", F.posexplode(path).alias("step", "at"))
    return ahead.where("step > 0").select(key, "step", F.expr("__t + make_dt_interval(0, step)").alias(t), "at.y", "at.x")


def backtest(points: DataFrame, key: str, steps: int = 24, t: str = "t") -> DataFrame:
    """Mean absolute error of forecasts of the last ``steps`` points of every series, beside that of its last value before them.

    The model is fitted on the ``train_points`` before those only. The errors are
    NULL for series with fewer than 5 of these, or whose lags are (nearly)
    dependent. ``points`` is read several times, so pass a written table.
    """
    held = top_k(points.select(key, t, "y", "x"), [key], [F.col(t).desc()], steps, salt_on=t)
    start = held.groupBy(F.col(key).alias("__key")).agg(F.min(t).alias("__start"))
    train = points.join(start, (F.col(key) == F.col("__key")) & (F.col(t) < F.col("__start"))).select(key, t, "y", "x")
    moments = lag_moments(train, key, t)
    ahead = forecast(train, var_coefficients(moments, key, NEARLY_COLLINEAR), key, steps, t)
    last = train.groupBy(key).agg(F.max_by("y", t).alias("y_last"), F.max_by("x", t).alias("x_last"))
    ahead = ahead.join(last, key).select(key, "step", F.col("y").alias("y_ahead"), F.col("x").alias("x_ahead"), "y_last", "x_last")
    both = held.withColumn("step", steps + 1 - F.col("position")).join(ahead, [key, "step"])
    errors = both.groupBy(key).agg(*(F.avg(F.abs(F.col(f"{v}_{guess}") - F.col(v))).alias(f"{v}_{name}")
                                     for v in "yx" for guess, name in (("ahead", "error"), ("last", "naive"))))
    sizes = moments.select(key, (F.col("t_obs") + 1).alias("train_points"))
    return start.select(F.col("__key").alias(key)).join(sizes, key, "left").join(errors, key, "left").select(
        key, F.coalesce("train_points", F.lit(0)).alias("train_points"), "y_error", "y_naive", "x_error", "x_naive")


def anomalies(lag: DataFrame, key: str, limit: float = 4.0, t: str = "t") -> DataFrame:
    """Values farther than ``limit`` standard errors from what the one-lag VAR of their own series expects.

    ``lag`` holds the rows of :func:`lagged`; it is read three times, so pass a
    written table. Series with (nearly) dependent lags have no rows, nor has a
    variable whose residuals are rounding errors.
    """
    moments = moments_of_lags(lag, key)
    fits = var_coefficients(moments, key, NEARLY_COLLINEAR).where(F.col("y_const").isNotNull())
    rounding = [(F.sqrt(f"c_{v}_{v}") * 1e-8 + F.abs(f"m_{v}") * 1e-12).alias(f"{v}_rounding") for v in "yx"]
    fits = fits.join(moments.select(key, *rounding), key)
    expected = {v: F.col(f"{v}_const") + F.col(f"{v}_lag_y") * F.col("y_lag") + F.col(f"{v}_lag_x") * F.col("x_lag") for v in "yx"}
    fitted = lag.join(fits, key).withColumns({f"{v}_expected": e for v, e in expected.items()})
    residual = {v: F.col(v) - F.col(f"{v}_expected") for v in "yx"}
    spread = fitted.groupBy(key).agg(*(F.sqrt(F.sum(r * r) / (F.first("t_obs") - 3)).alias(f"{v}_spread") for v, r in residual.items()))
    values = F.array(*(F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("observed"), F.col(f"{v}_expected").alias("expected"),
                                F.col(f"{v}_spread").alias("spread"), F.col(f"{v}_rounding").alias("rounding")) for v in "yx"))
    rows = fitted.join(spread, key).select(key, t, F.inline(values)).where("spread > rounding")
    return rows.withColumn("score", (F.col("observed") - F.col("expected")) / F.col("spread")).where(F.abs("score") > limit).drop(
        "spread", "rounding")


def granger_f(moments: DataFrame, key: str, denominator: str = "ssr") -> DataFrame:
    """F-test that x_{t-1} helps predict y_t given a constant and y_{t-1}.

    ``f_stat = (T - 3) r^2 / (1 - r^2)`` with r the partial correlation of y_t
    and x_{t-1} given y_{t-1}; it equals the restricted-versus-unrestricted
    SSR form. ``denominator='ssr'`` refers it to F(1, T - 3) (single-equation
    test); ``'var'`` to F(1, 2(T - 3)) (inside the two-equation VAR). NULL when
    T < 4, the regressors are dependent, or r^2 = 1.
    """
    v = F.col("c_yl_yl")
    c_yx = F.col("c_y_xl") - F.try_divide(F.col("c_y_yl") * F.col("c_yl_xl"), v)
    v_y = F.col("c_y_y") - F.try_divide(F.col("c_y_yl") * F.col("c_y_yl"), v)
    v_x = F.col("c_xl_xl") - F.try_divide(F.col("c_yl_xl") * F.col("c_yl_xl"), v)
    r2 = F.try_divide(c_yx * c_yx, v_y * v_x)
    valid = (F.col("t_obs") >= 4) & ~F.coalesce(_dependent(), F.lit(True)) & (v_y > 0) & (r2 < 1)
    n = F.col("t_obs") - 3
    f_stat = F.when(valid, F.try_divide(n * r2, F.lit(1.0) - r2))
    d2 = n if denominator == "ssr" else 2 * n
    out = moments.select(key, "t_obs", f_stat.alias("f_stat"), d2.cast("double").alias("__d2"))
    return out.select(key, "t_obs", "f_stat",
                      f_pvalue(F.col("f_stat"), F.lit(1.0), F.col("__d2")).alias("p_value"))


# -- grouped NumPy kernels ------------------------------------------------------------

def adf_test(v: np.ndarray, regression: str = "c", maxlag: int | None = None, autolag: bool = True):
    """Augmented Dickey-Fuller test of one series.

    Regress dv_t on the lagged level, ``p`` lagged differences and (for
    ``regression='c'``) a constant. Default maximum lag
    ``min(ceil(12 (n/100)^(1/4)), n // 2 - 2)``; ``p`` chosen by AIC on the
    common sample, then refitted on all usable rows. Returns
    ``(tau, p_lag, nobs)`` or None when the series is too short.
    """
    v = np.asarray(v, dtype=float)
    n = len(v)
    ntrend = 1 if regression == "c" else 0
    if maxlag is None:
        maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - ntrend - 1)
    if maxlag < 0:
        return None
    dv = np.diff(v)

    def design(p: int, start: int):
        rows = np.arange(start, len(dv))
        cols = [v[rows]] + [dv[rows - i] for i in range(1, p + 1)]
        if ntrend:
            cols.append(np.ones(len(rows)))
        return dv[rows], np.column_stack(cols)

    best_p = maxlag
    if autolag:
        best_aic = None
        for p in range(0, maxlag + 1):
            y, x = design(p, maxlag)
            nobs, k = x.shape
            if nobs <= k:
                continue
            _, ssr, _ = ols(y, x)
            if ssr <= 0:
                aic = -np.inf
            else:
                aic = nobs * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1) + 2 * k
            if best_aic is None or aic < best_aic:
                best_aic, best_p = aic, p
        if best_aic is None:
            return None
    y, x = design(best_p, best_p)
    nobs, k = x.shape
    if nobs <= k:
        return None
    beta, ssr, rank = ols(y, x)
    if rank < k:
        return None
    sigma2 = ssr / (nobs - k)
    try:
        cov = np.linalg.inv(x.T @ x)
    except np.linalg.LinAlgError:
        return None
    se = math.sqrt(sigma2 * cov[0, 0]) if sigma2 * cov[0, 0] > 0 else 0.0
    if se == 0.0:
        return (-math.inf if beta[0] < 0 else math.inf), best_p, nobs
    return float(beta[0] / se), best_p, nobs


def adf_pvalue(v: np.ndarray):
    """``(tau, lag, p_value)`` of the ADF test with a constant, or Nones for a constant or too short series.

    A straight line leaves no error to test against. It is not stationary, so
    its p-value is 1 without a statistic.
    """
    if len(v) == 0 or np.ptp(v) == 0:
        return None, None, None
    steps = np.diff(v)
    if len(v) >= 4 and np.ptp(steps) <= 1e-9 * np.abs(steps).max():
        return None, None, 1.0
    res = adf_test(v)
    if res is None:
        return None, None, None
    tau, lag, _ = res
    return tau, lag, mackinnon_p(tau, "adf")


def coint_test(y: np.ndarray, x: np.ndarray, maxlag: int = 1):
    """Engle-Granger test of y on x: ``(tau, lag, p_value)``.

    OLS of y on x and a constant, then ADF without constant on the residuals
    with the lag chosen by AIC among 0..maxlag. Near-perfectly collinear pairs
    get tau = -inf and p = 0.
    """
    design = np.column_stack([x, np.ones(len(x))])
    beta, ssr, _ = ols(y, design)
    tss = float(((y - y.mean()) ** 2).sum())
    if tss == 0 or ssr <= tss * 100 * math.sqrt(np.finfo(float).eps):
        return -math.inf, 0, 0.0
    resid = y - design @ beta
    res = adf_test(resid, regression="n", maxlag=maxlag, autolag=True)
    if res is None:
        return None, None, None
    tau, lag, _ = res
    return tau, lag, mackinnon_p(tau, "coint")


def var1_granger(y: np.ndarray, x: np.ndarray):
    """``(f_stat, T)`` of the lag-1 test that x Granger-causes y, or (None, T)."""
    t_obs = len(y) - 1
    if t_obs < 4:
        return None, t_obs
    yt, yl, xl = y[1:], y[:-1], x[:-1]
    full = np.column_stack([np.ones(t_obs), yl, xl])
    _, ssr_u, rank = ols(yt, full)
    if rank < 3:
        return None, t_obs
    _, ssr_r, _ = ols(yt, full[:, :2])
    if ssr_u <= 0:
        return None, t_obs
    return (ssr_r - ssr_u) / ssr_u * (t_obs - 3), t_obs


def vecm_rank1(y: np.ndarray, x: np.ndarray):
    """Rank-1 VECM with one lagged difference and no deterministic term (Johansen).

    Returns ``(alpha_y, alpha_x, beta_x, gamma (2x2), eigenvalue, nobs)`` with
    the cointegrating vector normalised to ``beta = (1, beta_x)``, or None.
    """
    z = np.column_stack([y, x])
    dz = np.diff(z, axis=0)
    if len(dz) < 4:
        return None
    d0 = dz[1:]
    d1 = dz[:-1]
    lvl = z[1:-1]
    t = len(d0)
    r0 = d0 - d1 @ np.linalg.lstsq(d1, d0, rcond=None)[0]
    r1 = lvl - d1 @ np.linalg.lstsq(d1, lvl, rcond=None)[0]
    s00, s01, s11 = r0.T @ r0 / t, r0.T @ r1 / t, r1.T @ r1 / t
    try:
        m = np.linalg.solve(s11, s01.T @ np.linalg.solve(s00, s01))
    except np.linalg.LinAlgError:
        return None
    vals, vecs = np.linalg.eig(m)
    k = int(np.argmax(vals.real))
    beta = vecs[:, k].real
    if beta[0] == 0:
        return None
    beta = beta / beta[0]
    denom = float(beta @ s11 @ beta)
    if denom == 0:
        return None
    alpha = s01 @ beta / denom
    ect = lvl @ beta
    resid_target = d0 - np.outer(ect, alpha)
    gamma, _, _, _ = np.linalg.lstsq(d1, resid_target, rcond=None)
    return alpha, beta[1], gamma.T, float(vals.real[k]), t


REPORT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("y_tau", T.DoubleType()),
    T.StructField("y_lag", T.IntegerType()),
    T.StructField("y_p", T.DoubleType()),
    T.StructField("x_tau", T.DoubleType()),
    T.StructField("x_lag", T.IntegerType()),
    T.StructField("x_p", T.DoubleType()),
    T.StructField("coint_tau", T.DoubleType()),
    T.StructField("coint_lag", T.IntegerType()),
    T.StructField("coint_p", T.DoubleType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("diff", T.IntegerType()),
    T.StructField("t_obs", T.LongType()),
    T.StructField("f_stat", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def _ordered(pdf: pd.DataFrame):
    pdf = pdf.sort_values("t")
    y = pdf["y"].to_numpy(dtype=float)
    x = pdf["x"].to_numpy(dtype=float)
    ok = ~(np.isnan(y) | np.isnan(x))
    return pdf["t"].to_numpy()[ok], y[ok], x[ok]


def difference_until_stationary(y: np.ndarray, x: np.ndarray, alpha: float, adf: Callable = adf_pvalue):
    """Difference both series together, at least once, until both pass the ADF test.

    Returns ``(y_d, x_d, d, stationary)``. Stops without success only when a
    series has become constant or too short to test.
    """
    d = 0
    while True:
        y, x = np.diff(y), np.diff(x)
        d += 1
        _, _, py = adf(y)
        _, _, px = adf(x)
        ok = py is not None and px is not None and py < alpha and px < alpha
        if ok or py is None or px is None or len(y) < 4:
            return y, x, d, ok


def series_report(pdf: pd.DataFrame, alpha: float = 0.05, adf: Callable = adf_pvalue, until: str | None = None) -> pd.DataFrame:
    """Route one series pair to VAR, VEC or a differenced VAR and test x -> y.

    Both series stationary: ``VAR``, p-value of the lag-1 F-test inside the
    VAR, F(1, 2(T - 3)). Otherwise (a pair with one stationary series
    included), Engle-Granger p < alpha: ``VEC``, p-value
    of the lag-1 SSR F-test on levels, F(1, T - 3). Otherwise: ``VAR_DIFF_<d>``
    after :func:`difference_until_stationary`, VAR test on the differences.
    All comparisons with ``alpha`` are strict. Degenerate pairs (too short or
    constant) get a ``status`` and NULL statistics instead of failing the job.
    ``until`` stops after the ``"stationarity"`` or the ``"cointegration"`` tests,
    for callers that want no more.
    """
    key = pdf["key"].iloc[0]
    _, y, x = _ordered(pdf)
    row = {c.name: None for c in REPORT_SCHEMA.fields}
    row.update(key=key, n_points=len(y), status="ok")
    if len(y) < 4:
        row["status"] = "too_short"
        return pd.DataFrame([row])
    row["y_tau"], row["y_lag"], row["y_p"] = adf(y)
    row["x_tau"], row["x_lag"], row["x_p"] = adf(x)
    if np.ptp(y) == 0 or np.ptp(x) == 0:
        row["status"] = "constant"
        return pd.DataFrame([row])
    if row["y_p"] is None or row["x_p"] is None:
        row["status"] = "too_short"
        return pd.DataFrame([row])
    if until == "stationarity":
        return pd.DataFrame([row])
    row["coint_tau"], row["coint_lag"], row["coint_p"] = coint_test(y, x)
    if until == "cointegration":
        return pd.DataFrame([row])
    if row["y_p"] < alpha and row["x_p"] < alpha:
        f, t_obs = var1_granger(y, x)
        row.update(model_type="VAR", diff=0, t_obs=t_obs, f_stat=f,
                   p_value=f_sf(f, 1, 2 * (t_obs - 3)) if f is not None else None)
        return pd.DataFrame([row])
    if row["coint_p"] is not None and row["coint_p"] < alpha:
        f, t_obs = var1_granger(y, x)
        row.update(model_type="VEC", diff=0, t_obs=t_obs, f_stat=f,
                   p_value=f_sf(f, 1, t_obs - 3) if f is not None else None)
        return pd.DataFrame([row])
    yd, xd, d, ok = difference_until_stationary(y, x, alpha, adf)
    f, t_obs = var1_granger(yd, xd)
    row.update(model_type=f"VAR_DIFF_{d}", diff=d, t_obs=t_obs, f_stat=f,
               p_value=f_sf(f, 1, 2 * (t_obs - 3)) if f is not None else None,
               status="ok" if ok else "not_stationary")
    return pd.DataFrame([row])


def grouped_report(panel: DataFrame, key: str, alpha: float = 0.05, until: str | None = None) -> DataFrame:
    """:func:`series_report` for every key of a ``(key, t, y, x)`` panel."""
    pts = complete_points(panel).select(F.col(key).cast("string").alias("key"), "t",
                                        F.col("y").cast("double").alias("y"), F.col("x").cast("double").alias("x"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return series_report(pdf, alpha, until=until)

    return pts.groupBy("key").applyInPandas(run, REPORT_SCHEMA)


def report_both_ways(panel: DataFrame, key: str, alpha: float = 0.05) -> DataFrame:
    """``key, direction, model, p_value``: the report of every pair, and that of the pair with y and x swapped.

    Both need the unit-root tests of the same series, which run once.
    """
    pts = complete_points(panel).select(F.col(key).cast("string").alias("key"), "t", "y", "x")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        known = {}

        def adf(v: np.ndarray):
            if (held := v.tobytes()) not in known:
                known[held] = adf_pvalue(v)
            return known[held]

        swapped = pdf.rename(columns={"y": "x", "x": "y"})
        both = pd.concat([series_report(part, alpha, adf)[["key", "model_type", "p_value"]] for part in (pdf, swapped)])
        both.insert(1, "direction", ["x_to_y", "y_to_x"])
        return both.rename(columns={"model_type": "model"})

    return pts.groupBy("key").applyInPandas(run, "key string, direction string, model string, p_value double")


def false_discovery(tests: DataFrame, p: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """Append the Benjamini-Hochberg adjusted ``q_value`` of all tests together, and ``linked`` where it is below ``alpha``.

    A test's q-value is the lowest share of false findings at which it would
    still count as one: the minimum, over all p-values from its own upwards, of
    ``p * tests / (tests with a p-value up to p)``. Tests without a p-value don't
    count and get none. Equal p-values are one row of the ordered table, which is
    cut into bands, so no task orders all tests.
    """
    counts = tests.where(F.col(p).isNotNull()).groupBy(p).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ranked = running_by_value(counts, p, {"at_least": ("sum", "n")})
    rate = F.col(p) * total / (total - F.col("at_least") + F.col("n"))
    lowest = running_by_value(ranked.withColumn("rate", rate), p, {"q_value": ("min", "rate")})
    out = tests.join(lowest.select(F.col(p).alias("tested"), "q_value"), F.col(p) == F.col("tested"), "left").drop("tested")
    return out.withColumn("linked", F.col("q_value") < alpha)


DIFF_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("diff", T.IntegerType()),
    T.StructField("dy", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("stationary", T.BooleanType()),
])


def differenced_series(panel: DataFrame, key: str, alpha: float = 0.05) -> DataFrame:
    """The differenced pair of every key, one row per remaining point, with the count ``diff``."""
    pts = complete_points(panel).select(F.col(key).cast("string").alias("key"), "t", "y", "x")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t, y, x = _ordered(pdf)
        k = pdf["key"].iloc[0]
        if len(y) < 2:
            return pd.DataFrame(columns=[f.name for f in DIFF_SCHEMA.fields])
        yd, xd, d, ok = difference_until_stationary(y, x, alpha)
        return pd.DataFrame({"key": k, "t": t[d:], "diff": d, "dy": yd, "dx": xd, "stationary": ok})

    return pts.groupBy("key").applyInPandas(run, DIFF_SCHEMA)


VECM_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("alpha_y", T.DoubleType()),
    T.StructField("alpha_x", T.DoubleType()),
    T.StructField("beta_x", T.DoubleType()),
    T.StructField("gamma_yy", T.DoubleType()),
    T.StructField("gamma_yx", T.DoubleType()),
    T.StructField("gamma_xy", T.DoubleType()),
    T.StructField("gamma_xx", T.DoubleType()),
    T.StructField("eigenvalue", T.DoubleType()),
])


def vecm_report(panel: DataFrame, key: str) -> DataFrame:
    """Rank-1 VECM fit (one lagged difference, no deterministic term) of every key."""
    pts = complete_points(panel).select(F.col(key).cast("string").alias("key"), "t", "y", "x")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        _, y, x = _ordered(pdf)
        k = pdf["key"].iloc[0]
        res = vecm_rank1(y, x) if len(y) >= 6 else None
        row = {f.name: None for f in VECM_SCHEMA.fields}
        row["key"] = k
        if res is not None:
            alpha, beta_x, gamma, eig, nobs = res
            row.update(n_obs=nobs, alpha_y=alpha[0], alpha_x=alpha[1], beta_x=beta_x,
                       gamma_yy=gamma[0, 0], gamma_yx=gamma[0, 1], gamma_xy=gamma[1, 0], gamma_xx=gamma[1, 1],
                       eigenvalue=eig)
        return pd.DataFrame([row])

    return pts.groupBy("key").applyInPandas(run, VECM_SCHEMA)
