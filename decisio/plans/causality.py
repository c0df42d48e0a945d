"""Causality jobs over the observation panel and over hourly event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.operators import causality as C
from decisio.session import checkpointed
from decisio.sources.ingest import clean_panel, load_clean_panel
from decisio.sources.storage import new_run_id, save_run, shared_folder
from decisio.sources.tables import read_table

KEY = "series_key"
ALPHA = 0.05


def observation_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean panel: one point per series and hour, latest load wins, NaN as NULL."""
    return load_clean_panel(spark, root)


def series_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Per series: raw and distinct rows, clean and complete points, corrections, late rows, gaps."""
    raw = read_table(spark, root, "observations")
    distinct = raw.dropDuplicates()
    raw_counts = raw.groupBy(KEY).agg(F.count(F.lit(1)).alias("raw_rows"))
    dist = distinct.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("loaded_at") > F.col("t") + F.expr("INTERVAL 48 HOURS"), 1).otherwise(0))
        .cast("bigint").alias("late_rows"),
    )
    corrected = distinct.groupBy(KEY, "t").agg(F.count(F.lit(1)).alias("__n")).groupBy(KEY).agg(
        F.sum(F.when(F.col("__n") > 1, 1).otherwise(0)).cast("bigint").alias("corrected_points")
    )
    clean = clean_panel(raw)
    pts = clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(F.when(F.col("y").isNotNull() & F.col("x").isNotNull(), 1).otherwise(0)).cast("bigint")
        .alias("complete_points"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    out = raw_counts.join(dist, KEY).join(corrected, KEY).join(pts, KEY, "left")
    hours = F.expr("timestampdiff(HOUR, first_t, last_t)") + 1
    return out.select(
        KEY, "raw_rows", "distinct_rows",
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
        F.coalesce(F.col("complete_points"), F.lit(0)).cast("bigint").alias("complete_points"),
        "corrected_points", "late_rows", "first_t", "last_t",
        (hours - F.col("points")).cast("bigint").alias("missing_hours"),
    )


def _complete(spark: SparkSession, root: str) -> DataFrame:
    return C.complete_points(load_clean_panel(spark, root))


def panel_first_difference(spark: SparkSession, root: str) -> DataFrame:
    """First differences of both series over complete points, bridging gaps."""
    return C.first_difference(_complete(spark, root), KEY)


def var_fit(spark: SparkSession, root: str) -> DataFrame:
    """One-lag VAR with constant for every series pair, from lag moments."""
    return C.var_coefficients(C.lag_moments(_complete(spark, root), KEY), KEY)


def var_causality(spark: SparkSession, root: str) -> DataFrame:
    """F-test inside the one-lag VAR that x Granger-causes y, F(1, 2(T - 3))."""
    return C.granger_f(C.lag_moments(_complete(spark, root), KEY), KEY, denominator="var")


def granger_ssr_test(spark: SparkSession, root: str) -> DataFrame:
    """Lag-1 SSR F-test on levels that x Granger-causes y, F(1, T - 3)."""
    return C.granger_f(C.lag_moments(_complete(spark, root), KEY), KEY, denominator="ssr")


def report(spark: SparkSession, root: str, until: str | None = None) -> DataFrame:
    """The per-pair causality report over the clean panel (one grouped pass), as far as ``until``."""
    return C.grouped_report(load_clean_panel(spark, root), KEY, ALPHA, until).withColumnRenamed("key", KEY)


def adf_stationarity(spark: SparkSession, root: str) -> DataFrame:
    """ADF test of each series of every pair; stationary when p < 0.05."""
    r = report(spark, root, until="stationarity")
    return r.select(
        KEY, "n_points", "y_tau", "y_lag", "y_p", (F.col("y_p") < ALPHA).alias("y_stationary"),
        "x_tau", "x_lag", "x_p", (F.col("x_p") < ALPHA).alias("x_stationary"), "status",
    )


def cointegration_test(spark: SparkSession, root: str) -> DataFrame:
    """Engle-Granger test of y on x, at most one lag, for every pair."""
    r = report(spark, root, until="cointegration")
    return r.select(KEY, "n_points", "coint_tau", "coint_lag", "coint_p",
                    (F.col("coint_p") < ALPHA).alias("cointegrated"), "status")


def causality_model_choice(spark: SparkSession, root: str) -> DataFrame:
    """VAR, VEC or VAR on differences per pair, from its stationarity and cointegration verdicts."""
    r = report(spark, root)
    return r.select(KEY, (F.col("y_p") < ALPHA).alias("y_stationary"), (F.col("x_p") < ALPHA).alias("x_stationary"),
                    "coint_p", "model_type", "diff", "status")


def difference_until_stationary(spark: SparkSession, root: str) -> DataFrame:
    """Differenced pair of every series, differenced together until both pass the ADF test."""
    d = C.differenced_series(load_clean_panel(spark, root), KEY, ALPHA)
    return d.withColumnRenamed("key", KEY)


def vecm_fit(spark: SparkSession, root: str) -> DataFrame:
    """Rank-1 VECM of every pair routed to it: cointegrated, and not both series stationary."""
    panel = load_clean_panel(spark, root)
    tests = report(spark, root, until="cointegration")
    cointegrated = tests.where((F.col("coint_p") < ALPHA) & ~((F.col("y_p") < ALPHA) & (F.col("x_p") < ALPHA))).select(KEY)
    fits = C.vecm_report(panel.join(cointegrated, KEY, "left_semi"), KEY).withColumnRenamed("key", KEY)
    return fits


def causality_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole causality job: model label and x -> y p-value for every pair."""
    r = report(spark, root)
    return r.select(KEY, "n_points", "model_type", "diff", "t_obs", "f_stat", "p_value", "status")


def causality_screen(spark: SparkSession, root: str) -> DataFrame:
    """Causality of every pair in both directions, corrected for the number of tests made."""
    tests = C.report_both_ways(load_clean_panel(spark, root), KEY, ALPHA).withColumnRenamed("key", KEY)
    # Written first: the correction reads all p-values several times, and they are costly.
    return C.false_discovery(save_run(tests, f"{shared_folder(spark)}/causality_tests", new_run_id()), alpha=ALPHA)


def series_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The next 24 hours of both series of every pair, from its one-lag VAR."""
    points = _complete(spark, root)
    return C.forecast(points, C.var_coefficients(C.lag_moments(points, KEY), KEY), KEY, steps=24)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the forecasts of every series' last 24 points, beside that of repeating the value before them."""
    return C.backtest(checkpointed(_complete(spark, root)), KEY, steps=24)


def series_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than four standard errors from what their series' own model expects."""
    return C.anomalies(checkpointed(C.lagged(_complete(spark, root), KEY)), KEY)


def run_causality_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Batch job: clean panel and causality report, in new run folders under ``out``."""
    run = new_run_id()
    panel = save_run(load_clean_panel(spark, root), f"{out}/clean_panel", run)
    rep = C.grouped_report(panel, KEY, ALPHA).withColumnRenamed("key", KEY)
    return save_run(rep, f"{out}/causality_report", run)


# -- events -------------------------------------------------------------------------

BUCKETS = 5


def event_hourly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clicks (x) and purchases (y) per hour for user buckets 0-4, every hour present."""
    ev = read_table(spark, root, "events").where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    ev = ev.withColumn("ts", F.col("ts").cast("timestamp_ntz")).select(
        F.pmod(F.col("user_id"), F.lit(BUCKETS)).cast("int").alias("bucket"),
        # Plain arithmetic on the wall clock: date_trunc would go through the session's time zone.
        F.expr("ts - make_dt_interval(0, 0, extract(MINUTE FROM ts), extract(SECOND FROM ts))").alias("hour"),
        "event_type",
    )
    counts = ev.groupBy("bucket", "hour").agg(
        F.sum(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).cast("bigint").alias("y"),
        F.sum(F.when(F.col("event_type") == "click", 1).otherwise(0)).cast("bigint").alias("x"),
    )
    span = ev.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    grid = hours.select(F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))).alias("bucket"), "hour")
    full = grid.join(counts, ["bucket", "hour"], "left")
    return full.select(
        F.col("bucket").cast("int"), "hour",
        F.coalesce(F.col("y"), F.lit(0)).cast("bigint").alias("y"),
        F.coalesce(F.col("x"), F.lit(0)).cast("bigint").alias("x"),
    )


def _event_series(spark: SparkSession, root: str) -> DataFrame:
    p = event_hourly_panel(spark, root)
    return p.select("bucket", F.col("hour").alias("t"), F.col("y").cast("double").alias("y"),
                    F.col("x").cast("double").alias("x"))


def event_granger_test(spark: SparkSession, root: str) -> DataFrame:
    """Lag-1 SSR F-test per user bucket that hourly clicks Granger-cause purchases."""
    return C.granger_f(C.lag_moments(_event_series(spark, root), "bucket"), "bucket", denominator="ssr")


def event_causality_report(spark: SparkSession, root: str) -> DataFrame:
    """The causality report on each user bucket's hourly click and purchase series."""
    rep = C.grouped_report(_event_series(spark, root), "bucket", ALPHA)
    return rep.select(F.col("key").cast("int").alias("bucket"), "n_points", "y_p", "x_p", "coint_p",
                      "model_type", "diff", "t_obs", "f_stat", "p_value", "status")
