import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from decisio.operators import uplift as U
from decisio.plans import uplift as P
from decisio.plans import uplift_sql as S
from tests.compare import assert_same, duck


def segment_table(spark):
    """400 rows, one binary feature, 100 per segment and arm (the planted-effect fixture)."""
    positives = {(0, 0): 20, (0, 1): 50, (1, 0): 40, (1, 1): 30}
    rows, i = [], 0
    for (segment, arm), pos in positives.items():
        for k in range(100):
            rows.append((i, float(segment), arm, 1 if k < pos else 0))
            i += 1
    return spark.createDataFrame(rows, "id long, segment double, treatment int, label int")


def test_class_weights_formula(spark):
    w = {r.label: r.weight for r in U.class_weights(segment_table(spark)).collect()}
    assert abs(w[1] - 400 / 140) < 1e-12 and abs(w[0] - 400 / 260) < 1e-12


@pytest.mark.parametrize("weighted,expect", [
    (False, {0: (0.20, 0.50), 1: (0.40, 0.30)}),
    (True, {0: (0.31707, 0.65000), 1: (0.55319, 0.44318)}),
])
def test_two_model_uplift_reproduces_cell_means(spark, weighted, expect):
    df = segment_table(spark)
    df = U.with_class_weights(df, U.class_weights(df))
    models = {}
    for arm in (0, 1):
        m = U.OutcomeModel("LogisticRegression", ["segment"], tag=f"t{arm}",
                           weight_col="class_weight" if weighted else None, regParam=0.0, elasticNetParam=0.0)
        models[arm] = m.fit(df.where(F.col("treatment") == arm))
    out = U.uplift_scores(df, models[1], models[0]).join(df.select("id", "segment"), "id")
    got = {r.segment: r for r in out.dropDuplicates(["segment"]).collect()}
    for seg, (p0, p1) in expect.items():
        assert abs(got[seg].untreated_prob - p0) < 1e-4 and abs(got[seg].treated_prob - p1) < 1e-4
        assert got[seg].uplift == got[seg].treated_prob - got[seg].untreated_prob
    assert out.count() == 400


def test_exact_auc_with_ties(spark):
    rows = [(1, 0.9, 1), (1, 0.8, 0), (1, 0.8, 1), (1, 0.4, 1), (1, 0.3, 0), (1, 0.1, 0)]
    df = spark.createDataFrame(rows, "arm int, score double, label int")
    r = U.exact_auc(df, "score").first()
    assert abs(r.auc - 7.5 / 9) < 1e-12 and (r.positives, r.negatives) == (3, 3)
    neg = U.exact_auc(df.withColumn("score", -F.col("score")), "score").first()
    assert abs(neg.auc - (1 - 7.5 / 9)) < 1e-12
    one = U.exact_auc(df.where(F.col("label") == 1), "score").first()
    assert one.auc is None


def test_split_is_repeatable(spark, small_root):
    a = P.experiment_split(spark, small_root)
    b = a.repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    for arm in (0, 1):
        part = [r for r in rows if r.arm == arm]
        share = sum(r.split == "train" for r in part) / len(part)
        assert abs(share - 0.8) <= 4 * (0.16 / len(part)) ** 0.5


def test_unknown_family_and_unfitted_model(spark, scratch_dir):
    with pytest.raises(ValueError):
        U.OutcomeModel("Forest", ["x"], tag="f")
    m = U.OutcomeModel("LogisticRegression", ["segment"], tag="u")
    with pytest.raises(ValueError):
        m.save(f"{scratch_dir}/never")
    with pytest.raises(ValueError):
        m.transform(segment_table(spark))
    with pytest.raises(FileNotFoundError):
        U.OutcomeModel.load(f"{scratch_dir}/missing", "LogisticRegression", ["segment"], tag="u")


def test_persisted_models_score_the_same(spark, small_root, scratch_dir):
    before = {r.id: r for r in P.uplift_scoring(spark, small_root).collect()}
    after = {r.id: r for r in P.persist_and_score(spark, small_root, scratch_dir).collect()}
    assert set(before) == set(after)
    for k, r in before.items():
        assert abs(r.uplift - after[k].uplift) < 1e-12
        assert 0 <= r.treated_prob <= 1 and 0 <= r.untreated_prob <= 1


def test_propensity_mean_equals_treated_share(spark, small_root):
    scores = P.propensity_scoring(spark, small_root)
    mean = scores.agg(F.avg("propensity")).first()[0]
    raw = duck(small_root).execute(
        "SELECT AVG(treatment) FROM (SELECT DISTINCT ON (id) * FROM experiment WHERE treatment IN (0, 1) AND "
        + " AND ".join(f"f{i:02d} IS NOT NULL AND lower(CAST(f{i:02d} AS VARCHAR)) <> 'nan'" for i in range(1, 11))
        + " AND segment IS NOT NULL)"
    ).fetchone()[0]
    assert abs(mean - raw) < 1e-3


def test_logistic_auc_laws(spark, small_root):
    rows = P.logistic_uplift_auc(spark, small_root).collect()
    valid = {r.arm: r.n_train + r.n_test for r in rows}
    counts = {r.treatment: r["count"] for r in P.experiment_ingest(spark, small_root).groupBy("treatment").count().collect()}
    assert valid == counts
    assert all(0 <= r.auc <= 1 for r in rows)


@pytest.fixture(scope="module")
def planted(spark):
    """2,000 made-up customers whose outcome follows x1 in both arms."""
    unit = [F.rand(seed) for seed in (1, 2, 3, 4)]
    rows = spark.range(2000, numPartitions=2).select(
        "id", unit[0].alias("x1"), unit[1].alias("x2"), (unit[2] > 0.5).cast("int").alias("arm"), unit[3].alias("u"))
    rows = rows.withColumn("label", (F.col("u") < 0.1 + 0.8 * F.col("x1")).cast("int")).drop("u")
    return U.with_class_weights(rows, U.class_weights(rows)).withColumn("split", U.split_column("id"))


@pytest.mark.parametrize("family,params", [
    ("GBT", {"maxIter": 5, "maxDepth": 3}), ("MLP", {}), ("LogisticRegression", {}), ("LinearSVC", {})])
def test_every_family_learns_a_planted_outcome(planted, family, params):
    rows = U.held_out_auc(planted, U.fit_arm_models(planted, family, ["x1", "x2"], **params)).collect()
    assert {r.arm for r in rows} == {0, 1}
    assert sum(r.n_train + r.n_test for r in rows) == 2000
    assert all(r.auc > 0.65 for r in rows)


def test_models_see_a_replaced_input_file(spark, small_root, scratch_dir):
    table = pq.read_table(f"{small_root}/experiment.parquet")
    path = f"{scratch_dir}/experiment.parquet"
    for part in (table, table.slice(0, len(table) // 2)):
        pq.write_table(part, path)
        assert P.uplift_scoring(spark, scratch_dir).count() == P.experiment_ingest(spark, scratch_dir).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_kept_rows_have_the_tasks_they_need(spark):
    rows = spark.range(200).repartition(37)
    with U.persisted(rows) as kept:
        assert kept.rdd.getNumPartitions() == 1 and [r.id for r in kept.collect()] == list(range(200))
    with U.persisted(rows, rows_per_task=50) as kept:
        assert kept.rdd.getNumPartitions() == 4 and kept.count() == 200


def test_fits_have_the_tasks_their_own_rows_need(planted, monkeypatch):
    tasks = []

    class Recorder:
        def fit(self, train):
            tasks.append(train.rdd.getNumPartitions())

    monkeypatch.setattr(U.OutcomeModel, "pipeline", lambda model: Recorder())
    with U.persisted(planted, rows_per_task=100) as kept:
        assert kept.rdd.getNumPartitions() == 20
        U.fit_arm_models(kept, "MLP", ["x1", "x2"])
    assert tasks == [1, 1]


@pytest.mark.parametrize("job,families,fits", [
    ("gbt_uplift_auc", None, 2),
    ("uplift_model_comparison", ("LogisticRegression", "LinearSVC"), 4),
    ("uplift_qini_comparison", None, 4),
    ("mlp_uplift_auc", None, 2),
])
def test_models_are_fitted_side_by_side(spark, small_root, monkeypatch, job, families, fits):
    started, together = [], threading.Event()

    def fit(model, train, *_, **__):
        started.append(model)
        if len(started) >= fits:
            together.set()
        together.wait(20)
        raise InterruptedError

    monkeypatch.setattr(U.OutcomeModel, "fit", fit)
    if families:
        monkeypatch.setattr(U, "FAMILIES", families)
    with pytest.raises(InterruptedError):
        getattr(P, job)(spark, small_root)
    assert together.is_set()


def test_tuning_has_the_tasks_its_rows_need(spark, small_root, monkeypatch):
    tasks = []

    def tune(data, *_):
        tasks.append(data.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(U, "tune_arm_models", tune)
    with pytest.raises(InterruptedError):
        P.uplift_model_tuning(spark, small_root)
    assert tasks == [1]


def test_svc_cannot_score_uplift(spark):
    m = U.OutcomeModel("LinearSVC", ["segment"], tag="s")
    with pytest.raises(ValueError):
        m.probability()


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("name,query,sql", [
    ("experiment_ingest", P.experiment_ingest, S.EXPERIMENT_INGEST),
    ("experiment_quarantine", P.experiment_quarantine, S.EXPERIMENT_QUARANTINE),
    ("experiment_class_weights", P.experiment_class_weights, S.EXPERIMENT_CLASS_WEIGHTS),
    ("experiment_split", P.experiment_split, S.EXPERIMENT_SPLIT),
    ("score_auc", P.score_auc, S.SCORE_AUC),
    ("segment_uplift_rates", P.segment_uplift_rates, S.SEGMENT_UPLIFT_RATES),
])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def test_binned_auc_close_to_exact(spark, small_root):
    exact = {r.arm: r.auc for r in P.score_auc(spark, small_root).collect()}
    binned = {r.arm: r.auc for r in P.score_auc_binned(spark, small_root).collect()}
    assert all(abs(exact[a] - binned[a]) <= 0.01 for a in exact)


def test_deciles_against_brute_force(spark):
    # Made-up scores: 1,000 customers, a block of 300 sharing one prediction, one NaN and one NULL.
    rows = []
    for i in range(1000):
        u = 0.25 if i < 300 else (i % 97) / 97.0 - 0.5
        rows.append((i, i % 2, (i * 7) % 3 == 0, u))
    rows.append((1000, 1, True, float("nan")))
    rows.append((1001, 0, False, None))
    df = spark.createDataFrame(rows, "id long, arm int, label boolean, uplift double").withColumn(
        "label", F.col("label").cast("int"))
    binned = U.uplift_deciles(df).collect()
    assert len(binned) == 1000
    by_id = {r.id: r.decile for r in binned}
    assert len({by_id[i] for i in range(300)}) == 1
    ordered = sorted(binned, key=lambda r: -r.uplift)
    assert all(a.decile <= b.decile for a, b in zip(ordered, ordered[1:]))
    assert max(sum(1 for r in binned if r.decile == d) for d in set(by_id.values())) <= 300 + 110

    report = {r.decile: r for r in U.decile_outcome_rates(U.uplift_deciles(df)).collect()}
    for d, r in report.items():
        members = [x for x in binned if x.decile == d]
        treated = [x.label for x in members if x.arm == 1]
        control = [x.label for x in members if x.arm == 0]
        assert r.customers == len(members)
        assert r.treated_rows == len(treated) and r.control_rows == len(control)
        assert abs(r.predicted_uplift - sum(x.uplift for x in members) / len(members)) < 1e-12
        if treated and control:
            want = sum(treated) / len(treated) - sum(control) / len(control)
            assert abs(r.observed_uplift - want) < 1e-12


def test_decile_report_covers_the_test_split(spark, small_root):
    report = P.uplift_decile_report(spark, small_root).collect()
    split = P.experiment_split(spark, small_root)
    assert sum(r.customers for r in report) == split.where(F.col("split") == "test").count()
    assert [r.decile for r in sorted(report, key=lambda r: r.decile)] == sorted({r.decile for r in report})
    preds = [r.predicted_uplift for r in sorted(report, key=lambda r: r.decile)]
    assert all(a >= b for a, b in zip(preds, preds[1:]))


def test_comparison_equals_the_queries_of_each_family(spark, small_root, monkeypatch):
    monkeypatch.setattr(U, "FAMILIES", ("LogisticRegression", "LinearSVC"))  # the others take minutes
    compared = {r.model: (r.treated_auc, r.untreated_auc) for r in P.uplift_model_comparison(spark, small_root).collect()}
    for family, job in (("LogisticRegression", P.logistic_uplift_auc), ("LinearSVC", P.svc_uplift_auc)):
        alone = {r.arm: r.auc for r in job(spark, small_root).collect()}
        assert compared[family] == pytest.approx((alone[1], alone[0]), abs=1e-9)
