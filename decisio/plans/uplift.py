"""Uplift, propensity and model-comparison jobs over the experiment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.operators import uplift as U
from decisio.operators.matching import nearest_matches
from decisio.sources.ingest import experiment_reason, load_clean_experiment
from decisio.sources.storage import new_run_id, save_run, shared_folder
from decisio.sources.tables import FEATURES, read_table


def experiment_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per customer fit for modelling, columns unchanged."""
    return load_clean_experiment(spark, root)


def experiment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every experiment row unfit for modelling, copies included, with the reason.

    The first failing check names the reason: ``invalid_treatment`` (not 0 or
    1), ``invalid_label`` (not 0 or 1) or ``missing_feature`` (a NULL or NaN
    feature).
    """
    raw = read_table(spark, root, "experiment")
    return raw.withColumn("reason", experiment_reason()).where(F.col("reason").isNotNull())


def experiment_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse class-frequency weight N / rows of each outcome label, over both arms."""
    return U.class_weights(load_clean_experiment(spark, root)).select(
        F.col("label").cast("int"), F.col("rows").cast("bigint"), "weight"
    )


def experiment_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment of every valid customer, by a seeded hash of its id."""
    clean = load_clean_experiment(spark, root)
    return clean.select("id", F.col("treatment").cast("int").alias("arm"), U.split_column("id").alias("split"))


def _scored_prior(spark: SparkSession, root: str) -> DataFrame:
    clean = load_clean_experiment(spark, root)
    ok = F.col("prior_score").isNotNull() & ~F.isnan("prior_score")
    return clean.where(ok).select(F.col("treatment").cast("int").alias("arm"), "label", "prior_score")


def score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the existing prior score against the outcome, per arm."""
    return U.exact_auc(_scored_prior(spark, root), "prior_score", by=["arm"])


def score_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the prior score per arm from a curve of at most 1,000 bins."""
    return U.binned_auc(_scored_prior(spark, root), "prior_score", num_bins=1000)


def segment_uplift_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed outcome rate of treated and control customers per segment, and their difference."""
    raw = read_table(spark, root, "experiment")
    ok = F.col("treatment").isin(0, 1) & F.col("label").isin(0, 1) & F.col("segment").isNotNull()
    return U.arm_outcome_rates(raw.where(ok).dropDuplicates(["id"]), "segment")


def modelling_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows with class weight, arm and split: the one input every fit shares."""
    clean = load_clean_experiment(spark, root)
    weights = U.class_weights(clean)
    data = U.with_class_weights(clean, weights).withColumn("arm", F.col("treatment").cast("int")).withColumn(
        "split", U.split_column("id")
    )
    return data.select("id", *FEATURES, "label", "class_weight", "arm", "split")


def _family_auc(spark: SparkSession, root: str, family: str) -> DataFrame:
    with U.persisted(modelling_table(spark, root)) as data:
        models = U.fit_arm_models(data, family, FEATURES)
        return U.held_out_auc(data, models)


def logistic_uplift_auc(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC per arm of the weighted elastic-net logistic outcome model."""
    return _family_auc(spark, root, "LogisticRegression")


def gbt_uplift_auc(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC per arm of weighted gradient-boosted trees."""
    return _family_auc(spark, root, "GBT")


def mlp_uplift_auc(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC per arm of an unweighted multilayer perceptron."""
    return _family_auc(spark, root, "MLP")


def svc_uplift_auc(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC per arm of a weighted linear SVM's margin."""
    return _family_auc(spark, root, "LinearSVC")


def uplift_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC of four model families in both arms, on one split and one weighting."""
    with U.persisted(modelling_table(spark, root)) as data:
        parts = []
        for family, models in U.fit_family_models(data, U.FAMILIES, FEATURES).items():
            auc = U.held_out_auc(data, models)
            parts.append(auc.groupBy().agg(
                F.max(F.when(F.col("arm") == 1, F.col("auc"))).alias("treated_auc"),
                F.max(F.when(F.col("arm") == 0, F.col("auc"))).alias("untreated_auc"),
            ).select(F.lit(family).alias("model"), "treated_auc", "untreated_auc"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def uplift_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Two-model uplift of every valid customer: treated minus control probability."""
    with U.persisted(modelling_table(spark, root)) as data:
        models = U.fit_arm_models(data, "LogisticRegression", FEATURES)
        return U.uplift_scores(data, models[1], models[0])


def uplift_decile_report(spark: SparkSession, root: str) -> DataFrame:
    """Held-out check of the two-model uplift: observed outcome rates per decile of predicted uplift.

    Both arm models are fitted on the training rows only; every test customer
    of either arm is scored and put in a decile of predicted uplift (1 the
    highest). If the scores rank customers well, the observed treated minus
    control rate falls from the first decile to the last.
    """
    with U.persisted(modelling_table(spark, root)) as data:
        models = U.fit_arm_models(data, "LogisticRegression", FEATURES)
        test = data.where(F.col("split") == "test")
        scored = U.uplift_scores(test, models[1], models[0], keep=["arm", "label"])
        return U.decile_outcome_rates(U.uplift_deciles(scored))


def _propensity_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer with a valid treatment and all features; the outcome may be missing."""
    ok = F.col("treatment").isin(0, 1)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return read_table(spark, root, "experiment").where(ok).dropDuplicates(["id"])


def propensity_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Probability of treatment for every customer from an unregularised logistic model."""
    with U.persisted(_propensity_rows(spark, root)) as rows:
        return U.propensity_scores(rows, FEATURES)


def _with_propensity(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the score of the model that ``propensity_scoring`` fits, once for all segments."""
    with U.persisted(_propensity_rows(spark, root)) as known:
        return U.fit_propensity(known, FEATURES).scored(rows, "propensity")


def propensity_matching(spark: SparkSession, root: str) -> DataFrame:
    """Every treated customer with the untreated customer of nearest propensity; controls may serve many."""
    scored = _with_propensity(spark, root, load_clean_experiment(spark, root)).select("id", "propensity", "label", "treatment")
    scored = save_run(scored, f"{shared_folder(spark)}/propensity", new_run_id())
    treated, controls = (scored.where(F.col("treatment") == arm).drop("treatment") for arm in (1, 0))
    return nearest_matches(treated, controls, "propensity").select(
        "id", "propensity", "label", F.col("match.id").alias("control_id"),
        F.col("match.propensity").alias("control_propensity"), F.col("match.label").alias("control_label"))


def treatment_effect_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Effect of treatment per segment and overall, plain and corrected for who was treated."""
    return U.effect_by_weighting(_with_propensity(spark, root, load_clean_experiment(spark, root)), "segment")


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Difference between treated and untreated customers in every feature, before and after weighting."""
    return U.balance(_with_propensity(spark, root, _propensity_rows(spark, root)), FEATURES)


def uplift_qini_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How well each family's predicted uplift ranks held-out customers of both arms."""
    with U.persisted(modelling_table(spark, root)) as data:
        parts = []
        for family, models in U.fit_family_models(data, ("GBT", "MLP", "LogisticRegression"), FEATURES).items():
            scored = U.uplift_scores(data.where("split = 'test'"), models[1], models[0], keep=["arm", "label"])
            scored = save_run(scored, f"{shared_folder(spark)}/test_uplift", new_run_id())
            parts.append(U.qini(scored).select(F.lit(family).alias("model"), "test_rows", "qini"))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def treatment_policy_value(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rate to expect if nobody, everybody or only customers with positive predicted uplift were treated."""
    with U.persisted(modelling_table(spark, root)) as data:
        models = U.fit_arm_models(data, "LogisticRegression", FEATURES)
        scored = U.uplift_scores(data.where("split = 'test'"), models[1], models[0], keep=["arm", "label", *FEATURES])
    return U.policy_value(_with_propensity(spark, root, scored), {
        "nobody": F.lit(False), "everybody": F.lit(True), "model": F.col("uplift") > 0})


REGULARISATIONS = (0.0, 0.001, 0.01, 0.1)


def uplift_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    """What each regularisation reaches in cross-validation and on test rows; each arm's chosen model is saved."""
    run, base = new_run_id(), f"{shared_folder(spark)}/tuned_uplift_models"
    # Fits run side by side, so larger tasks still keep all executors busy, and fewer report to the driver.
    with U.persisted(modelling_table(spark, root), rows_per_task=U.FITS_AT_ONCE * U.ROWS_PER_TASK) as data:
        found, models = U.tune_arm_models(data, FEATURES, REGULARISATIONS)
        found = save_run(found, f"{base}/comparison", run)
    for best in found.where("chosen").collect():  # a row per arm
        models[best.arm, best.regularisation].save(f"{base}/run={run}/arm={best.arm}")
    return found


def persist_and_score(spark: SparkSession, root: str, model_dir: str) -> DataFrame:
    """Fit both arm models, save them under ``model_dir``, load them back and score every valid row."""
    with U.persisted(modelling_table(spark, root)) as data:
        models = U.fit_arm_models(data, "LogisticRegression", FEATURES)
        paths = {a: f"{model_dir.rstrip('/')}/arm={a}" for a in models}
        for a, m in models.items():
            m.save(paths[a])
        loaded = {a: U.OutcomeModel.load(paths[a], "LogisticRegression", FEATURES, tag=models[a].tag) for a in models}
        return U.uplift_scores(data, loaded[1], loaded[0])


def uplift_model_persist(spark: SparkSession, root: str) -> DataFrame:
    """Save and reload the arm models in a fresh folder of the shared storage, then score with them."""
    folder = f"{shared_folder(spark)}/uplift_models/run={new_run_id()}"
    return persist_and_score(spark, root, folder)
