"""Uplift and propensity modelling with Spark MLlib.

The two-model (T-learner) approach: fit one outcome model on treated rows and
one on control rows; a customer's uplift is the difference of the two
predicted probabilities. Models are MLlib pipelines (feature assembly plus a
classifier), so they can be saved and loaded whole. Every pipeline writes to
its own working columns, so two models can score the same rows in one chained
projection without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import product
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from decisio.operators.cumulative import running_by_value, running_totals, value_band_edges, with_band

Case = TypeVar("Case", bound=Hashable)
FAMILIES = ("GBT", "MLP", "LogisticRegression", "LinearSVC")
SEED = 42
FITS_AT_ONCE = 4
ROWS_PER_TASK = 100_000  # a fit passes over its rows up to a thousand times, so small tasks cost more than their work


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """``(label, rows, weight)`` with ``weight = N / rows`` for each label present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.select(F.col(label), F.col("rows"), (total / F.col("rows")).cast("double").alias("weight"))


def with_class_weights(df: DataFrame, weights: DataFrame, label: str = "label",
                       weight_col: str = "class_weight") -> DataFrame:
    """Attach each row's class weight; labels without a weight get NULL.

    ``weights`` has one row per label value (two for a binary outcome), so
    it is broadcast.
    """
    w = weights.select(F.col(label), F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label, "left")


def hash_unit(tag: str | Column, key: str) -> Column:
    """First 8 hex digits of ``md5(tag || ':' || key)`` as an unsigned integer over 2^32.

    A pure function of the tag and the key: the same value on every engine,
    rerun and partitioning.
    """
    tag_col = tag if isinstance(tag, Column) else F.lit(tag)
    digest = F.md5(F.concat(tag_col, F.lit(":"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def split_column(key: str = "id", seed: int = SEED, train: float = 0.8) -> Column:
    """``'train'`` with probability ``train``, else ``'test'``, from a seeded hash of the key."""
    return F.when(hash_unit(str(seed), key) < F.lit(train), F.lit("train")).otherwise(F.lit("test"))


def arm_outcome_rates(df: DataFrame, group: str, treatment: str = "treatment", label: str = "label",
                      extra: Sequence[Column] = ()) -> DataFrame:
    """Per ``group``: rows and mean outcome of each arm, and their difference ``uplift``.

    One aggregation with partial aggregation before the shuffle; a NULL group
    is its own group, and an empty arm gives a NULL rate. ``extra`` adds more
    aggregates to the same pass.
    """
    t, y = F.col(treatment), F.col(label)
    return df.groupBy(group).agg(
        *extra,
        F.sum(F.when(t == 1, 1).otherwise(0)).cast("bigint").alias("treated_rows"),
        F.sum(F.when(t == 0, 1).otherwise(0)).cast("bigint").alias("control_rows"),
        F.avg(F.when(t == 1, y)).alias("treated_rate"),
        F.avg(F.when(t == 0, y)).alias("control_rate"),
    ).withColumn("uplift", F.col("treated_rate") - F.col("control_rate"))


def _estimator(family: str, features_col: str, label: str, weight_col: str | None, prefix: str,
               n_features: int, params: dict):
    out = {"predictionCol": prefix + "prediction", "rawPredictionCol": prefix + "raw"}
    if family == "GBT":
        kw = dict(maxIter=100, maxDepth=7, subsamplingRate=0.8, seed=SEED)
        kw.update(params)
        est = GBTClassifier(featuresCol=features_col, labelCol=label, predictionCol=prefix + "prediction", **kw)
        est = est.setRawPredictionCol(prefix + "raw").setProbabilityCol(prefix + "prob")
    elif family == "MLP":
        kw = dict(layers=[n_features, 5, 2], stepSize=0.03, maxIter=200, seed=SEED)
        kw.update(params)
        est = MultilayerPerceptronClassifier(featuresCol=features_col, labelCol=label,
                                             probabilityCol=prefix + "prob", **out, **kw)
    elif family == "LogisticRegression":
        kw = dict(maxIter=100, regParam=0.1, elasticNetParam=0.5)
        kw.update(params)
        est = LogisticRegression(featuresCol=features_col, labelCol=label, probabilityCol=prefix + "prob",
                                 **out, **kw)
    elif family == "LinearSVC":
        kw = dict(maxIter=100, regParam=0.01)
        kw.update(params)
        est = LinearSVC(featuresCol=features_col, labelCol=label, **out, **kw)
    else:
        raise ValueError(f"unknown model family {family!r}; use one of {', '.join(FAMILIES)}")
    if weight_col is not None and family != "MLP":
        est = est.setWeightCol(weight_col)
    return est


class OutcomeModel:
    """An outcome classifier on named features, scoring into its own columns.

    ``family`` is one of GBT, MLP, LogisticRegression or LinearSVC with the
    standard settings (boosted trees: 100 rounds, depth 7, subsampling 0.8;
    perceptron: one hidden layer of 5, step 0.03, 200 iterations, never
    weighted; logistic: elastic net 0.1 / 0.5, 100 iterations; linear SVM:
    0.01, 100 iterations). ``params`` overrides them. The perceptron's input
    width is the number of features.
    """

    def __init__(self, family: str, features: Sequence[str], tag: str, label: str = "label",
                 weight_col: str | None = "class_weight", **params):
        if family not in FAMILIES:
            raise ValueError(f"unknown model family {family!r}; use one of {', '.join(FAMILIES)}")
        self.family = family
        self.features = list(features)
        self.tag = tag
        self.label = label
        self.weight_col = None if family == "MLP" else weight_col
        self.params = params
        self.model: PipelineModel | None = None

    @property
    def prefix(self) -> str:
        return f"__{self.tag}_"

    def pipeline(self) -> Pipeline:
        fcol = self.prefix + "features"
        assembler = VectorAssembler(inputCols=self.features, outputCol=fcol)
        est = _estimator(self.family, fcol, self.label, self.weight_col, self.prefix, len(self.features), self.params)
        return Pipeline(stages=[assembler, est])

    def fit(self, train: DataFrame, key: str | None = None, rows_per_task: int = ROWS_PER_TASK) -> OutcomeModel:
        """Fit on ``train``; refuses a training set with fewer than two label values.

        With ``key``, the rows are first dealt by it into tasks of about
        ``rows_per_task``. The many passes of a fit then start from that shuffle,
        not from the plan of ``train``, which every task would have to load anew.
        """
        low, high, rows = train.agg(F.min(self.label), F.max(self.label), F.count(F.lit(1))).first()
        if low == high:
            labels = 0 if low is None else 1
            raise ValueError(f"cannot fit {self.family}: training rows hold {labels} label value(s), need 2")
        if key is not None:
            used = dict.fromkeys(c for c in (key, *self.features, self.label, self.weight_col) if c is not None)
            train = dealt(train.select(*used), key, rows, rows_per_task)
        self.model = self.pipeline().fit(train)
        return self

    def _require(self):
        if self.model is None:
            raise ValueError("the model is not fitted; call fit() first")

    def transform(self, df: DataFrame) -> DataFrame:
        self._require()
        return self.model.transform(df)

    def score(self) -> Column:
        """The score column after :meth:`transform`: P(label = 1), or the SVM margin."""
        if self.family == "LinearSVC":
            return vector_to_array(F.col(self.prefix + "raw"))[1]
        return vector_to_array(F.col(self.prefix + "prob"))[1]

    def probability(self) -> Column:
        if self.family == "LinearSVC":
            raise ValueError("LinearSVC yields a margin, not a probability; it cannot score uplift")
        return self.score()

    def scored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with one added score column ``name``; working columns dropped."""
        out = self.transform(df).withColumn(name, self.score())
        return out.select(*df.columns, name)

    def save(self, path: str) -> None:
        """Write the fitted pipeline to ``path`` (any Hadoop URI), overwriting it."""
        self._require()
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, family: str, features: Sequence[str], tag: str, label: str = "label") -> OutcomeModel:
        """Restore a saved pipeline; a missing path raises ``FileNotFoundError``."""
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            raise FileNotFoundError(f"no saved model at {path}")
        model = cls(family, features, tag, label)
        model.model = PipelineModel.load(path)
        return model


def exact_auc(scored: DataFrame, score: str, label: str = "label", by: Sequence[str] = ("arm",)) -> DataFrame:
    """Exact ROC AUC per group, ties counted half; NULL when a class is empty.

    ``AUC = sum over positives of (negatives scoring lower + half the
    negatives scoring equal) / (P * N)``. Rows are first reduced to one row
    per (group, distinct score) with positive and negative counts; the
    negatives at or above each score come from the distributed running
    totals, so no group is sorted in one task.
    """
    by = list(by)
    per_score = scored.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("__pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("__neg"),
    )
    cum = running_totals(per_score, [], score, "__neg", by=by, sum_name="__neg_ge", count_name="__k",
                         sum_type="bigint")
    totals = per_score.groupBy(*by).agg(
        F.sum("__pos").cast("bigint").alias("positives"), F.sum("__neg").cast("bigint").alias("negatives")
    )
    joined = cum.join(totals, by)
    u = joined.groupBy(*by).agg(
        F.sum(F.col("__pos") * (F.col("negatives") - F.col("__neg_ge") + F.lit(0.5) * F.col("__neg"))).alias("__u"),
        F.first("positives").alias("positives"),
        F.first("negatives").alias("negatives"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return u.select(*by, "positives", "negatives", auc.alias("auc"))


def binned_auc(scored: DataFrame, score: str, label: str = "label", arm: str = "arm", num_bins: int = 1000):
    """ROC AUC per arm from MLlib's evaluator, whose curve is down-sampled to ``num_bins`` points.

    One evaluation per arm value present; counts are exact.
    """
    spark = scored.sparkSession
    counts = scored.groupBy(arm).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("negatives"),
    ).collect()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=num_bins)
    rows = []
    for r in counts:
        value = None
        if r["positives"] > 0 and r["negatives"] > 0:
            part = scored.where(F.col(arm) == r[arm]).select(F.col(score).cast("double"), F.col(label).cast("double"))
            value = float(evaluator.evaluate(part))
        rows.append((r[arm], r["positives"], r["negatives"], value))
    return spark.createDataFrame(rows, f"{arm} int, positives bigint, negatives bigint, auc double")


def dealt(df: DataFrame, key: str, rows: int, rows_per_task: int) -> DataFrame:
    """The ``rows`` rows of a table in tasks of about ``rows_per_task``, dealt by ``key`` and ordered by it in each."""
    return df.repartition(max(1, math.ceil(rows / rows_per_task)), key).sortWithinPartitions(key)


@contextmanager
def persisted(df: DataFrame, key: str = "id", rows_per_task: int = ROWS_PER_TASK) -> Iterator[DataFrame]:
    """Keep a table while several fits read it, and release it afterwards, also on failure.

    The rows are dealt by ``key`` into tasks of about ``rows_per_task`` and
    ordered in them, so a fit has as many tasks as its rows need, whatever the
    session's shuffles have, and samples the same rows each time.

    What is returned from the block reads the source again, so a later call
    never meets rows of an earlier load.
    """
    kept = dealt(df, key, df.count(), rows_per_task).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept.count()  # fits that start together would wait for each other's rows
        yield kept
    finally:
        kept.unpersist()


def fit_side_by_side(spark: SparkSession, fit: Callable[[Case], OutcomeModel], cases: Sequence[Case]) -> dict[Case, OutcomeModel]:
    """The model of each case, several fitted at a time: a fit is many short jobs, which leave executors idle."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return dict(zip(cases, pool.map(inheritable_thread_target(spark)(fit), cases), strict=True))


def fit_family_models(data: DataFrame, families: Sequence[str], features: Sequence[str], label: str = "label", arm: str = "arm",
                      split: str = "split", key: str = "id", **params) -> dict[str, dict[int, OutcomeModel]]:
    """Per family, one fitted outcome model per arm (1 treated, 0 control) on the arm's train rows."""
    def fit(case: tuple[str, int]) -> OutcomeModel:
        family, a = case
        train = data.where((F.col(arm) == a) & (F.col(split) == "train"))
        model = OutcomeModel(family, features, tag=f"{family.lower()}_{a}", label=label, **params)
        return model.fit(train, key, rows_per_task=2 * ROWS_PER_TASK)  # both arms at once keep the executors busy

    models = fit_side_by_side(data.sparkSession, fit, list(product(families, (1, 0))))
    return {family: {a: models[family, a] for a in (1, 0)} for family in families}


def fit_arm_models(data: DataFrame, family: str, features: Sequence[str], label: str = "label",
                   arm: str = "arm", split: str = "split", key: str = "id", **params) -> dict[int, OutcomeModel]:
    """One fitted outcome model per arm (1 treated, 0 control) on the arm's train rows."""
    return fit_family_models(data, [family], features, label, arm, split, key, **params)[family]


def held_out_auc(data: DataFrame, models: dict[int, OutcomeModel], label: str = "label", arm: str = "arm",
                 split: str = "split") -> DataFrame:
    """``(arm, n_train, n_test, auc)``: each arm's model scored on its own test rows."""
    sizes = data.groupBy(arm).agg(
        F.sum(F.when(F.col(split) == "train", 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col(split) == "test", 1).otherwise(0)).cast("bigint").alias("n_test"),
    )
    parts = []
    for a, model in models.items():
        test = data.where((F.col(arm) == a) & (F.col(split) == "test"))
        parts.append(model.scored(test, "__score").select(arm, label, "__score"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    auc = exact_auc(scored, "__score", label, by=[arm]).select(arm, "auc")
    return sizes.join(auc, arm, "left").select(F.col(arm).cast("int"), "n_train", "n_test", "auc")


def uplift_scores(df: DataFrame, treated: OutcomeModel, control: OutcomeModel, key: str = "id",
                  keep: Sequence[str] = ()) -> DataFrame:
    """``(key, *keep, treated_prob, untreated_prob, uplift)``: both models chained on the same rows."""
    treated.probability()
    control.probability()
    one = treated.scored(df, "treated_prob")
    both = control.scored(one, "untreated_prob")
    return both.select(key, *keep, "treated_prob", "untreated_prob",
                       (F.col("treated_prob") - F.col("untreated_prob")).alias("uplift"))


def uplift_deciles(scored: DataFrame, uplift: str = "uplift", bins: int = 10, name: str = "decile") -> DataFrame:
    """Rows with a predicted uplift, each with its bin of that uplift: 1 holds the highest.

    Bin edges are approximate quantiles (one map-side sketch, no sort), so
    equal predictions always share a bin and bins hold about ``1 / bins`` of
    the rows each; a prediction shared by many rows keeps them in one bin.
    """
    rows = scored.where(F.col(uplift).isNotNull() & ~F.isnan(uplift))
    edges = value_band_edges(rows, uplift, bins)
    return with_band(rows, uplift, edges, name).withColumn(name, F.col(name) + 1)


def decile_outcome_rates(binned: DataFrame, decile: str = "decile", arm: str = "arm", label: str = "label",
                         uplift: str = "uplift") -> DataFrame:
    """Per bin: rows, mean predicted uplift, observed rate in each arm and their difference."""
    rates = arm_outcome_rates(binned, decile, treatment=arm, label=label, extra=[
        F.count(F.lit(1)).alias("customers"), F.avg(uplift).alias("predicted_uplift"),
    ])
    return rates.select(
        decile, "customers", "predicted_uplift", "treated_rows", "control_rows",
        "treated_rate", "control_rate", F.col("uplift").alias("observed_uplift"),
    )


def fit_propensity(df: DataFrame, features: Sequence[str], treatment: str = "treatment") -> OutcomeModel:
    """Unweighted, unregularised logistic model of treatment on the features.

    The maximum-likelihood fit with an intercept (solved to a tight
    tolerance), so the mean score equals the treated share.
    """
    return OutcomeModel("LogisticRegression", features, tag="propensity", label=treatment, weight_col=None,
                        regParam=0.0, elasticNetParam=0.0, maxIter=1000, tol=1e-12).fit(df)


def propensity_scores(df: DataFrame, features: Sequence[str], treatment: str = "treatment",
                      key: str = "id", name: str = "propensity") -> DataFrame:
    """``(key, name)``: the probability of treatment of every row, from :func:`fit_propensity` on the same rows."""
    return fit_propensity(df, features, treatment).scored(df, name).select(key, name)


def qini(scored: DataFrame, uplift: str = "uplift", arm: str = "arm", label: str = "label") -> DataFrame:
    """``test_rows, qini``: how well predicted uplift ranks the rows, in one row.

    Rows are taken from the highest uplift down. What treatment has gained so far
    is the treated rows' outcomes less the controls', scaled to as many rows as
    are treated. The result is the area between that curve and a straight line to
    its end, over the squared number of rows; 0 for a constant uplift. Rows with
    equal uplift are taken together.
    """
    treated, hit = F.col(arm) == 1, F.col(label) == 1
    steps = scored.groupBy(uplift).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(treated).alias("n1"), F.count_if(treated & hit).alias("r1"),
        F.count_if(~treated).alias("n0"), F.count_if(~treated & hit).alias("r0"))
    taken = running_by_value(steps, uplift, {f"all_{name}": ("sum", name) for name in ("rows", "n1", "r1", "n0", "r0")})

    def gain(n1: Column, r1: Column, n0: Column, r0: Column) -> Column:
        return r1 - F.coalesce(F.try_divide(r0 * n1, n0), F.lit(0.0))

    now = [F.col(f"all_{name}") for name in ("n1", "r1", "n0", "r0")]
    last = [F.col(f"all_{name}") - F.col(name) for name in ("n1", "r1", "n0", "r0")]
    area = taken.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("test_rows"), F.sum(F.col("rows") * (gain(*now) + gain(*last)) / 2).alias("area"),
        F.max_by(gain(*now), "all_rows").alias("end"))
    total = F.col("test_rows")
    return area.select("test_rows", F.try_divide(F.col("area") - total * F.col("end") / 2, total * total).alias("qini"))


def effect_by_weighting(scored: DataFrame, group: str, propensity: str = "propensity", treatment: str = "treatment",
                        label: str = "label") -> DataFrame:
    """Effect of treatment on the outcome per ``group`` and, with a NULL group, over all rows.

    ``naive_effect`` is the plain difference of the arms' mean outcomes.
    ``adjusted_effect`` weighs each row by the inverse of the chance that it had of
    being in its arm. Both are NULL where an arm is empty.
    """
    t, y, e = F.col(treatment), F.col(label), F.col(propensity)
    weight = F.when(t == 1, 1 / e).otherwise(1 / (1 - e))

    def mean(arm: int, w: Column) -> Column:
        return F.try_divide(F.sum(F.when(t == arm, w * y)), F.sum(F.when(t == arm, w)))

    return scored.rollup(group).agg(
        F.count_if(t == 1).alias("treated_rows"), F.count_if(t == 0).alias("control_rows"),
        (mean(1, F.lit(1.0)) - mean(0, F.lit(1.0))).alias("naive_effect"),
        (mean(1, weight) - mean(0, weight)).alias("adjusted_effect"))


def balance(scored: DataFrame, features: Sequence[str], propensity: str = "propensity", treatment: str = "treatment") -> DataFrame:
    """How far treated and untreated rows differ in each feature, in standard deviations, before and after weighting.

    All features are measured in one pass. NULL where a feature is constant in
    both arms or an arm has fewer than two rows.
    """
    t, e = F.col(treatment), F.col(propensity)
    weight = F.when(t == 1, 1 / e).otherwise(1 / (1 - e))

    def measured(feature: str) -> Column:
        x = F.col(feature).cast("double")
        spread = F.sqrt((F.var_samp(F.when(t == 1, x)) + F.var_samp(F.when(t == 0, x))) / 2)
        raw = F.avg(F.when(t == 1, x)) - F.avg(F.when(t == 0, x))
        one, two = (F.try_divide(F.sum(F.when(t == arm, x * weight)), F.sum(F.when(t == arm, weight))) for arm in (1, 0))
        return F.struct(F.lit(feature).alias("feature"), F.try_divide(raw, spread).alias("raw_difference"),
                        F.try_divide(one - two, spread).alias("adjusted_difference"))

    rows = scored.agg(F.array(*map(measured, features)).alias("features")).select(F.inline("features"))
    return rows.withColumn("balanced", F.abs("adjusted_difference") < 0.1)


def policy_value(scored: DataFrame, policies: dict[str, Column], arm: str = "arm", label: str = "label",
                 propensity: str = "propensity") -> DataFrame:
    """Expected outcome rate under each policy, from rows that happened to be treated as it prescribes.

    ``policies`` maps a name to the condition under which it treats a row. A row
    that follows a policy is weighted by the inverse of the chance that it had of
    being in its arm. All policies are measured in one pass; the rate is NULL if no
    row follows.
    """
    treated, e = F.col(arm) == 1, F.col(propensity)
    weight = F.when(treated, 1 / e).otherwise(1 / (1 - e))

    def measured(name: str, treats: Column) -> Column:
        follows = treated == treats
        rate = F.try_divide(F.sum(F.when(follows, weight * F.col(label))), F.sum(F.when(follows, weight)))
        return F.struct(F.lit(name).alias("policy"), F.avg(treats.cast("int")).alias("treated_share"),
                        F.count_if(follows).alias("followed_rows"), rate.alias("outcome_rate"))

    return scored.agg(F.array(*(measured(*policy) for policy in policies.items())).alias("policies")).select(F.inline("policies"))


def tune_arm_models(data: DataFrame, features: Sequence[str], settings: Sequence[float], folds: int = 3, key: str = "id",
                    arm: str = "arm", split: str = "split") -> tuple[DataFrame, dict[tuple[int, float], OutcomeModel]]:
    """Cross-validated and held-out AUC of each arm's logistic model per regularisation, and the models fitted on all train rows.

    Folds follow from a hash of the key, the same for all settings. A row is
    scored only by models that have not seen it: train rows by those fitted on the
    other folds, test rows by those fitted on all train rows. ``chosen`` marks the
    highest ``cv_auc`` of an arm, at equal values the strongest regularisation.
    """
    def fit(case: tuple[int, int, int]) -> OutcomeModel:
        a, held, at = case
        train = rows.where((F.col(arm) == a) & (F.col("part") < folds) & (F.col("part") != held))
        return OutcomeModel("LogisticRegression", features, tag=f"arm{a}_{held}_{at}", regParam=settings[at]).fit(train)

    part = F.when(F.col(split) == "train", F.floor(hash_unit(f"{SEED}:fold", key) * folds)).otherwise(folds).cast("int")
    rows, scored = data.withColumn("part", part), []
    cases = list(product((1, 0), range(folds + 1), range(len(settings))))
    models = fit_side_by_side(data.sparkSession, fit, cases)
    for a in (1, 0):
        for held in range(folds + 1):
            tested = rows.where((F.col(arm) == a) & (F.col("part") == held)).select(arm, "part", "label", *features)
            for at in range(len(settings)):
                tested = models[a, held, at].scored(tested, f"score_{at}")
            each = F.array(*(F.struct(F.lit(float(v)).alias("regularisation"), F.col(f"score_{at}").alias("score"))
                             for at, v in enumerate(settings)))
            scored.append(tested.select(arm, "part", "label", F.inline(each)))
    auc = exact_auc(reduce(DataFrame.unionByName, scored), "score", by=[arm, "regularisation", "part"])
    found = auc.groupBy(arm, "regularisation").agg(
        F.avg(F.when(F.col("part") < folds, F.col("auc"))).alias("cv_auc"), F.max(F.when(F.col("part") == folds, F.col("auc"))).alias("test_auc"))
    best = Window.partitionBy(arm).orderBy(F.col("cv_auc").desc_nulls_last(), F.col("regularisation").desc())
    return found.withColumn("chosen", F.row_number().over(best) == 1), {
        (a, setting): models[a, folds, at] for a in (1, 0) for at, setting in enumerate(settings)}
