"""AHP ranking jobs: judgment validation, weights, scores, ranks and rescaled views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.operators import ranking as H
from decisio.session import checkpointed
from decisio.sources.storage import new_run_id, save_run, shared_folder
from decisio.sources.tables import CRITERIA, read_table


def _inputs(spark: SparkSession, root: str):
    judgments = read_table(spark, root, "judgments")
    tree = read_table(spark, root, "criteria_tree")
    return judgments, tree


def ahp_judgment_check(spark: SparkSession, root: str) -> DataFrame:
    """Status of every model's comparison sets before any weight is computed."""
    judgments, tree = _inputs(spark, root)
    return H.judgment_check(judgments, tree)


def ahp_local_weights(spark: SparkSession, root: str) -> DataFrame:
    """Local weight of every criterion under its parent, per model."""
    judgments, tree = _inputs(spark, root)
    return H.local_weights(judgments, tree)


def ahp_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Consistency report of every valid comparison set."""
    judgments, tree = _inputs(spark, root)
    return H.consistency(judgments, tree)


def _global(spark: SparkSession, root: str) -> DataFrame:
    """Leaf weights per model, materialised once: scoring reads them in several branches."""
    judgments, tree = _inputs(spark, root)
    return checkpointed(H.global_weights(H.local_weights(judgments, tree), tree))


def ahp_global_weights(spark: SparkSession, root: str) -> DataFrame:
    """Global weight of every leaf criterion per model."""
    return _global(spark, root)


def criteria_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each criterion of every alternative over its model's total."""
    return H.normalize(read_table(spark, root, "alternatives"), CRITERIA)


def scored_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Weighted terms ``w_<criterion>`` and the score of every alternative."""
    normalized = H.normalize(read_table(spark, root, "alternatives"), CRITERIA)
    return H.score(normalized, _global(spark, root), CRITERIA)


def ahp_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every alternative under its model's weights."""
    return scored_alternatives(spark, root).select("alt_id", "model_id", "score")


def ahp_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every alternative within its model, best first; ties share."""
    scores = scored_alternatives(spark, root).select("alt_id", "model_id", "score")
    return H.rank_within(scores, "score", by=["model_id"])


def ahp_top_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """The five best alternatives of every model, ties broken by alt_id."""
    scores = scored_alternatives(spark, root).where(F.col("score").isNotNull())
    top = H.top_k(scores.select("model_id", "alt_id", "score"), ["model_id"],
                  [F.col("score").desc(), F.col("alt_id").asc()], 5, salt_on="alt_id")
    return top.select("model_id", "position", "alt_id", "score")


def _rescaled(spark: SparkSession, root: str, mode: str) -> DataFrame:
    scored = scored_alternatives(spark, root)
    terms = scored.select("alt_id", "model_id", *[F.col("w_" + c).alias(c) for c in CRITERIA], "score")
    return H.rescale(terms, CRITERIA + ["score"], mode=mode).select("alt_id", "model_id", *CRITERIA, "score")


def ahp_log_rescale(spark: SparkSession, root: str) -> DataFrame:
    """Log-rescaled weighted criteria and score against each model's maximum."""
    return _rescaled(spark, root, "log")


def ahp_max_rescale(spark: SparkSession, root: str) -> DataFrame:
    """Weighted criteria and score over each model's maximum."""
    return _rescaled(spark, root, "max")


def ahp_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Whole ranking: score, rank and log-rescaled score of every alternative."""
    # Written once: the ranking reads it in several branches and joins on the score itself.
    scores = checkpointed(scored_alternatives(spark, root).select("alt_id", "model_id", "score"))
    ranked = H.rank_within(scores, "score", by=["model_id"]).withColumn("score_log", F.col("score"))
    return H.rescale(ranked, ["score_log"], mode="log").select("alt_id", "model_id", "score", "rank", "score_log")


def ahp_group_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Score and rank of every alternative by weights pooled over all raters, beside its own model's rank.

    The pooled weights are written to a new folder of the shared storage first.
    """
    judgments, tree = _inputs(spark, root)
    pooled = checkpointed(H.pooled_judgments(judgments, H.judgment_check(judgments, tree)))
    weights = save_run(H.global_weights(H.local_weights(pooled, tree), tree), f"{shared_folder(spark)}/group_weights", new_run_id())
    normalized = H.normalize(read_table(spark, root, "alternatives"), CRITERIA)
    shared = weights.select(F.collect_list(F.struct("name", "weight"))).scalar()  # a row per criterion
    per_model = normalized.select("model_id").distinct().select("model_id", F.inline(shared))
    scores = checkpointed(H.score(normalized, per_model, CRITERIA).select("alt_id", "model_id", F.col("score").alias("group_score")))
    ranked = H.rank_within(scores, "group_score", by=["model_id"], name="group_rank")
    own = ahp_rank(spark, root).select("alt_id", F.col("rank").alias("own_rank"))
    return ranked.join(own, "alt_id").select("alt_id", "model_id", "group_score", "group_rank", "own_rank")


def ahp_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """For every model and criterion: would another alternative win if the criterion did not count?"""
    return H.decisive_criteria(checkpointed(scored_alternatives(spark, root)), CRITERIA)


def run_ahp_ranking(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Batch job: judgment status, consistency and ranked alternatives, in new run folders under ``out``."""
    judgments, tree = _inputs(spark, root)
    run = new_run_id()
    status = save_run(H.judgment_check(judgments, tree), f"{out}/judgment_status", run)
    save_run(H.consistency(judgments, tree, status), f"{out}/consistency", run)
    return save_run(ahp_ranking(spark, root), f"{out}/ranked_alternatives", run)


# Global criterion weights derived from the standard judgments: cost -> price;
# quality -> product, service, documentation; lead time -> lead time, flexibility.
SUPPLIER_WEIGHTS = {
    "price": 0.3932,
    "product": 0.1170112,
    "service": 0.114366,
    "documentation": 0.0798228,
    "lead_time": 0.19707652,
    "flexibility": 0.09852348,
}


def _distinct_per_supplier(li: DataFrame, expr, name: str) -> DataFrame:
    """Distinct non-null values of ``expr`` per supplier.

    Deduplicated per (supplier, value) with a map-side partial aggregate
    before the shuffle, then counted; one such pass per measure is cheaper
    than a multi-distinct aggregate, which copies every row once per measure.
    """
    pairs = li.select("l_suppkey", expr.alias("__v")).where(F.col("__v").isNotNull()).distinct()
    return pairs.groupBy("l_suppkey").agg(F.count(F.lit(1)).cast("double").alias(name))


def supplier_ahp_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers ranked by six order-line aggregates under the standard criterion weights."""
    li = read_table(spark, root, "lineitem").where(F.col("l_suppkey").isNotNull())
    crit = li.groupBy("l_suppkey").agg(
        F.sum("l_extendedprice").alias("price"),
        F.sum("l_quantity").alias("product"),
        F.count(F.lit(1)).cast("double").alias("service"),
    )
    distinct_counts = {
        "documentation": F.col("l_orderkey"),
        "lead_time": F.col("l_partkey"),
        "flexibility": F.to_date("l_shipdate"),
    }
    for name, expr in distinct_counts.items():
        crit = crit.join(_distinct_per_supplier(li, expr, name), "l_suppkey", "left")
    crit = crit.select("l_suppkey", "price", "product", "service",
                       *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in distinct_counts])
    # One row per supplier: bounded by the supplier table, read by several branches below.
    crit = checkpointed(crit)
    totals = crit.select(F.struct(*[F.sum(c).alias(c) for c in CRITERIA])).scalar()
    score = F.lit(0.0)
    for c in CRITERIA:
        term = F.lit(SUPPLIER_WEIGHTS[c]) * F.try_divide(F.col(c), totals[c])
        score = score + F.coalesce(term, F.lit(0.0))
    scored = checkpointed(crit.select("l_suppkey", score.alias("score")))
    return H.rank_within(scored, "score").select("l_suppkey", "score", "rank")
