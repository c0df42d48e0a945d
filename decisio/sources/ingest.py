"""Raw feeds to clean current tables: validate, quarantine, keep the latest load.

Each feed arrives raw: repeated rows, late corrections and invalid values.
The rules are the same in batch and in streaming (see ``decisio.streaming``):

* a row is valid or carries a quarantine ``reason``;
* the current row of a key is its valid row with the greatest ``loaded_at``,
  whatever order rows arrive in.

"Latest wins" is an aggregate ``max(struct(loaded_at, ...))`` per key, so it is
partially aggregated before the shuffle and a key with many corrections costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.sources.storage import new_run_id, save_run
from decisio.sources.tables import FEATURES, OBSERVATIONS, OFFER_LINES, SCHEMAS, read_csv, read_table

OFFER_COLUMNS = [f.name for f in OFFER_LINES.fields]


# -- offers -------------------------------------------------------------------

def offer_reason(value: str = "value", rate: str = "rate") -> Column:
    """Why an offer row is invalid, or NULL when it is valid."""
    v, r = F.col(value), F.col(rate)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(r.isNull(), F.lit("null_rate"))
        .when(v <= 0, F.lit("non_positive_value"))
        .when((r < 0) | (r > 1), F.lit("rate_out_of_range"))
    )


def quarantined_offers(raw: DataFrame) -> DataFrame:
    """Invalid offer rows with their ``reason``."""
    return raw.withColumn("reason", offer_reason()).where(F.col("reason").isNotNull())


def latest_by_key(rows: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows equal in keys and ``order`` must be copies of each other; ties are
    then broken on the remaining columns, so the result is deterministic.
    """
    payload = [order] + [c for c in columns if c not in keys and c != order]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("__best"))
    return best.select(*keys, *[F.col("__best." + c).alias(c) for c in payload]).select(*columns)


def current_offers(raw: DataFrame) -> DataFrame:
    """Current offer per ``item_id``: its latest valid row, columns unchanged.

    A later valid row replaces an earlier one whatever its ``listed_at``; an
    invalid row never removes a valid one; an item with only invalid rows has
    no current offer. NULL priority bands are kept.
    """
    valid = raw.where(offer_reason().isNull())
    return latest_by_key(valid, ["item_id"], "loaded_at", OFFER_COLUMNS)


def load_current_offers(spark: SparkSession, root: str) -> DataFrame:
    return current_offers(read_table(spark, root, "offer_lines"))


def write_current_offers(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Batch job: current offers to ``<out>/current_offers``, rejects to ``<out>/quarantine``.

    Each call writes new run folders; ``storage.read_latest`` reads the newest
    finished one.
    """
    raw, run = read_table(spark, root, "offer_lines"), new_run_id()
    save_run(quarantined_offers(raw), f"{out}/quarantine", run)
    return save_run(current_offers(raw), f"{out}/current_offers", run)


# -- observations ---------------------------------------------------------------

OBSERVATION_COLUMNS = ["series_key", "t", "y", "x"]


def nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def clean_panel(raw: DataFrame) -> DataFrame:
    """One point per (series_key, t): the row with the greatest ``loaded_at``.

    A correction replaces the earlier value however late it arrives. NaN
    becomes NULL; NULLs are kept.
    """
    rows = raw.select("series_key", "t", "loaded_at", nan_to_null("y"), nan_to_null("x"))
    return latest_by_key(rows, ["series_key", "t"], "loaded_at", ["series_key", "t", "loaded_at", "y", "x"]).select(
        *OBSERVATION_COLUMNS
    )


def load_clean_panel(spark: SparkSession, root: str) -> DataFrame:
    return clean_panel(read_table(spark, root, "observations"))


def write_clean_panel(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Batch job: the clean panel to a new run folder of ``<out>/clean_panel``."""
    return save_run(load_clean_panel(spark, root), f"{out}/clean_panel", new_run_id())


# -- experiment -----------------------------------------------------------------

def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def experiment_reason() -> Column:
    """Why an experiment row is unfit for modelling, or NULL when it is fit."""
    features_ok = None
    for c in FEATURES:
        features_ok = _finite(c) if features_ok is None else features_ok & _finite(c)
    return (
        F.when(~F.coalesce(F.col("treatment").isin(0, 1), F.lit(False)), F.lit("invalid_treatment"))
        .when(~F.coalesce(F.col("label").isin(0, 1), F.lit(False)), F.lit("invalid_label"))
        .when(~features_ok, F.lit("missing_feature"))
    )


def clean_experiment(raw: DataFrame) -> DataFrame:
    """One row per ``id`` among valid rows, columns unchanged.

    Rows equal in ``id`` are copies, so any one of them stands for the id.
    """
    return raw.where(experiment_reason().isNull()).dropDuplicates(["id"])


def load_clean_experiment(spark: SparkSession, root: str) -> DataFrame:
    return clean_experiment(read_table(spark, root, "experiment"))


def load_clean_experiment_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same clean rows from a CSV copy of the experiment table with a header row.

    The declared schema is applied at read time, so there is no inference pass
    and a column that does not parse becomes NULL and the row is quarantined.
    """
    return clean_experiment(read_csv(spark, path, SCHEMAS["experiment"]))


def write_clean_experiment(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Batch job: clean rows to ``<out>/experiment``, rejects to ``<out>/experiment_quarantine``, in new run folders."""
    raw, run = read_table(spark, root, "experiment"), new_run_id()
    rejected = raw.withColumn("reason", experiment_reason()).where(F.col("reason").isNotNull())
    save_run(rejected, f"{out}/experiment_quarantine", run)
    return save_run(clean_experiment(raw), f"{out}/experiment", run)
