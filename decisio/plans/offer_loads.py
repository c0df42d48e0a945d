"""The offer feed over time: daily loads into a stored table, and the history of every offer."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decisio.sources.ingest import OFFER_COLUMNS, latest_by_key, offer_reason
from decisio.sources.storage import new_run_id, save_run, shared_folder
from decisio.sources.stored import Change, TableStore
from decisio.sources.tables import OFFER_LINES, read_table

LOAD_LOG = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("received", T.LongType()),
    T.StructField("invalid", T.LongType()),
    T.StructField("new_items", T.LongType()),
    T.StructField("updated_items", T.LongType()),
    T.StructField("current_items", T.LongType()),
    T.StructField("current_gross", T.DecimalType(38, 2)),
])
DAILY = "daily load"
BLOCK_DAYS = 7


def _latest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["item_id"], "loaded_at", OFFER_COLUMNS)


def stored_offers(store: TableStore) -> DataFrame:
    """The current offers of a store: one row per item, its latest valid one."""
    return _latest(store.read("current", OFFER_LINES))


def load_log(store: TableStore) -> DataFrame:
    """What each load date changed, one row per date."""
    return store.read("load_log", LOAD_LOG)


def _logged(rows: DataFrame, before: DataFrame, log: DataFrame) -> DataFrame:
    """Log rows of all dates in ``rows``, as if each had been loaded on its own.

    An item that changes on many dates has one row per date, so no task sees more
    of one item than there are dates.
    """
    valid = F.col("reason").isNull()
    received = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("received"))
    invalid = rows.where(~valid).distinct().groupBy("load_date").agg(F.count(F.lit(1)).alias("invalid"))
    last = rows.where(valid).groupBy("item_id", "load_date").agg(F.max(F.struct("loaded_at", "value")).alias("last"))
    states = last.select("item_id", "load_date", "last.value").unionByName(
        before.select("item_id", F.lit(None).cast("date").alias("load_date"), "value"))
    steps = states.withColumn("old", F.lag("value").over(Window.partitionBy("item_id").orderBy("load_date")))
    moved = steps.where("load_date IS NOT NULL").groupBy("load_date").agg(
        F.count_if(F.col("old").isNull()).alias("new_items"), F.count_if(F.col("old").isNotNull()).alias("updated_items"),
        F.sum(F.col("value") - F.coalesce("old", F.lit(0))).alias("gross"))
    so_far = log.agg(F.max_by(F.struct("current_items", "current_gross"), "load_date").alias("at")).first().at
    items, gross = so_far or (0, 0)
    by_date = Window.orderBy("load_date")  # a row per date
    filled = received.join(invalid, "load_date", "left").join(moved, "load_date", "left").na.fill(0)
    return filled.select(
        "load_date", "received", "invalid", "new_items", "updated_items",
        (F.sum("new_items").over(by_date) + items).alias("current_items"),
        (F.sum("gross").over(by_date) + F.lit(gross)).cast("decimal(38,2)").alias("current_gross"))


def load_offers(store: TableStore, feed: DataFrame, through: datetime.date | None = None) -> None:
    """Load the dates of ``feed`` that the store does not hold yet, up to ``through``, in date order.

    A row's date is that of its ``loaded_at``. All waiting dates go in with one
    commit: current offers upserted by item, invalid rows with their reason in
    ``quarantine``, and a log row per date. A stop before the commit leaves the
    store as it was. Dates up to the last one loaded are not read again, so a date
    should be loaded once it is over.
    """
    day = F.to_date("loaded_at")
    rows = feed.select(*OFFER_COLUMNS)
    if DAILY in store.progress:
        # Said of the column itself, so that the scan skips files of earlier dates.
        done = datetime.date.fromisoformat(store.progress[DAILY]) + datetime.timedelta(days=1)
        rows = rows.where(F.col("loaded_at") >= F.lit(str(done)).cast("timestamp_ntz"))
    if through:
        rows = rows.where(F.col("loaded_at") < F.lit(str(through + datetime.timedelta(days=1))).cast("timestamp_ntz"))
    reached = rows.agg(F.max(day)).first()[0]
    if reached is None:
        return
    judged = rows.withColumn("load_date", day).withColumn("reason", offer_reason())
    store.change({
        "load_log": Change(_logged(judged, stored_offers(store), load_log(store)).to(LOAD_LOG)),
        "quarantine": Change(judged.where("reason IS NOT NULL").drop("load_date")),
        "current": Change(_latest(rows.where(offer_reason().isNull())), _latest),
    }, DAILY, str(reached))


def offer_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole offer feed into a new store of current offers; the result is the log of all dates."""
    store = TableStore(spark, f"{shared_folder(spark)}/offers/store={new_run_id()}")
    load_offers(store, read_table(spark, root, "offer_lines"))
    return load_log(store)


def offer_versions(raw: DataFrame) -> DataFrame:
    """Every valid version of every offer with the time it was in force.

    A version holds from its ``loaded_at`` until that of the item's next one.
    Versions are ordered inside blocks of a week; the last of a block looks up the
    start of the item's next block. An item with very many versions is thus
    spread over many tasks.
    """
    valid = raw.where(offer_reason().isNull()).dropDuplicates(["item_id", "loaded_at"])
    versions = valid.withColumn("block", F.floor(F.unix_date(F.to_date("loaded_at")) / BLOCK_DAYS))
    starts = versions.groupBy("item_id", "block").agg(F.min("loaded_at").alias("start"))
    starts = starts.select("item_id", "block", F.lead("start").over(Window.partitionBy("item_id").orderBy("block")).alias("after"))
    following = F.lead("loaded_at").over(Window.partitionBy("item_id", "block").orderBy("loaded_at"))
    dated = versions.withColumn("following", following).join(starts, ["item_id", "block"])
    dated = dated.withColumn("valid_to", F.coalesce("following", "after"))
    return dated.select(
        "item_id", F.col("loaded_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "campaign_id", "cluster1", "cluster2", "value", "rate", "listed_at")


def offers_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The offers that were current at a moment, as the feed table names their columns."""
    at = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
    then = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return then.withColumnRenamed("valid_from", "loaded_at").select(*OFFER_COLUMNS)


def offer_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all offers to a new folder of the shared storage and read it back."""
    return save_run(offer_versions(read_table(spark, root, "offer_lines")), f"{shared_folder(spark)}/offer_history", new_run_id())
