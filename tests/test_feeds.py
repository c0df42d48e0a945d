import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from decisio.plans import causality, discounts, feeds
from decisio.sources.ingest import clean_panel, current_offers
from decisio.sources.stored import Change, TableStore
from decisio.sources.tables import read_table
from decisio.streaming.feeds import (
    OBSERVATION_FEED,
    OFFER_FEED,
    read_current,
    read_quarantine,
    start_feed,
    upsert_batch,
)


def _same(a, b):
    assert a.schema == b.schema
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _split_by_load(raw, folder, parts):
    """Write ``raw`` as ``parts`` files in ``loaded_at`` order, one folder per part.

    Each part goes to its own staging folder; the caller moves a part into the
    feed folder to make it arrive.
    """
    ranked = raw.withColumn("__part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    out = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"stage-{p}")
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        (name,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        out.append(os.path.join(path, name))
    return out


def _arrive(staged, feed, p):
    os.link(staged, os.path.join(feed, f"part-{p:03d}.parquet"))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_offer_feed_equals_batch_ingest(spark, request, which):
    root = request.getfixturevalue(which)
    _same(feeds.offer_feed_stream(spark, root), discounts.offer_ingest(spark, root))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_observation_feed_equals_batch_ingest(spark, request, which):
    root = request.getfixturevalue(which)
    _same(feeds.observation_stream_ingest(spark, root), causality.observation_ingest(spark, root))


def test_offer_feed_survives_restart_between_arrivals(spark, odd_root, scratch_dir):
    raw = read_table(spark, odd_root, "offer_lines")
    staged = _split_by_load(raw, scratch_dir, 4)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    base = os.path.join(scratch_dir, "offers")
    for p in (0, 1):
        _arrive(staged[p], feed, p)
    start_feed(spark, OFFER_FEED, feed, base, available_now=True, max_files_per_trigger=1).awaitTermination()
    half = read_current(spark, OFFER_FEED, base)
    assert half.count() > 0
    for p in (2, 3):
        _arrive(staged[p], feed, p)
    start_feed(spark, OFFER_FEED, feed, base, available_now=True, max_files_per_trigger=1).awaitTermination()
    _same(read_current(spark, OFFER_FEED, base), current_offers(raw))
    # Every raw row went through exactly one batch: valid + quarantined = raw.
    assert list(TableStore(spark, base).progress.values()) == ["3"]
    assert read_quarantine(spark, OFFER_FEED, base).count() == raw.where(
        F.col("value").isNull() | F.col("rate").isNull() | (F.col("value") <= 0)
        | (F.col("rate") < 0) | (F.col("rate") > 1)
    ).count()


def test_observation_feed_replays_uncommitted_batch_without_copies(spark, odd_root, scratch_dir):
    raw = read_table(spark, odd_root, "observations")
    staged = _split_by_load(raw, scratch_dir, 3)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    base = os.path.join(scratch_dir, "panel")
    for p in range(3):
        _arrive(staged[p], feed, p)
    start_feed(spark, OBSERVATION_FEED, feed, base, available_now=True, max_files_per_trigger=1).awaitTermination()
    before = TableStore(spark, base).parts
    # Simulate a stop after the last batch wrote its output but before Spark
    # recorded the commit: the restart must run that batch again.
    commits = os.path.join(base, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    start_feed(spark, OBSERVATION_FEED, feed, base, available_now=True, max_files_per_trigger=1).awaitTermination()
    assert os.path.exists(os.path.join(commits, str(last)))
    assert TableStore(spark, base).parts == before
    _same(read_current(spark, OBSERVATION_FEED, base), clean_panel(raw))


def test_upsert_batch_is_idempotent(spark, small_root, scratch_dir):
    raw = read_table(spark, small_root, "offer_lines")
    base = os.path.join(scratch_dir, "offers")
    run = upsert_batch(OFFER_FEED, base)
    run(raw, 7)
    first = TableStore(spark, base).parts
    run(raw, 7)
    assert TableStore(spark, base).parts == first
    _same(read_current(spark, OFFER_FEED, base), current_offers(raw))


def test_late_row_never_replaces_newer_current_row(spark, scratch_dir):
    schema = "item_id long, campaign_id long, cluster1 int, cluster2 int, value decimal(18,2), " \
             "rate decimal(9,4), listed_at timestamp_ntz, loaded_at timestamp_ntz"
    newer = spark.sql(
        "SELECT 1L item_id, 10L campaign_id, 1 cluster1, 1 cluster2, 50.00BD value, 0.1000BD rate, "
        "TIMESTAMP_NTZ'2026-01-01 00:00:00' listed_at, TIMESTAMP_NTZ'2026-01-03 00:00:00' loaded_at"
    ).to(spark.createDataFrame([], schema).schema)
    late = spark.sql(
        "SELECT 1L item_id, 10L campaign_id, 1 cluster1, 1 cluster2, 70.00BD value, 0.2000BD rate, "
        "TIMESTAMP_NTZ'2026-01-01 00:00:00' listed_at, TIMESTAMP_NTZ'2026-01-02 00:00:00' loaded_at"
    ).to(newer.schema)
    base = os.path.join(scratch_dir, "offers")
    run = upsert_batch(OFFER_FEED, base)
    run(newer, 0)
    run(late, 1)
    (row,) = read_current(spark, OFFER_FEED, base).collect()
    assert str(row.value) == "50.00"


def test_stored_rows_follow_the_keys_and_not_the_changes(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)

    def latest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    for n in range(12):
        rows = spark.range(40 if n == 0 else 7).select((F.col("id") * (n % 3 + 1)).alias("k"), F.lit(n).alias("v"))
        store.change({"t": Change(rows, latest), "log": Change(rows.limit(1))}, "test", str(n))
    again = TableStore(spark, scratch_dir)
    assert again.parts == store.parts and again.progress == {"test": "11"}
    rows = again.read("t", rows.schema)
    assert rows.count() < 80 and len([p for p in again.parts if p.name == "t"]) <= 4
    want = {k: 0 for k in range(40)} | {k * (n % 3 + 1): n for n in range(1, 12) for k in range(7)}
    assert {r.k: r.v for r in latest(rows).collect()} == want
    assert again.read("log", rows.schema).count() == 12


def test_a_stop_before_the_commit_leaves_the_tables_as_they_were(spark, scratch_dir, monkeypatch):
    store, rows = TableStore(spark, scratch_dir), spark.range(5)
    store.change({"t": Change(rows)}, "test", "1")
    monkeypatch.setattr("decisio.sources.stored.write_run", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.change({"t": Change(rows)}, "test", "2")
    assert store.parts == TableStore(spark, scratch_dir).parts and store.progress == {"test": "1"}
    assert store.read("t", rows.schema).count() == 5
