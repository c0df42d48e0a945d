"""Batch jobs: what they write, where, and what a rerun leaves."""

import glob
import os
from decisio.plans import discounts
from decisio.sources import ingest
from decisio.sources.storage import latest_run, read_latest, write_run


def rows(df):
    return sorted(map(str, df.collect()))


def test_offer_job_writes_tables_and_quarantine(spark, odd_root, scratch_dir):
    first = ingest.write_current_offers(spark, odd_root, scratch_dir)
    assert rows(first) == rows(ingest.load_current_offers(spark, odd_root))
    raw = spark.read.parquet(f"{odd_root}/offer_lines.parquet")
    assert rows(read_latest(spark, f"{scratch_dir}/quarantine")) == rows(ingest.quarantined_offers(raw))


def test_unfinished_run_is_passed_over(spark, odd_root, scratch_dir):
    ingest.write_clean_experiment(spark, odd_root, scratch_dir)
    done = latest_run(spark, f"{scratch_dir}/experiment")
    stopped = write_run(spark.range(3), f"{scratch_dir}/experiment")
    os.remove(f"{stopped}/_SUCCESS")  # as if the job had stopped while it wrote
    assert latest_run(spark, f"{scratch_dir}/experiment") == done
    again = ingest.write_clean_experiment(spark, odd_root, scratch_dir)
    assert latest_run(spark, f"{scratch_dir}/experiment") > done
    assert rows(read_latest(spark, f"{scratch_dir}/experiment")) == rows(again) == rows(spark.read.parquet(done))


def test_campaign_allocation_has_few_files_per_campaign(spark, small_root, scratch_dir):
    written = discounts.run_discount_allocation(spark, small_root, scratch_dir, by=("campaign_id",))
    assert written.count() == ingest.load_current_offers(spark, small_root).count()
    run = latest_run(spark, f"{scratch_dir}/allocated_offers").removeprefix("file:")
    folders = glob.glob(f"{run}/campaign_id=*")
    assert len(folders) == written.select("campaign_id").distinct().count()
    assert all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in folders)
    assert read_latest(spark, f"{scratch_dir}/allocation_audit").count() > 0
