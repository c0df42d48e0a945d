"""Continuous ingest jobs: the current offers table and the clean observation panel.

Each job streams its feed into a fresh folder under the session's shared
folder, consumes everything available, and returns the maintained table. In
production the same ``start_feed`` call runs with a processing-time trigger
against a fixed folder and is simply restarted after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decisio.sources.storage import new_run_id, shared_folder
from decisio.sources.tables import table_path
from decisio.streaming.feeds import OBSERVATION_FEED, OFFER_FEED, FeedSpec, read_current, start_feed


def _catch_up(spark: SparkSession, spec: FeedSpec, source: str) -> DataFrame:
    base = f"{shared_folder(spark)}/streams/{spec.name}/run={new_run_id()}"
    start_feed(spark, spec, source, base, available_now=True).awaitTermination()
    return read_current(spark, spec, base)


def offer_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current offers maintained from the offer feed read as a stream."""
    return _catch_up(spark, OFFER_FEED, table_path(root, "offer_lines"))


def observation_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean observation panel maintained from the observation feed read as a stream."""
    return _catch_up(spark, OBSERVATION_FEED, table_path(root, "observations"))
