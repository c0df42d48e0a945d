"""Continuous ingest: keep a current table up to date from a feed read as a stream.

A feed (offer loads, observation loads) is a folder that receives parquet
files over time. ``start_feed`` reads it with Structured Streaming and, in
every micro-batch,

1. sets the batch's invalid rows aside in the table ``quarantine``, with their
   ``reason``;
2. reduces the batch's valid rows to the latest row per key (partial
   aggregation, one shuffle over the batch only) and upserts them into the
   table ``current``.

Both tables lie in one store (``decisio.sources.stored``) and change in one
commit. The current table is "latest ``loaded_at`` per key" over the parts of
the store (``read_current``), whose size follows the number of keys and not the
number of changes ever made. "Latest wins" is commutative, associative and
idempotent, so the result does not depend on batch boundaries, on the order
files arrive in, or on rows arriving late; no row is dropped for lateness
because no watermark ever expires a key.

Restarts: Spark keeps its progress (source offsets and committed batch ids) in
``<base>/checkpoint`` and replays the last uncommitted batch after a stop. The
store's commit names the batch that it holds, so a replay of a batch that did
get in changes nothing, and no row is lost or applied twice.

Every folder lives under ``base``, which should sit on storage every executor
and the driver share (``decisio.sources.storage.shared_folder``).
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from decisio.sources.ingest import (
    OBSERVATION_COLUMNS,
    OFFER_COLUMNS,
    latest_by_key,
    nan_to_null,
    offer_reason,
)
from decisio.sources.storage import exists
from decisio.sources.stored import Change, TableStore
from decisio.sources.tables import OBSERVATIONS, OFFER_LINES


@dataclass(frozen=True)
class FeedSpec:
    """How one feed becomes a current table."""

    name: str
    schema: T.StructType
    keys: list[str]
    order: str
    columns: list[str]                               # stored columns, ``order`` included
    output: list[str]                                # columns of the current table
    reason: Callable[[], Column] | None = None       # NULL for a valid row
    prepare: Callable[[DataFrame], DataFrame] | None = None


def _observation_prepare(rows: DataFrame) -> DataFrame:
    return rows.select("series_key", "t", "loaded_at", nan_to_null("y"), nan_to_null("x"))


OFFER_FEED = FeedSpec(
    name="offers",
    schema=OFFER_LINES,
    keys=["item_id"],
    order="loaded_at",
    columns=OFFER_COLUMNS,
    output=OFFER_COLUMNS,
    reason=offer_reason,
)

OBSERVATION_FEED = FeedSpec(
    name="observations",
    schema=OBSERVATIONS,
    keys=["series_key", "t"],
    order="loaded_at",
    columns=["series_key", "t", "loaded_at", "y", "x"],
    output=OBSERVATION_COLUMNS,
    prepare=_observation_prepare,
)


def feed_reader(spark: SparkSession, spec: FeedSpec, source: str, max_files_per_trigger: int | None = None,
                is_file: bool | None = None) -> DataFrame:
    """Stream the parquet files of ``source`` with the feed's declared schema.

    ``source`` is normally a folder that receives new files; files are taken
    oldest first, so a feed written in ``loaded_at`` order is read in that
    order. A single parquet file is streamed by watching its folder for that
    file name only.
    """
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file is None:
        is_file = _is_file(spark, source)
    if is_file:
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def batch_changes(spec: FeedSpec, batch: DataFrame) -> DataFrame:
    """The batch's latest valid row per key, with the feed's stored columns."""
    rows = batch
    if spec.reason is not None:
        rows = rows.where(spec.reason().isNull())
    if spec.prepare is not None:
        rows = spec.prepare(rows)
    return latest_by_key(rows, spec.keys, spec.order, spec.columns)


def batch_quarantine(spec: FeedSpec, batch: DataFrame) -> DataFrame | None:
    if spec.reason is None:
        return None
    return batch.withColumn("reason", spec.reason()).where(F.col("reason").isNotNull())


def _stream_id(spark: SparkSession, base: str) -> str:
    """The id that Spark gave the stream when it first started; a new checkpoint counts batches anew."""
    path = f"{base}/checkpoint/metadata"
    return json.loads(spark.read.text(path).first()[0])["id"] if exists(spark, path) else ""


def upsert_batch(spec: FeedSpec, base: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: quarantine, reduce and upsert one micro-batch.

    Calling it again with the same batch (a replay after a restart) changes
    nothing.
    """

    def latest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, spec.keys, spec.order, spec.columns)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store, writer = TableStore(spark, base), f"stream {_stream_id(spark, base)}"
        if store.progress.get(writer) == str(batch_id):
            return
        batch = batch.persist()
        try:
            changes = {"current": Change(batch_changes(spec, batch), latest)}
            bad = batch_quarantine(spec, batch)
            if bad is not None:
                changes["quarantine"] = Change(bad)
            store.change(changes, writer, str(batch_id))
        finally:
            batch.unpersist()

    return run


def start_feed(spark: SparkSession, spec: FeedSpec, source: str, base: str, *, available_now: bool = False,
               processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous ingest of ``source`` into the current table under ``base``.

    ``available_now`` consumes what is there and stops (a scheduled catch-up
    run); otherwise the query keeps running with ``processing_time`` between
    micro-batches. Restarting with the same ``base`` resumes from the last
    committed batch.
    """
    stream = feed_reader(spark, spec, source, max_files_per_trigger)
    writer = (
        stream.writeStream.queryName(f"{spec.name}_feed")
        .foreachBatch(upsert_batch(spec, base))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current(spark: SparkSession, spec: FeedSpec, base: str) -> DataFrame:
    """The current table: latest ``order`` per key."""
    fields = {field.name: field for field in spec.schema.fields}
    stored = TableStore(spark, base).read("current", T.StructType([fields[name] for name in spec.columns]))
    return latest_by_key(stored, spec.keys, spec.order, spec.columns).select(*spec.output)


def read_quarantine(spark: SparkSession, spec: FeedSpec, base: str) -> DataFrame:
    return TableStore(spark, base).read("quarantine", T.StructType([*spec.schema.fields, T.StructField("reason", T.StringType())]))
