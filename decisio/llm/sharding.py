"""Shards of near equal size, with equal texts kept together.

Longest processing time first: groups are taken from large to small, and each
goes to the shard that holds least so far, read from a heap. A corpus has more
groups than one heap should see, so those below a small share of a shard are
first combined, by hash, into bundles of about that share. The heap then takes
a bounded number of parts however large the corpus is, and the shards end up
within about one bundle of each other.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decisio.llm.common import SideTables, read_table, text_of

PARTS = 1000  # a group of at least this fraction of a shard is placed on its own; smaller ones travel in bundles
OVERHEAD = 16  # bytes that a row takes beside its text
ROWS_NUMBERED_AT_ONCE = 100_000


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each part; of shards that hold equally much, the lowest number comes first."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for part in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, placed[part] = loads[0]
        heapq.heapreplace(loads, (load + sizes[part], placed[part]))
    return placed


def place_groups(groups: DataFrame, shards: int, parts: int = PARTS) -> DataFrame:
    """``group, shard`` for every row of ``groups`` (columns ``group`` long, ``bytes`` long).

    At most ``2 * shards * parts + 1`` parts reach the heap on the driver: groups
    of a share or more, and bundles of the others. A group larger than a whole
    shard should be stays in one piece; the other shards then share the rest.
    """
    spark = groups.sparkSession
    share = max(1, (groups.agg(F.sum("bytes")).first()[0] or 0) // (shards * parts))
    alone = F.col("bytes") >= share
    small = groups.where(~alone).agg(F.sum("bytes")).first()[0] or 0
    part = F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(small // share + 1)))
    parted = groups.select("group", "bytes", alone.alias("alone"), part.alias("part"))
    sizes = parted.groupBy("alone", "part").agg(F.sum("bytes").alias("bytes")).orderBy("alone", "part").toArrow()
    placed = longest_first(sizes.column("bytes").to_pylist(), shards)
    table = sizes.drop(["bytes"]).append_column("shard", pa.array(placed, pa.int32()))
    return parted.join(spark.createDataFrame(table), ["alone", "part"]).select("group", "shard")


def shard_documents(docs: DataFrame, shards: int, parts: int = PARTS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text in UTF-8 plus a fixed overhead. Rows with equal texts
    share a shard; NULL counts as the empty text. ``slot`` numbers the rows of a
    shard from 0 without gaps, in an order that is mixed but repeatable. Repeated
    rows and NULL ids get slots of their own. An empty table gives no rows.
    """
    side = SideTables(docs.sparkSession, "sharding")
    text = text_of("text")
    # Two texts with one 64-bit hash would only share a shard, so the texts need not travel.
    rows = side.keep(docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                                 F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")))
    groups = side.keep(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    mixed = F.xxhash64("doc_id", "text_crc32", F.lit("slot"))
    placed = side.keep(rows.join(side.keep(place_groups(groups, shards, parts)), "group").select(
        "doc_id", "size", "text_crc32", "shard", mixed.alias("mixed")))
    side.drop(placed)

    # Slots follow the mixed hash. Its leading bits cut each shard into stretches that are numbered apart.
    stretches = max(1, placed.count() // ROWS_NUMBERED_AT_ONCE)
    stretch = F.shiftrightunsigned("mixed", 32) * stretches
    placed = placed.withColumn("stretch", F.shiftrightunsigned(stretch, 32))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("mixed", "doc_id", "text_crc32"))
    return placed.withColumn("number", within).join(offsets, ["shard", "stretch"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its place in one of 40 shards of near equal size."""
    sharded = shard_documents(read_table(spark, root, "documents"), shards=40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
