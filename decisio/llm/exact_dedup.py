"""Exact deduplication: equal texts found by a 128-bit content hash and proved byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.llm.common import SideTables, read_table, text_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(text_of(text), WHITE_SPACE, " ")


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Rows are grouped by ``digest`` (128 bits) together with the text itself, so
    two texts that only share a digest never meet in a group: Spark compares
    the key's bytes. Copies are combined before the shuffle, and only groups of
    two or more are joined back, so a text with very many copies costs one row
    per task.

    Returns ``doc_id, keep_id`` (smallest id of the group), ``group_size, kept,
    content`` (the normalised text). NULL ids lose against any id. Rows that
    repeat the smallest id are all marked kept; ``drop_copies`` keeps one.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), normalised(text_column).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    # Written before the join, so that Spark can split a text that much of the table shares.
    groups = SideTables(docs.sparkSession, "copies").keep(
        rows.groupBy("digest", "content")
        .agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    return rows.join(groups, ["digest", "content"], "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("copies").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("smallest"))).alias("kept"),
        "content",
    )


def drop_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts the row with the smallest id stays, whole."""
    content = normalised(text_column)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    order = F.struct(F.col(id_column).isNull(), F.col(id_column))
    kept = (
        docs.select(digest(content).alias("digest"), content.alias("content"), row.alias("row"), order.alias("order"))
        .groupBy("digest", "content")
        .agg(F.min_by("row", "order").alias("row"))
    )
    return kept.select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the SHA-256 of its normalised text."""
    marked = mark_copies(read_table(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.sha2("content", 256).alias("text_sha256"))
