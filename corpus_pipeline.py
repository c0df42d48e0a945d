"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, and writes its own
result before the next one starts; the table before it is deleted then. All stages but the last return documents
with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decisio.llm.common import SideTables, read_table
from decisio.llm.decontamination import drop_contaminated
from decisio.llm.exact_dedup import drop_copies
from decisio.llm.near_duplicates import drop_near_duplicates
from decisio.llm.pieces import default_model, encode
from decisio.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier chain calls toxic go."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts one stays."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies one stays: five-word shingles, similarity 0.8."""
    return drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat a benchmark passage go."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents as piece ids."""
    return encode(docs, default_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_texts),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents in ``root``; the result is the last stage's."""
    side = SideTables(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = side.keep_last(stage(spark, docs, root))
    return docs
