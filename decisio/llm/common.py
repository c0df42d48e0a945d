"""What the corpus operators share: table reading, materialised side tables, row keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.session import checkpoint_dir


class Kept:
    """Decorates a function of hashable arguments: results of the last calls are kept.

    Unlike ``functools.lru_cache`` it is sent to Python workers by value, without
    its results, so the workers need no copy of this package.
    """

    def __init__(self, make: Callable, most: int = 8):
        self.make, self.most, self.held = make, most, {}

    def __call__(self, *args: Any) -> Any:
        if args not in self.held:
            if len(self.held) >= self.most:
                self.held.pop(next(iter(self.held)))
            self.held[args] = self.make(*args)
        return self.held[args]

    def __reduce__(self) -> tuple:
        return Kept, (self.make, self.most)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_of(column: str | Column) -> Column:
    """The text with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def shared_path(spark: SparkSession, label: str) -> str:
    """A new folder name under the checkpoint folder that all executors share."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


class SideTables:
    """Intermediate tables as Parquet in the shared checkpoint folder.

    Later plans start from the files, so a lost executor does not repeat the
    work before them, and the planner knows the table's size when it chooses
    between a broadcast and a shuffle. An operator deletes its tables once its
    result no longer reads them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.made = spark, label, []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and read it back."""
        path = shared_path(self.spark, self.label)
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((kept, path))
        return kept

    def drop(self, *but: DataFrame) -> None:
        """Delete the tables written so far, except those given; call it when nothing reads them any more."""
        still_read = [any(table is one for one in but) for table, _ in self.made]
        for (_, path), stays in zip(self.made, still_read, strict=True):
            if not stays:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.made = [made for made, stays in zip(self.made, still_read, strict=True) if stays]

    def keep_last(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and delete the tables before it, which only ``df`` still read."""
        kept = self.keep(df)
        self.drop(kept)
        return kept


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Tells rows apart when ids are missing or repeated: a 128-bit hash of id and text.

    Rows that agree in both get the same key, and every operator gives such
    repeated rows the same result. NULL and the empty text count as equal.
    """
    identity = text_of(F.col(id_column).cast("string"))
    return F.unhex(F.md5(F.concat(F.length(identity).cast("string"), F.lit(" "), identity, text_of(text_column))))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``gone`` (columns ``doc_id, row``) does not name, whatever other columns ``docs`` has.

    Both the id and its key must agree, so two documents with one key can't take
    each other out.
    """
    key, other = (f"{name}_{uuid.uuid4().hex}" for name in ("row", "doc_id"))
    named = gone.select(F.col("row").alias(key), F.col("doc_id").alias(other)).distinct()
    return docs.join(named, (row_key() == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(other)), "left_anti")
