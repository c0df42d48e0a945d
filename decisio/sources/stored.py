"""Stored tables that take upserts and change together.

A store holds named tables under one folder. A change writes its rows as a new
part, a folder of Parquet files, and then a commit that lists all parts in
force. Spark marks a finished commit, so a job that stops half-way leaves the
store as it was, and readers never see half a change. The commit also notes how
far its writer has come, which tells a rerun what is already in.

A reader of a keyed table reduces its parts to one row per key. To keep that
cheap, a new part is merged with the older ones that hold no more rows than it
does, and so on upwards. Each part then outweighs all newer ones together: a
table has few parts, holds less than twice as many rows as keys, and over time
a row is rewritten only as often as its table doubles.

One writer at a time may change a store. Folders that the newest commit no
longer lists stay for readers that have begun; delete them when none is left.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from decisio.sources.storage import latest_run, new_run_id, write_run

COMMIT = "parts array<struct<name: string, path: string, rows: long>>, progress map<string, string>"


class Part(NamedTuple):
    name: str
    path: str
    rows: int


class Change(NamedTuple):
    """Rows for one table, and how rows of several parts become one part."""

    rows: DataFrame
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows


class TableStore:
    """The tables under ``base``, as of the newest commit when the object was made or last changed them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        path = latest_run(spark, f"{self.base}/commits")
        last = spark.read.schema(COMMIT).json(path).first() if path else None
        self.parts = [Part(*part) for part in last.parts] if last else []
        self.progress: dict[str, str] = dict(last.progress) if last else {}

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of all parts of a table; a keyed table may hold several for one key."""
        return self._rows([part.path for part in self.parts if part.name == name], schema)

    def _rows(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.base}/{path}" for path in paths))

    def _write(self, name: str, rows: DataFrame) -> Part:
        path = f"{name}/{new_run_id()}"
        rows.write.parquet(f"{self.base}/{path}")
        return Part(name, path, self._rows([path], rows.schema).count())

    def change(self, changes: dict[str, Change], writer: str, reached: str) -> None:
        """Add rows to some tables in one commit, and note that ``writer`` has come as far as ``reached``."""
        parts = list(self.parts)
        for name, (rows, merge) in changes.items():
            new = self._write(name, rows)
            older, joined, total = [part for part in parts if part.name == name], [new], new.rows
            while older and older[-1].rows <= total:
                joined.append(older.pop())
                total += joined[-1].rows
            if len(joined) > 1:
                new = self._write(name, merge(self._rows([part.path for part in joined if part.rows], rows.schema)))
            parts = [part for part in parts if part not in joined]
            if new.rows:
                parts.append(new)
        progress = {**self.progress, writer: reached}
        write_run(self.spark.createDataFrame([(parts, progress)], COMMIT).coalesce(1), f"{self.base}/commits", fmt="json")
        self.parts, self.progress = parts, progress
