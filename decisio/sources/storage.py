"""Where jobs keep what they write: fresh, never-overwritten run folders.

A job writes each output into a new folder ``<base>/run=<run id>``; run ids
sort by time. Readers take the newest run that finished (Spark's
``_SUCCESS`` marker), so a rerun after a stop replaces the output whole and
nothing a caller pointed at is ever deleted.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from decisio.session import checkpoint_dir


def new_run_id() -> str:
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_run(df: DataFrame, base: str, run_id: str | None = None, fmt: str = "parquet",
              partition_by: tuple = ()) -> str:
    """Write ``df`` into a new run folder under ``base`` and return its path."""
    path = f"{base.rstrip('/')}/run={run_id or new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def save_run(df: DataFrame, base: str, run_id: str, partition_by: tuple = ()) -> DataFrame:
    """Write ``df`` as Parquet into its run folder under ``base`` and read it back."""
    return df.sparkSession.read.parquet(write_run(df, base, run_id, partition_by=partition_by))


def latest_run(spark: SparkSession, base: str) -> str | None:
    """Path of the newest finished run under ``base``, or None."""
    fs, jbase = _fs(spark, base)
    if not fs.exists(jbase):
        return None
    runs = sorted(
        (st.getPath().getName(), st.getPath().toString())
        for st in fs.listStatus(jbase)
        if st.isDirectory() and st.getPath().getName().startswith("run=")
    )
    for _, path in reversed(runs):
        if exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    path = latest_run(spark, base)
    if path is None:
        raise FileNotFoundError(f"no finished run under {base}")
    return spark.read.format(fmt).load(path)


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor sees: the session's checkpoint folder."""
    return checkpoint_dir(spark).rstrip("/")
