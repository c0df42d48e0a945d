"""Session settings the library relies on, and the checkpoint folder helper."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock, adaptive execution (partition
# coalescing, runtime broadcast of small join sides, skew-join splitting) and
# Arrow transfer for the grouped pandas passes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "decisio", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster the caller usually owns the session; this helper is for local
    runs and tests. ``shuffle_partitions`` should be sized so a shuffle
    partition holds roughly 100-200 MB at the target scale.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, S3, a shared mount). It
    is registered with the SparkContext when that has not happened yet. Without
    the setting a session on a cluster gets an error; one that runs in a single
    process (master ``local[...]``) gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="decisio-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    For intermediate tables that a plan reads in several branches (the per-model
    criterion weights, say): they are computed once, and every branch sees the
    same values to the last bit.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
