"""Spark session defaults for running the jobs.

On a cluster the session comes from the platform; these settings are what
the jobs expect and are applied only where the caller has not set them.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip call-site capture on every DataFrame call (a JVM round trip each).
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "skyledger",
    checkpoint: str | None = None,
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    for k, v in DEFAULTS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names it in the session's configuration; it is set once, so
    repeated calls return the same folder.  A local session without one gets a
    fresh temporary folder.  On a cluster a missing folder is an error: its
    executors could not read each other's files.
    """
    sc = spark.sparkContext
    if current := sc.getCheckpointDir():
        return current
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="skyledger-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder
