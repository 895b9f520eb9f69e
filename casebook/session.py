"""Spark session settings suited to the jobs in this library.

The jobs are plain DataFrame plans, so the settings that matter are the ones
that let Catalyst and adaptive execution do their work: adaptive query
execution with skew-join splitting and partition coalescing, a size-checked
automatic broadcast for dimension tables, and UTC as the session time zone so
that dates and timestamps read the same on every executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dimension tables (menu, members, per-key extremes) are broadcast only
    # while the planner's size estimate stays below this bound; larger sides
    # fall back to a shuffled sort-merge join.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "casebook", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster, pass the master and a shuffle partition count sized so that
    each partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Clusters name a shared folder in ``spark.checkpoint.dir``; it is used as
    is, so that a restarted job finds its earlier progress there. Only a
    session that names none (a local test session) gets a fresh private
    folder. The session's reliable checkpoint directory is set under it when
    it is not set yet.

    A session on a cluster master that names no shared folder is an error: a
    private folder on the driver's disk would not be reachable from the
    executors, nor survive the driver.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and executors")
        configured = tempfile.mkdtemp(prefix="casebook-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")
