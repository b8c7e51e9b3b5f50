"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job in the library expects: UTC session time, adaptive
#: execution with skew-join splitting, and Arrow for pandas exchanges.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A union of identically partitioned inputs would otherwise report their
    # partitioning even when adaptive execution coalesced them differently.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str | None = None, app_name: str = "clickpulse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``shuffle_partitions`` sized so one shuffle partition fits an executor
    task at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; the library never invents a
    machine-local folder, so a session without the setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
