"""Intermediate tables that cut a plan's lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickpulse.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    Later steps start from the written rows instead of computing them again.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
