"""Relational table output in small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10, isolation_level: str = "READ_COMMITTED") -> None:
    """Append rows to ``table`` through JDBC, ``batch_size`` rows per insert batch.

    Connection settings (user, password, driver) come in ``properties``;
    nothing is hard-coded.  Spark writes each partition in one transaction
    when the database supports them, so a retried task replaces a rolled
    back attempt instead of adding to it; run with speculation off so no
    partition is written twice.
    """
    (df.write.mode("append")
     .option("batchsize", str(batch_size))
     .option("isolationLevel", isolation_level)
     .jdbc(url, table, properties=properties or {}))
