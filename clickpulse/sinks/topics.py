"""Message-bus output: key/value records for a topic, plain or as upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """``key`` and ``value`` columns as a message-bus writer expects them (binary)."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"))


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` records to a Kafka topic (batch); needs the Spark Kafka connector."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def deliver(rows: DataFrame, path: str, key: str | None, value: str,
            publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Store messages under ``path``, publish what was stored, and return it.

    ``publish`` takes ``key`` and ``value`` records, such as ``write_kafka`` with its
    server and topic filled in; without it the stored rows are the delivery.
    """
    rows.write.parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if publish:
        publish(as_records(stored, F.col(value), F.col(key) if key else None))
    return stored


def latest_per_key(updates: DataFrame, key: str, order: str) -> DataFrame:
    """What an upsert topic holds after compaction: the last update of every key."""
    cols = [c for c in updates.columns if c != key]
    last = updates.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    return last.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])
