"""Message-bus records carrying click text.

A record is identified by ``(topic, partition, offset)``; a replayed record
repeats the whole row, so records are de-duplicated on that identity before
anything is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.click_log import decode_utf8, parse_click_text

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (replays removed)."""
    return records.dropDuplicates(RECORD_ID)


def parse_click_records(records: DataFrame) -> DataFrame:
    """Records with ``text``, ``ok``, ``uname``, ``url``, ``ts`` and ``reason`` parsed from the value."""
    text = decode_utf8("value")
    parsed = records.withColumn("text", text).withColumn("_p", parse_click_text(F.col("text")))
    return parsed.select(*records.columns, "text", "_p.ok", "_p.uname", "_p.url", "_p.ts",
                         F.when(F.col("value").isNotNull() & F.col("text").isNull(), F.lit("bad_utf8"))
                         .otherwise(F.col("_p.reason")).alias("reason"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Records of a Kafka topic as a stream, in the same columns as the record table.

    Needs the Spark Kafka connector on the classpath.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"))
