"""Fixed schemas and readers for the clickstream tables.

Schemas are declared, never inferred, so a drifting file fails loudly at the
scan instead of silently changing types downstream.  Reads are lazy: column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_HITS = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("hit_id", T.LongType()),
    T.StructField("uname", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
])

ACCESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.LongType()),
])

PAY_RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.LongType()),
])

USER_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("uname", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])

COUNT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("uname", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("cnt", T.LongType()),
])

SCHEMAS = {
    "page_hits": PAGE_HITS,
    "access_lines": ACCESS_LINES,
    "topic_records": TOPIC_RECORDS,
    "text_lines": TEXT_LINES,
    "order_events": ORDER_EVENTS,
    "pay_receipts": PAY_RECEIPTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "user_scores": USER_SCORES,
    "count_changes": COUNT_CHANGES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (schema-less tables are read as stored)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of one table's Parquet files as a stream.

    New files landing in the folder are picked up incrementally; the
    declared schema is required because streams cannot infer one safely.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and "*" not in path:
        # A single table file: watch its folder for that file name only.
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("basePath", folder or ".").parquet(f"{folder}/{file_name[:-1]}[{file_name[-1]}]")
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream, or the folder ``source`` of its files where given."""
    return read_stream_table(spark, source or table_path(data_dir, name), name, max_files_per_trigger)
