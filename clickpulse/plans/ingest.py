"""Ingest jobs: raw click logs, CSV readings, message-bus records and text lines.

Jobs that write files put them in ``out_dir`` when given, otherwise under the
session's shared folder (``spark.checkpoint.dir``), which must then be set.  Topic
jobs store their messages there too and hand them to ``publish``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import csv_line, render_click
from clickpulse.operators import ranking, words
from clickpulse.session import scratch_path
from clickpulse.sinks import files
from clickpulse.sinks.topics import deliver
from clickpulse.sources import click_log, topics
from clickpulse.sources.tables import read_table, stream_table
from clickpulse.streaming.relay import relay_click_topic
from clickpulse.streaming.runner import read_output, stream_folder


Publish = Callable[[DataFrame], None]


def parse_click_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and type every raw log line; bad lines keep null fields and ``ok = false``.

    Good lines go to the output ``ok=true``, bad ones to the quarantine ``ok=false``, both
    with the line itself and the reason why it is bad.
    """
    parsed = click_log.parse_click_log(read_table(spark, data_dir, "access_lines"))
    written = files.write_apart(parsed, out_dir or scratch_path(spark, "click-log"), "ok")
    return written.select("line_id", "file_name", "ok", "uname", "url", "ts")


def click_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad raw log line with the reason it was rejected."""
    parsed = click_log.parse_click_log(read_table(spark, data_dir, "access_lines"))
    return parsed.where("NOT ok").select("line_id", "file_name", "line", "reason")


def click_log_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render each good log line as a click record and archive the records as rolling text files.

    Returns ``line_id, record``; bad lines go to a quarantine folder with the reason.
    """
    parsed = click_log.parse_click_log(read_table(spark, data_dir, "access_lines"))
    records = parsed.where("ok").select("line_id", render_click().alias("record"))
    target = out_dir or scratch_path(spark, "click-archive")
    files.write_rolling_text(records, "record", f"{target}/records")
    files.write_quarantine(parsed.where("NOT ok").select("line_id", "file_name", "line", "reason"),
                           f"{target}/quarantine")
    return records


def click_csv_filter_insert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the log as a headerless CSV table, keep the busiest user's lines and insert them into a
    CSV folder as ``url, uname`` (by position).

    In the CSV reading the user and URL keep their spaces; only the time is trimmed.
    """
    parsed = click_log.parse_click_log(read_table(spark, data_dir, "access_lines"), trim_names=False) \
        .where("ok")
    busiest = ranking.most_frequent(parsed.select(F.trim("uname").alias("name")), "name").first()
    if busiest is None:
        return spark.createDataFrame([], "line_id bigint, url string, uname string")
    chosen = parsed.where(F.col("uname") == F.lit(busiest["value"])).select("line_id", "url", "uname")
    target = out_dir or scratch_path(spark, "click-csv")
    files.append_csv(chosen.select("url", "uname"), target)
    return chosen


def merge_click_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click feed and the parsed text log as one click table, duplicates kept."""
    hits = read_table(spark, data_dir, "page_hits").select(
        F.lit("hit").alias("source"), F.col("arrival_seq").alias("source_id"), "uname", "url", "ts")
    logs = click_log.parse_click_log(read_table(spark, data_dir, "access_lines")).where("ok").select(
        F.lit("log").alias("source"), F.col("line_id").alias("source_id"), "uname", "url", "ts")
    return hits.unionByName(logs)


def _good_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = topics.distinct_records(read_table(spark, data_dir, "topic_records"))
    return topics.parse_click_records(records).where("ok")


def click_topic_relay(spark: SparkSession, data_dir: str, publish: Publish | None = None, source: str | None = None,
                      max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Read click records from a topic as a stream and pass them on as text records for another topic.

    Bad records go to ``quarantine`` beside the relayed ones in ``<base>/out``; passing the
    ``base`` of an earlier run goes on from it.
    """
    base = base or stream_folder(spark, "click-relay")
    relay_click_topic(spark, stream_table(spark, data_dir, "topic_records", source, max_files), f"{base}/out", f"{base}/checkpoint", publish)
    relayed = read_output(spark, f"{base}/out", "relayed", "partition int, offset bigint, key binary, value string")
    return relayed.select("partition", "offset", F.col("key").alias("out_key"), F.col("value").alias("out_value"))


def click_topic_csv_filter(spark: SparkSession, data_dir: str, publish: Publish | None = None) -> DataFrame:
    """Keep the busiest user's click records and publish them as CSV messages."""
    good = _good_records(spark, data_dir)
    busiest = ranking.most_frequent(good, "uname").first()
    if busiest is None:
        return spark.createDataFrame([], "partition int, offset bigint, uname string, url string, ts bigint, "
                                         "out_value string")
    chosen = good.where(F.col("uname") == F.lit(busiest["value"]))
    rows = chosen.select("partition", "offset", "uname", "url", "ts", csv_line("uname", "url", "ts").alias("out_value"))
    return deliver(rows, scratch_path(spark, "click-csv-topic"), None, "out_value", publish)


def user_count_upsert(spark: SparkSession, data_dir: str, publish: Publish | None = None) -> DataFrame:
    """Each user's click-record count as an upsert message keyed by the user (final value per key)."""
    good = _good_records(spark, data_dir)
    counts = good.groupBy("uname").agg(F.count(F.lit(1)).alias("cnt"))
    rows = counts.select(F.col("uname").alias("msg_key"), F.concat(
        F.col("uname"), F.lit(","), F.col("cnt").cast("string")).alias("msg_value"), "cnt")
    return deliver(rows, scratch_path(spark, "user-counts"), "msg_key", "msg_value", publish)


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every space-separated word over all text lines."""
    return words.word_count(read_table(spark, data_dir, "text_lines"), "line")


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder as one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
