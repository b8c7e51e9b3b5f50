"""File readers, the native event-time stream and the streaming text sink."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from clickpulse.functions.columns import render_click
from clickpulse.plans import windowed as W
from clickpulse.sinks.files import start_rolling_text_stream
from clickpulse.sources.click_log import parse_click_log, read_click_csv
from clickpulse.sources.tables import read_table
from clickpulse.sources.text import read_line_stream, read_text_lines
from clickpulse.streaming.eventtime import url_view_counts_closed
from compare import assert_same_rows, rows_of_spark


def _lines_as_files(spark, small_dir, target):
    lines = read_table(spark, small_dir, "access_lines").orderBy("line_id")
    lines.select(F.regexp_replace("line", "[\r\n]", " ").alias("value")).coalesce(1).write.mode("overwrite").text(target)
    return lines


def test_text_lines_round_trip(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "log-text")
    lines = _lines_as_files(spark, small_dir, target)
    back = read_text_lines(spark, target)
    assert sorted(r.line for r in back.collect()) == \
        sorted(r.value for r in lines.select(F.regexp_replace("line", "[\r\n]", " ").alias("value")).collect())


def test_click_csv_reading_keeps_spaces(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "log-csv")
    lines = _lines_as_files(spark, small_dir, target)
    # Compare on lines without quotes, where CSV and plain splitting agree.
    plain = parse_click_log(lines.where(~F.col("line").contains('"')), trim_names=False).where("ok")
    csv = read_click_csv(spark, target)
    csv_plain = csv.join(plain.select("uname", "url", "ts").distinct(), ["uname", "url", "ts"], "left_semi")
    assert sorted(rows_of_spark(csv_plain.select("uname", "url", "ts"))) == \
        sorted(rows_of_spark(plain.select("uname", "url", "ts")))


def test_line_stream_reads_landed_files(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "log-stream-src")
    _lines_as_files(spark, small_dir, target)
    stream = read_line_stream(spark, target)
    query = stream.writeStream.format("memory").queryName("landed_lines").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed_lines").count() == read_text_lines(spark, target).count()


def test_closed_windows_in_append_mode(spark, small_dir, scratch_dir):
    """In-order clicks plus one far-future click (made up for the test) that closes every window."""
    feed = os.path.join(scratch_dir, "ordered-feed")
    hits = read_table(spark, small_dir, "page_hits")
    kept = hits.where("ts IS NOT NULL").orderBy("ts", "arrival_seq")
    closing = spark.createDataFrame([(10**12, 10**12, "closer", "./closer", 4 * 10**12, None)],
                                    hits.schema)
    kept.unionByName(closing).coalesce(1).write.mode("overwrite").parquet(feed)
    from clickpulse.sources.tables import read_stream_table
    stream = read_stream_table(spark, feed, "page_hits")
    out_dir, ckpt = os.path.join(scratch_dir, "closed-out"), os.path.join(scratch_dir, "closed-ckpt")
    counts = url_view_counts_closed(stream, "10 seconds", "0 seconds")
    query = counts.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", ckpt) \
        .outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    # availableNow ends without a final watermark batch: run once more so the closing row's
    # watermark releases the remaining windows.
    query = counts.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", ckpt) \
        .outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.read.parquet(out_dir)
    expected = W.url_view_count(spark, small_dir)
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected), "closed windows")


def test_rolling_text_stream(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "clicks-for-archive")
    read_table(spark, small_dir, "page_hits").write.mode("overwrite").parquet(src)
    from clickpulse.sources.tables import read_stream_table
    stream = read_stream_table(spark, src, "page_hits").select(render_click().alias("record"))
    out = os.path.join(scratch_dir, "archive-stream")
    query = start_rolling_text_stream(stream, "record", out, os.path.join(scratch_dir, "archive-ckpt"), 500)
    query.awaitTermination()
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) > 1
    assert all(sum(1 for _ in open(p, encoding="utf-8")) <= 500 for p in parts)
    assert spark.read.text(out).count() == read_table(spark, small_dir, "page_hits").count()
