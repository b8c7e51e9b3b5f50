"""Streaming jobs over a feed split into several files, one file per micro-batch.

The split files are built by the test from the tables, in arrival order,
so every micro-batch holds the next slice of the feed.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.plans import ingest as I
from clickpulse.plans import lateness as L
from clickpulse.plans import patterns as P
from clickpulse.plans import windowed as W
from clickpulse.sources.tables import read_table
from clickpulse.streaming import jobs as S
from compare import assert_same_rows, rows_of_spark


def split_table(spark, data_dir, name, order, target, parts=4, bounds=None):
    """Write a table as ``parts`` files in ``order`` (file names sort in that order).

    With ``bounds`` (``parts - 1`` increasing times) the slices are cut at
    those event times instead, so several feeds can share one time line.
    """
    df = read_table(spark, data_dir, name)
    if bounds is None:
        ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(*order)))
    else:
        slice_no = F.lit(1)
        for b in bounds:
            slice_no = slice_no + F.when(F.col("ts") >= F.lit(b), 1).otherwise(0)
        ranked = df.withColumn("_slice", slice_no)
    for i in range(1, parts + 1):
        out = os.path.join(target, f"tmp-{i}")
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("overwrite").parquet(out)
        (src,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.rename(os.path.join(out, src), os.path.join(target, f"part-{i:03d}.parquet"))
        shutil.rmtree(out)
    return target


@pytest.fixture(scope="module")
def feeds(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    hits = split_table(spark, data_dir, "page_hits", ["ingest_time", "arrival_seq"],
                       os.path.join(scratch_dir, "feed-hits"))
    logins = split_table(spark, data_dir, "login_attempts", ["attempt_id"],
                         os.path.join(scratch_dir, "feed-logins"))
    lines = split_table(spark, data_dir, "text_lines", ["line_id"], os.path.join(scratch_dir, "feed-lines"))
    return data_dir, hits, logins, lines


def _same(stream_df, batch_df, label):
    assert_same_rows(rows_of_spark(stream_df), rows_of_spark(batch_df.select(*stream_df.columns)), label)


def test_window_top_n_stream(spark, feeds):
    data_dir, hits, _, _ = feeds
    _same(S.stream_window_top_n(spark, data_dir, source=hits, max_files=1), W.window_top_n(spark, data_dir),
          "stream_window_top_n")


def test_pv_uv_stream(spark, feeds):
    data_dir, hits, _, _ = feeds
    _same(S.stream_pv_uv(spark, data_dir, source=hits, max_files=1), W.pv_uv(spark, data_dir), "stream_pv_uv")


def test_late_click_stream_matches_exact_classification(spark, feeds):
    data_dir, hits, _, _ = feeds
    batch = L.late_click_window_count(spark, data_dir).drop("amended_cnt")
    _same(S.stream_late_click_count(spark, data_dir, source=hits, max_files=1), batch, "stream_late_click_count")


def test_login_alert_stream(spark, feeds):
    data_dir, _, logins, _ = feeds
    _same(S.stream_login_fail_alerts(spark, data_dir, source=logins, max_files=1),
          P.login_fail_alerts(spark, data_dir), "stream_login_fail_alerts")


def test_word_count_stream(spark, feeds):
    data_dir, _, _, lines = feeds
    _same(S.word_count_stream(spark, data_dir, source=lines, max_files=1), I.word_count_batch(spark, data_dir),
          "word_count_stream")


def test_reconcile_stream(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    low, high = read_table(spark, data_dir, "order_events").agg(F.min("ts"), F.max("ts")).first()
    bounds = [low + (high - low) * i // 4 for i in (1, 2, 3)]
    pays = split_table(spark, data_dir, "order_events", ["ts", "event_id"], os.path.join(scratch_dir, "feed-pays"),
                       bounds=bounds)
    recs = split_table(spark, data_dir, "pay_receipts", ["ts", "receipt_id"], os.path.join(scratch_dir, "feed-recs"),
                       bounds=bounds)
    streamed = S.stream_reconcile(spark, data_dir, pay_source=pays, receipt_source=recs, max_files=1,
                                  delay_ms=60_000)
    batch = P.reconcile(spark, data_dir).drop("amount", "platform")
    _same(streamed, batch, "stream_reconcile")


def test_order_timeouts_stream(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    low, high = read_table(spark, data_dir, "order_events").agg(F.min("ts"), F.max("ts")).first()
    bounds = [low + (high - low) * i // 4 for i in (1, 2, 3)]
    feed = split_table(spark, data_dir, "order_events", ["ts", "event_id"], os.path.join(scratch_dir, "feed-orders"),
                       bounds=bounds)
    streamed = S.stream_order_pay_timeouts(spark, data_dir, source=feed, max_files=1)
    _same(streamed, P.order_pay_timeouts(spark, data_dir), "stream_order_pay_timeouts")


def test_user_count_upserts_stream(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = split_table(spark, data_dir, "topic_records", ["timestamp", "partition", "offset"],
                       os.path.join(scratch_dir, "feed-topic"))
    streamed = S.user_count_upsert_stream(spark, data_dir, source=feed, max_files=1)
    _same(streamed, I.user_count_upsert(spark, data_dir), "user_count_upsert_stream")
