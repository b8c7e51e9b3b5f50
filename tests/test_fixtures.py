"""Small scenarios with known results, each built around one rule of the jobs.

The visits to a tea shop below are made up for these tests: times on both sides
of a window's edge, at both ends of a join's interval, and exactly at a limit.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import ingest, lateness, patterns, windowed
from clickpulse.sinks.files import layout
from clickpulse.sources import tables

# The last moment of a window, the first of the next, and both sides of a half window.
VISITS = [("ines", "./tea", 19_999), ("ines", "./tea", 20_000), ("oskar", "./cups", 20_000), ("yuki", "./cups", 24_999),
          ("yuki", "./maps", 25_000), ("ines", "./cups", 29_999), ("oskar", "./tea", 41_000)]


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, tables.SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
        .parquet(tables.table_path(folder, name))


def _hits(clicks):
    base = dt.datetime(2026, 3, 2)
    return [(i, i, u, url, ts, base + dt.timedelta(seconds=i)) for i, (u, url, ts) in enumerate(clicks, start=1)]


@pytest.fixture
def folder(scratch_dir):
    return os.path.join(scratch_dir, f"fixture-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def shop(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"fixture-{uuid.uuid4().hex[:8]}")
    _write(spark, path, "page_hits", _hits(VISITS))
    return path


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_a_window_holds_its_start_but_not_its_end(spark, shop):
    assert _rows(windowed.user_window_count(spark, shop), "uname", "window_start", "cnt") == [
        ("ines", 10_000, 1), ("ines", 20_000, 2), ("oskar", 20_000, 1), ("oskar", 40_000, 1), ("yuki", 20_000, 2)]
    assert _rows(windowed.pv_uv(spark, shop), "window_start", "pv", "uv", "pv_per_uv") == [
        (10_000, 1, 1, 1.0), (20_000, 5, 3, 5 / 3), (40_000, 1, 1, 1.0)]


def test_equal_counts_rank_by_url(spark, shop):
    assert _rows(windowed.window_top_n(spark, shop), "window_start", "rank", "url", "cnt") == [
        (10_000, 1, "./tea", 1), (20_000, 1, "./cups", 3), (20_000, 2, "./maps", 1), (20_000, 3, "./tea", 1),
        (40_000, 1, "./tea", 1)]


def test_half_windows_overlap_or_grow(spark, shop):
    hop = windowed.hop_count(spark, shop).where("uname = 'yuki'")
    assert _rows(hop, "window_start", "cnt") == [(15_000, 1), (20_000, 2), (25_000, 1)]
    grown = windowed.cumulate_count(spark, shop).where("uname = 'yuki'")
    assert _rows(grown, "window_start", "window_end", "cnt") == [(20_000, 25_000, 1), (20_000, 30_000, 2)]


def test_receipts_match_up_to_the_tolerance(spark, folder):
    pays = {"exact": 100_000, "over": 200_000, "after": 309_000, "twice": 400_000}
    receipts = [("exact", 110_000), ("over", 210_001), ("after", 300_000), ("twice", 400_500), ("twice", 400_900)]
    _write(spark, folder, "order_events", [(i, o, "ines", "pay", t) for i, (o, t) in enumerate(pays.items())])
    _write(spark, folder, "pay_receipts", [(i, o, 4.5, "cardlink", t) for i, (o, t) in enumerate(receipts)])
    got = patterns.reconcile(spark, folder).select("order_id", "status", F.coalesce("alert_ts", F.lit(0)).alias("alert"))
    assert _rows(got, "order_id", "status", "alert") == [
        ("after", "matched", 0), ("exact", "matched", 0), ("over", "missing_left", 220_001), ("over", "missing_right", 210_000),
        ("twice", "matched", 0), ("twice", "missing_left", 410_900)]


def test_a_payment_after_a_quarter_of_an_hour_is_too_late(spark, folder):
    _write(spark, folder, "order_events", [
        (1, "quick", "yuki", "create", 5_000), (2, "slow", "yuki", "create", 5_000), (3, "never", "yuki", "create", 7_000),
        (4, "quick", "yuki", "pay", 904_999), (5, "slow", "yuki", "pay", 905_001)])
    got = patterns.order_pay_timeouts(spark, folder).select("order_id", "status", F.coalesce("timeout_ts", F.lit(0)).alias("at"))
    assert _rows(got, "order_id", "status", "at") == [("never", "timeout", 907_000), ("quick", "paid", 0), ("slow", "timeout", 905_000)]


def test_three_failures_must_touch_and_be_quick(spark, folder):
    tries = {"near": [(0, "fail"), (4_000, "fail"), (9_999, "fail")], "limit": [(0, "fail"), (4_000, "fail"), (10_000, "fail")],
             "unknown": [(0, "fail"), (1, "fail"), (2, None), (3, "fail")], "four": [(5, "fail"), (6, "fail"), (7, "fail"), (8, "fail")]}
    rows = [(u, t, s) for u, attempts in tries.items() for t, s in attempts]
    _write(spark, folder, "login_attempts", [(i, u, None, s, t) for i, (u, t, s) in enumerate(rows)])
    assert _rows(patterns.login_fail_alerts(spark, folder), "user_id", "first_ts", "third_ts") == [
        ("four", 5, 7), ("four", 6, 8), ("near", 0, 9_999)]


def test_merged_feeds_are_as_late_as_the_later_one(spark, folder):
    start = dt.datetime(2026, 5, 4)
    _write(spark, folder, "page_hits", [(i, i, "ines", "./tea", t, start + dt.timedelta(seconds=s))
                                        for i, (s, t) in enumerate([(0, 50_000), (2, 40_000), (4, 90_000)])])
    _write(spark, folder, "topic_records", [(None, f"yuki, ./tea, {t}".encode(), "clicks", 0, i, start + dt.timedelta(seconds=s), 0)
                                            for i, (s, t) in enumerate([(1, 30_000), (3, 70_000)])])
    got = lateness.union_progress(spark, folder, delay_ms=999).orderBy("arrival_time").collect()
    assert [(r.hits_watermark, r.topic_watermark, r.watermark) for r in got] == [
        (49_000, None, None), (49_000, 29_000, 29_000), (49_000, 29_000, 29_000), (49_000, 69_000, 49_000), (89_000, 69_000, 69_000)]


@pytest.mark.parametrize("how, files", [("single", 1), ("even", 4), ("random", 4), ("key", 4)])
def test_layouts_keep_all_rows(spark, how, files):
    rows = spark.range(2000).withColumn("k", F.col("id") % 7)
    placed = layout(rows, how, files, "k").withColumn("file", F.spark_partition_id())
    sizes = [r["count"] for r in placed.groupBy("file").count().collect()]
    assert sum(sizes) == 2000 and len(sizes) <= files
    if how in ("even", "random"):
        assert len(sizes) == files and max(sizes) < (502 if how == "even" else 700)
    if how == "key":
        assert placed.select("k", "file").distinct().count() == 7


def test_late_clicks(spark, folder):
    _write(spark, folder, "page_hits", _hits([("a", "./home", 1000), ("a", "./home", 12000),
                                              ("a", "./home", 8000), ("a", "./home", 17000),
                                              ("a", "./home", 9000)]))
    counts = _rows(lateness.late_click_window_count(spark, folder), "window_start", "cnt", "amended_cnt", "late_cnt")
    assert counts == [(0, 2, 1, 1), (10000, 2, 0, 0)]
    late = _rows(lateness.late_clicks(spark, folder), "arrival_seq")
    assert late == [(5,)]
    emitted = [r for r in _rows(lateness.late_window_emissions(spark, folder), "window_start", "emission_no", "cnt",
                                "trigger") if r[0] == 0]
    # The window [0, 10 s) emits 1 when the click at 12 s closes it, then 2 for the amending click at 8 s.
    assert emitted == [(0, 1, 1, "close"), (0, 2, 2, "amendment")]


def test_empty_words_between_spaces_count(spark, folder):
    lines = ["green tea", "  tea", "", "    ", "tea  pot "]
    _write(spark, folder, "text_lines", [(i, "menu.txt", line) for i, line in enumerate(lines)])
    counts = dict(_rows(ingest.word_count_batch(spark, folder), "word", "cnt"))
    # Two before the second line's word, one for the empty line, none for the blank one, one in the last.
    assert counts == {"green": 1, "tea": 3, "pot": 1, "": 4}
