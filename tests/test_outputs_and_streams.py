"""Route outputs, the log split, the watermarked interval join and the topic relay stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from clickpulse.plans import ingest, lateness, routing
from clickpulse.plans.ingest_sql import RELAYED_CLICK_RECORDS_SQL
from clickpulse.sources.tables import SCHEMAS, read_table
from clickpulse.streaming import jobs
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import duck_for


def test_each_route_gets_its_own_output(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "routes")
    routed = routing.route_first_match(spark, small_dir, target)
    assert sorted(f for f in os.listdir(target) if "=" in f) == ["route=home", "route=hot", "route=other"]
    assert routed.columns == ["arrival_seq", "route", "uname", "url", "ts"]
    assert routed.count() == read_table(spark, small_dir, "page_hits").count()


def test_bad_lines_go_to_a_quarantine_with_the_reason(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "log-split")
    ingest.parse_click_log(spark, small_dir, target)
    good, bad = (spark.read.parquet(f"{target}/ok={ok}") for ok in ("true", "false"))
    assert good.where("reason IS NOT NULL OR ts IS NULL").isEmpty() and bad.where("reason IS NULL OR line IS NULL").isEmpty()
    assert good.count() + bad.count() == read_table(spark, small_dir, "access_lines").count()


def test_topic_messages_are_published_as_returned(spark, small_dir):
    sent = []
    counts = ingest.user_count_upsert(spark, small_dir, publish=lambda records: sent.extend(records.collect()))
    assert sorted((bytes(r.key).decode(), bytes(r.value).decode()) for r in sent) == sorted(
        (r.msg_key, r.msg_value) for r in counts.collect())


STREAMS = [jobs.stream_window_top_n, jobs.stream_pv_uv, jobs.stream_login_fail_alerts, jobs.stream_late_click_count,
           jobs.stream_reconcile, jobs.stream_order_pay_timeouts, jobs.user_count_upsert_stream]


@pytest.mark.parametrize("job", STREAMS, ids=[j.__name__ for j in STREAMS])
def test_streams_resume_from_any_store(spark, small_dir, scratch_dir, job):
    base = f"file:{scratch_dir}/{job.__name__}"
    first = rows_of_spark(job(spark, small_dir, base=base))
    assert first
    assert_same_rows(rows_of_spark(job(spark, small_dir, base=base)), first, "resumed without new rows")
    assert_same_rows(first, rows_of_spark(job(spark, small_dir)), "plain path")


def test_rows_behind_the_watermark_are_kept_aside(spark, scratch_dir):
    folder = f"{scratch_dir}/late-attempts"
    rows = [(1, "u", None, "fail", 1_000), (2, "u", None, "fail", 2_000), (3, "v", None, "fail", 900_000), (4, "u", None, "fail", 3_000)]
    schema, base = SCHEMAS["login_attempts"], f"{scratch_dir}/late-base"
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        jobs.stream_login_fail_alerts(spark, folder, source=folder, base=base)
    late = jobs.late_rows(spark, base, schema.simpleString()[7:-1].replace(":", " "))
    assert [r.attempt_id for r in late.collect()] == [4]


def test_topic_relay_stream(spark, small_dir, scratch_dir):
    """A record that comes again in a later file, with or without new ones, is relayed once."""
    feed, base, sent = os.path.join(scratch_dir, "relay-feed"), os.path.join(scratch_dir, "relay"), []
    records = read_table(spark, small_dir, "topic_records").withColumn("part", F.pmod(F.xxhash64("partition", "offset"), F.lit(3)))
    for parts in ([0], [0, 1], [2, 1], [1]):
        records.where(F.col("part").isin(parts)).drop("part").coalesce(1).write.mode("append").parquet(feed)
        relayed = ingest.click_topic_relay(spark, small_dir, publish=lambda rows: sent.append(rows.count()), source=feed, base=base)
    want = rows_of_duck(duck_for(small_dir), RELAYED_CLICK_RECORDS_SQL, relayed.columns)
    assert_same_rows(rows_of_spark(relayed), want, "relay")
    assert sum(sent) == len(want) and sent[-1] == 0
    bad = spark.read.parquet(f"{base}/out/quarantine")
    assert relayed.count() + bad.count() == records.dropDuplicates(["topic", "partition", "offset"]).count()
    assert bad.where("reason is null").count() == 0


def test_late_clicks_have_an_output_of_their_own(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "lateness")
    counts = lateness.late_click_window_count(spark, small_dir, out_dir=folder)
    aside = spark.read.parquet(f"{folder}/lateness_class=late")
    want = lateness.late_clicks(spark, small_dir).select(*aside.columns)
    assert_same_rows(rows_of_spark(aside), rows_of_spark(want), "late clicks")
    assert counts.agg(F.sum("late_cnt")).first()[0] == aside.count() > 0
