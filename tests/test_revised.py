"""Rankings, sessions and running values on the stream equal those over whole tables, after any cut and a stop."""

from __future__ import annotations

import pytest

from clickpulse.plans import windowed
from clickpulse.sources.tables import read_table
from clickpulse.streaming import revised
from clickpulse.streaming.runner import read_output
from compare import assert_same_rows, rows_of_spark
from live_feed import clicks, stopped_and_resumed


def in_order(spark, data_dir, where):
    rows = read_table(spark, data_dir, "page_hits").where(where).collect()
    return sorted(rows, key=lambda r: (r["ingest_time"], r["arrival_seq"]))


def test_changes_of_the_top_pages(spark, clicks, scratch_dir):
    want, views = [], {}
    for r in in_order(spark, clicks[0], "uname is not null and url is not null and ts is not null"):
        start = r["ts"] // 10_000 * 10_000
        counts = views.setdefault(start, {})
        tops = []
        for more in (0, 1):
            if more:
                counts[r["url"]] = counts.get(r["url"], 0) + 1
            tops.append(sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:3])
        for rank, new in enumerate(tops[1], 1):
            old = tops[0][rank - 1] if rank <= len(tops[0]) else None
            ops = [("+I", new)] if old is None else [("-U", old), ("+U", new)] if old != new else []
            want += [(r["arrival_seq"], start, rank, op, *page) for op, page in ops]
    assert_same_rows(rows_of_spark(revised.top_pages_changelog(spark, clicks[0])), want, "one batch")
    resumed, _ = stopped_and_resumed(revised.top_pages_changelog, spark, clicks, scratch_dir, "changes")
    assert_same_rows(rows_of_spark(resumed), want, "five batches and a stop")
    last = {}
    for seq, start, rank, op, url, cnt in sorted(want, key=lambda c: (c[5], c[3])):
        if op != "-U":
            last[start, rank] = (url, cnt)
    top = {(r["window_start"], r["rank"]): r["cnt"] for r in windowed.window_top_n(spark, clicks[0]).collect()}
    assert {k: cnt for k, (_, cnt) in last.items()} == top


def test_moving_mean_of_clicks_that_are_not_behind(spark, clicks, scratch_dir):
    newest, users, behind = None, {}, []
    for r in in_order(spark, clicks[0], "ts is not null"):
        if newest is not None and newest > r["ts"] + 2_000:
            behind += [r["arrival_seq"]] if r["uname"] is not None else []
        elif r["uname"] is not None:
            users.setdefault(r["uname"], []).append((r["ts"], r["arrival_seq"]))
        newest = r["ts"] if newest is None else max(newest, r["ts"])
    want = []
    for name, rows in users.items():
        rows.sort()
        for i, (ts, seq) in enumerate(rows):
            some = [t for t, _ in rows[max(0, i - 2):i + 1]]
            want.append((seq, name, ts, sum(some) // len(some)))
    assert behind
    assert_same_rows(rows_of_spark(revised.stream_moving_avg(spark, clicks[0])), want, "one batch")
    resumed, base = stopped_and_resumed(revised.stream_moving_avg, spark, clicks, scratch_dir, "mean")
    assert_same_rows(rows_of_spark(resumed), want, "five batches and a stop")
    aside = read_output(spark, f"{base}/out", "behind", "arrival_seq bigint")
    assert sorted(r["arrival_seq"] for r in aside.collect()) == sorted(behind)


def test_moving_means_are_taken_once_for_all_outputs(spark, clicks, monkeypatch):
    taken, mean = spark.sparkContext.accumulator(0), revised.moving_mean

    def counting(*args, **kwargs):
        found = mean(*args, **kwargs)

        def count(batches):
            for batch in batches:
                taken.add(len(batch))
                yield batch
        return found.mapInPandas(count, found.schema)

    monkeypatch.setattr(revised, "moving_mean", counting)
    rows = revised.stream_moving_avg(spark, clicks[0]).count()
    assert taken.value == rows


def test_profile_counts_pages_in_one_shuffle(spark, clicks, monkeypatch):
    plans, run = [], revised.run_available

    def watched(stream, out, checkpoint, per_batch):
        def seen(batch, batch_id):
            outputs = per_batch(batch, batch_id)
            plans.append(outputs["pages"]._jdf.queryExecution().optimizedPlan().toString())
            return outputs
        run(stream, out, checkpoint, seen)

    monkeypatch.setattr(revised, "run_available", watched)
    revised.stream_running_profile(spark, clicks[0])
    assert [p.count("Aggregate [") for p in plans] == [1]
