"""Rankings, sessions and running values of users, kept up to date on the click feed.

As in ``live``, each micro-batch starts from what the one before wrote, so a job can
stop and go on, and its result does not depend on how the feed is cut into files.
Users who did not click are carried over as they are, one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import window_start
from clickpulse.operators.lateness import max_before
from clickpulse.operators.running import moving_mean, profile
from clickpulse.operators.scan import ordered_scan
from clickpulse.operators.sessions import span_sessions
from clickpulse.sources.tables import stream_table
from clickpulse.streaming.live import DAY_MS
from clickpulse.streaming.runner import (last_batch, newest_time, read_batch, read_output, run_available, stream_folder,
                                         time_mark)

ARRIVAL = ["ingest_time", "arrival_seq"]


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / DAY_MS).cast("int")


def top_pages_changelog(spark: SparkSession, data_dir: str, size_ms: int = 10_000, n: int = 3, source: str | None = None,
                        max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Every change that a click makes to the ``n`` most viewed pages of its window.

    A rank that was empty gives ``+I``; one whose page or count changes gives ``-U`` with the
    old values and ``+U`` with the new.  Windows stay open for late clicks.  Views are
    filed by day, and a batch reads those of the days that its own clicks fall in.
    """
    base = base or stream_folder(spark, "top-pages-changes")
    out, change = f"{base}/out", "arrival_seq bigint, window_start bigint, rank int, op string, url string, cnt bigint"

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Goes through each window's earlier views, then its clicks in order of arrival."""
        window, views, top = None, {}, []
        for batch in batches:
            found = []
            for start, url, seq, cnt in zip(batch["window_start"], batch["url"], batch["arrival_seq"], batch["cnt"]):
                if start != window:
                    window, views, top = start, {}, []
                views[url] = views.get(url, 0) + cnt
                # Only this page's count has grown, so no other can enter the list.
                pages = {u for _, u in top} | {url}
                now = sorted(((-views[u], u) for u in pages), key=lambda p: (p[0], p[1].encode()))[:n]
                if seq >= 0:
                    for rank, new in enumerate(now, 1):
                        old = top[rank - 1] if rank <= len(top) else None
                        if old is None:
                            found.append((seq, start, rank, "+I", new[1], -new[0]))
                        elif old != new:
                            found += [(seq, start, rank, "-U", old[1], -old[0]), (seq, start, rank, "+U", new[1], -new[0])]
                top = now
            yield pd.DataFrame(found, columns=[c.split()[0] for c in change.split(", ")])

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        clicks = batch.withColumn("window_start", window_start("ts", size_ms))
        views = clicks.groupBy("window_start", "url").agg(F.count("*").alias("cnt")).withColumn("day", _day("window_start"))
        days = [r[0] for r in views.select("day").distinct().collect()]
        old = read_output(batch.sparkSession, out, "views", "window_start bigint, url string, cnt bigint, day int").where(
            (F.col("batch_id") < batch_id) & F.col("day").isin(days)).join(clicks.select("window_start").distinct(), "window_start", "left_semi")
        before = old.groupBy("window_start", "url").agg(F.sum("cnt").alias("cnt")).select(
            "window_start", "url", F.lit(None).cast("timestamp").alias("ingest_time"), F.lit(-1).cast("bigint").alias("arrival_seq"), "cnt")
        rows = clicks.select("window_start", "url", *ARRIVAL, F.lit(1).cast("bigint").alias("cnt")).unionByName(before)
        ordered = rows.repartition("window_start").sortWithinPartitions("window_start", *ARRIVAL)
        return {"changes": ordered.drop("ingest_time").mapInPandas(changes, change), "views": views}

    clicks = stream_table(spark, data_dir, "page_hits", source, max_files).where("uname is not null and url is not null and ts is not null")
    run_available(clicks, out, f"{base}/checkpoint", per_batch, filed_by="day")
    return read_output(spark, out, "changes", change).drop("batch_id")


def stream_session_count(spark: SparkSession, data_dir: str, gap_ms: int = 300_000, source: str | None = None,
                         max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Clicks in each session of a user, where clicks at most ``gap`` apart belong together.

    A batch gives the sessions that its clicks make, extend or join, and withdraws the
    earlier ones that went into them.  Sessions are filed by the day of their last click,
    so a batch reads only those that its clicks can still reach.
    """
    base = base or stream_folder(spark, "sessions")
    out, session = f"{base}/out", "uname string, session_start bigint, last_ts bigint, cnt bigint, day int"
    version = ["uname", "session_start", "given_in"]

    def standing(folder: str, first_day: int | None = None, batch_id: int | None = None) -> DataFrame:
        """Sessions given and not withdrawn, up to a batch and from a day on."""
        given, gone = read_output(spark, folder, "given", session), read_output(spark, folder, "withdrawn", "uname string, session_start bigint, given_in int, day int")
        if batch_id is not None:
            given, gone = (df.where((F.col("batch_id") < batch_id) & (F.col("day") >= F.lit(first_day).cast("int"))) for df in (given, gone))
        return given.withColumnRenamed("batch_id", "given_in").join(gone.select(*version), version, "left_anti")

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        first = batch.agg(F.min("ts")).first()[0]
        old = standing(out, None if first is None else (first - gap_ms) // DAY_MS, batch_id).join(
            batch.select("uname").distinct(), "uname", "left_semi")
        # Clicks in the same span of one gap always belong together.
        new = batch.groupBy("uname", window_start("ts", gap_ms)).agg(
            F.min("ts").alias("from_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("cnt")).select(
            "uname", "from_ts", "last_ts", "cnt", F.lit(-1).alias("given_in"))
        spans = new.unionByName(old.select("uname", F.col("session_start").alias("from_ts"), "last_ts", "cnt", "given_in"))
        joined = span_sessions(spans, "uname", [F.col("from_ts"), F.col("given_in")], F.col("from_ts"), F.col("last_ts") + gap_ms)
        merged = joined.groupBy("uname", "session_start").agg(
            F.max("last_ts").alias("last_ts"), F.sum("cnt").alias("cnt"), F.min("given_in").alias("newest")).where("newest = -1")
        gone = joined.where("given_in >= 0").join(merged.select("uname", "session_start"), ["uname", "session_start"], "left_semi")
        return {"given": merged.drop("newest").withColumn("day", _day("last_ts")),
                "withdrawn": gone.select("uname", F.col("from_ts").alias("session_start"), "given_in", _day("last_ts").alias("day"))}

    clicks = stream_table(spark, data_dir, "page_hits", source, max_files).where("uname is not null and ts is not null").select("uname", "ts")
    run_available(clicks, out, f"{base}/checkpoint", per_batch, filed_by="day")
    return standing(out).select("uname", "session_start", (F.col("last_ts") + gap_ms).alias("session_end"), "cnt")


def stream_running_profile(spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None,
                           base: str | None = None) -> DataFrame:
    """Per click: the user's clicks so far, those on this page, and the page before.

    Counts are kept for each user and page, so a busy user's pages lie in many rows.
    """
    base = base or stream_folder(spark, "running-profile")
    out, user, page = f"{base}/out", "uname string, total bigint, last_url string", "uname string, url string, views bigint"
    row = "arrival_seq bigint, uname string, url string, user_cnt bigint, url_cnt bigint, prev_url string"

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        session = batch.sparkSession
        users, pages = read_batch(session, out, "users", user, batch_id - 1), read_batch(session, out, "pages", page, batch_id - 1)
        own = profile(batch, "uname", "url", [F.col(c) for c in ARRIVAL])
        known = pages.select("uname", F.col("url").alias("page"), "views")
        met = own.join(users, "uname", "left").join(known, (own["uname"] == known["uname"]) & own["url"].eqNullSafe(known["page"]), "left")
        rows = met.select("arrival_seq", own["uname"], "url", (F.col("user_cnt") + F.coalesce("total", F.lit(0))).alias("user_cnt"),
                          (F.col("url_cnt") + F.coalesce("views", F.lit(0))).alias("url_cnt"),
                          F.when(F.col("user_cnt") == 1, F.col("last_url")).otherwise(F.col("prev_url")).alias("prev_url"))
        last = batch.groupBy("uname").agg(F.count("*").alias("more"), F.max_by(F.struct("url"), F.struct(*ARRIVAL)).alias("now"))
        users = users.join(last, "uname", "full").select("uname", (F.coalesce("total", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("total"),
                                                         F.when(F.col("now").isNull(), F.col("last_url")).otherwise(F.col("now.url")).alias("last_url"))
        views = pages.unionByName(batch.select("uname", "url", F.lit(1).cast("bigint").alias("views")))
        return {"rows": rows, "users": users, "pages": views.groupBy("uname", "url").agg(F.sum("views").alias("views"))}

    clicks = stream_table(spark, data_dir, "page_hits", source, max_files).where("uname is not null").select("uname", "url", *ARRIVAL)
    run_available(clicks, out, f"{base}/checkpoint", per_batch)
    return read_output(spark, out, "rows", row).drop("batch_id")


def stream_moving_avg(spark: SparkSession, data_dir: str, rows: int = 3, delay_ms: int = 2_000, source: str | None = None,
                      max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Mean event time of each click and the ``rows - 1`` clicks of the user before it, in event-time order.

    A click waits until no click before it can come any more, which is ``delay`` behind
    the newest event time.  Clicks further behind take no part and go to the side output ``behind``.
    """
    base = base or stream_folder(spark, "moving-avg")
    out, click = f"{base}/out", "arrival_seq bigint, uname string, ts bigint"
    mean, columns, kept = f"{click}, avg_ts bigint", ["arrival_seq", "uname", "ts"], []

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        session = batch.sparkSession
        before = newest_time(session, out, batch_id - 1)
        newest, time = time_mark(batch, before)
        done = F.coalesce(F.col("ts") < F.lit(newest).cast("bigint") - delay_ms, F.lit(False))
        seen = max_before(batch, [F.col(c) for c in ARRIVAL], "ts").where("uname is not null and ts is not null")
        late = F.coalesce(F.greatest("max_prev_ts", F.lit(before).cast("bigint")) > F.col("ts") + delay_ms, F.lit(False))
        # The feed is put in order once, and each user's clicks once, for all outputs.
        seen = seen.select(*columns, late.alias("late")).persist(StorageLevel.DISK_ONLY)
        waiting = read_batch(session, out, "held", mean, batch_id - 1).select(*columns).unionByName(seen.where("not late").select(*columns))
        given = read_batch(session, out, "last", click, batch_id - 1)
        both = waiting.withColumn("given", F.lit(False)).unionByName(given.withColumn("given", F.lit(True)))
        means = moving_mean(both, "uname", [F.col("ts"), F.col("arrival_seq")], "ts", rows, [*columns, "given"]).persist(StorageLevel.DISK_ONLY)
        kept.extend([seen, means])
        latest = Window.partitionBy("uname").orderBy(F.desc("ts"), F.desc("arrival_seq"))
        last = means.where(done | F.col("given")).withColumn("nth", F.row_number().over(latest)).where(F.col("nth") < rows)
        means = means.where("not given").select(*columns, "avg_ts")
        return {"means": means.where(done), "held": means.where(~done), "last": last.select(*columns),
                "behind": seen.where("late").select(*columns), "time": time}

    clicks = stream_table(spark, data_dir, "page_hits", source, max_files).select("uname", "ts", *ARRIVAL)
    run_available(clicks, out, f"{base}/checkpoint", per_batch, kept=kept)
    return read_output(spark, out, "means", mean).drop("batch_id").unionByName(read_batch(spark, out, "held", mean, last_batch(spark, out)))


def stream_most_active_user(spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None,
                            base: str | None = None) -> DataFrame:
    """After each click, the user with the most clicks so far; among equals, the one who clicked last.

    First each click gets its user's count so far; the leader is then the user of the
    largest count, and of those the latest, among all clicks up to it.
    """
    base = base or stream_folder(spark, "most-active")
    out, user = f"{base}/out", "uname string, cnt bigint, time bigint, arrival_seq bigint"

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        users = read_batch(batch.sparkSession, out, "users", user, batch_id - 1)
        standing = F.struct("cnt", "time", "arrival_seq", "uname")
        clicks = batch.select("uname", "arrival_seq", F.unix_micros("ingest_time").alias("time"))
        order = [F.col("time"), F.col("arrival_seq")]
        counted = ordered_scan(clicks, ["uname"], order, row_number="more").join(users.select("uname", "cnt"), "uname", "left").select(
            "uname", "arrival_seq", "time", (F.col("more") + F.coalesce("cnt", F.lit(0))).alias("cnt"))
        # The leader so far comes before all new clicks.
        ahead = users.agg(F.max(standing).alias("ahead")).where("ahead is not null").select("ahead.*")
        led = ordered_scan(counted.withColumn("new", F.lit(True)).unionByName(ahead.withColumn("new", F.lit(False))), [], order,
                           maxes={"best": (standing, True)})
        latest = counted.select(*users.columns).unionByName(users).groupBy("uname").agg(F.max(F.struct("cnt", "time", "arrival_seq")).alias("last"))
        return {"leaders": led.where("new").select("arrival_seq", F.col("best.uname").alias("leader"), F.col("best.cnt").alias("leader_cnt")),
                "users": latest.select("uname", "last.*")}

    clicks = stream_table(spark, data_dir, "page_hits", source, max_files).where("uname is not null").select("uname", *ARRIVAL)
    run_available(clicks, out, f"{base}/checkpoint", per_batch)
    return read_output(spark, out, "leaders", "arrival_seq bigint, leader string, leader_cnt bigint").drop("batch_id")
