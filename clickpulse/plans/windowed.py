"""Windowed click metrics over the ``page_hits`` feed.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the
folder and returns a lazy DataFrame.  Windows are epoch-millisecond
intervals ``[start, end)`` aligned to 0; re-delivered clicks count again
because every delivery is a row of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import int_mean
from clickpulse.operators import approx, ranking, sessions, windows
from clickpulse.sources.tables import read_table

TEN_SECONDS = 10_000
FIVE_SECONDS = 5_000
ONE_MINUTE = 60_000
FIVE_MINUTES = 300_000
ONE_HOUR = 3_600_000


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hits")


def url_view_count(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views per URL per tumbling event-time window, with the window bounds."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL")
    counts = windows.tumble_agg(hits, ["url"], "ts", size_ms, [F.count(F.lit(1)).alias("cnt")])
    return counts.select("url", "cnt", "window_start", "window_end")


def _url_counts(spark: SparkSession, data_dir: str, size_ms: int, require_user: bool) -> DataFrame:
    cond = "url IS NOT NULL AND ts IS NOT NULL" + (" AND uname IS NOT NULL" if require_user else "")
    hits = _hits(spark, data_dir).where(cond)
    return windows.tumble_agg(hits, ["url"], "ts", size_ms, [F.count(F.lit(1)).alias("cnt")])


def window_top_n(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS, n: int = 3) -> DataFrame:
    """The ``n`` most viewed URLs of each tumbling window, with rank and count.

    Two stages, as a streaming engine would run them: count per (window,
    url), then rank within each window and keep the first ``n``.
    """
    counts = _url_counts(spark, data_dir, size_ms, require_user=True)
    top = ranking.top_n(counts, ["window_start"], "url", "cnt", n)
    return top.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "cnt")


def window_top1(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """The single most viewed URL per window (ties: smallest URL)."""
    top = window_top_n(spark, data_dir, size_ms, 1)
    return top.select("window_start", "window_end", "url", "cnt")


def window_rank(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Every URL of each window numbered by descending view count."""
    counts = _url_counts(spark, data_dir, size_ms, require_user=False)
    ranked = ranking.rank_all(counts, ["window_start"], "url", "cnt", "row_num")
    return ranked.select("window_start", "window_end", "url", "cnt",
                         F.col("row_num").cast("int").alias("row_num"))


def hop_top_n(spark: SparkSession, data_dir: str, size_ms: int = ONE_HOUR,
              slide_ms: int = FIVE_MINUTES, n: int = 3) -> DataFrame:
    """Top ``n`` URLs in each sliding window (one hour every five minutes by default)."""
    hits = _hits(spark, data_dir).where("url IS NOT NULL AND ts IS NOT NULL")
    counts = windows.hop_agg(hits, ["url"], "ts", size_ms, slide_ms, [F.count(F.lit(1)).alias("cnt")])
    top = ranking.top_n(counts, ["window_start"], "url", "cnt", n)
    return top.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "cnt")


def pv_uv(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Per window over all users: page views, exact distinct users and views per user.

    Distinct users are counted in two partially aggregated stages
    (per window and user, then per window) instead of funnelling a window's
    rows through one distinct set.
    """
    hits = _hits(spark, data_dir).where("ts IS NOT NULL AND uname IS NOT NULL")
    per_user = windows.tumble_agg(hits, ["uname"], "ts", size_ms, [F.count(F.lit(1)).alias("views")])
    out = per_user.groupBy("window_start", "window_end").agg(
        F.sum("views").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return out.select("window_start", "window_end", "pv", "uv",
                      (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv"))


def pv_uv_approx(spark: SparkSession, data_dir: str, size_ms: int = ONE_MINUTE) -> DataFrame:
    """Page views and approximate distinct users per window, with a fixed-size sketch per window."""
    hits = _hits(spark, data_dir).where("ts IS NOT NULL AND uname IS NOT NULL")
    return approx.pv_uv_sketch(hits, "ts", "uname", size_ms)


def url_top_n_approx(spark: SparkSession, data_dir: str, size_ms: int = ONE_HOUR, n: int = 10) -> DataFrame:
    """Most viewed URLs per window from bounded-size heavy-hitter summaries."""
    hits = _hits(spark, data_dir).where("url IS NOT NULL AND ts IS NOT NULL")
    return approx.heavy_hitters(hits, "ts", "url", size_ms, n)


def user_window_count(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Clicks per user per tumbling window (a null URL still counts)."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL")
    out = windows.tumble_agg(hits, ["uname"], "ts", size_ms, [F.count(F.lit(1)).alias("cnt")])
    return out.select("uname", "window_start", "window_end", "cnt")


#: The same count per user and window written as SQL over a ``clicks`` view,
#: with the windowing table function form of the grouping.
USER_WINDOW_COUNT_SQL = """
SELECT uname,
       ts - pmod(ts, {size}) AS window_start,
       ts - pmod(ts, {size}) + {size} AS window_end,
       count(*) AS cnt
FROM clicks
WHERE uname IS NOT NULL AND ts IS NOT NULL
GROUP BY uname, ts - pmod(ts, {size})
"""


def user_window_count_sql(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """``user_window_count`` through a temporary view and Spark SQL."""
    _hits(spark, data_dir).createOrReplaceTempView("clicks")
    return spark.sql(USER_WINDOW_COUNT_SQL.format(size=size_ms))


#: Top three URLs per window through a view and a ranked subquery.
WINDOW_TOP_N_SQL = """
SELECT window_start, window_end, CAST(row_num AS INT) AS rank, url, cnt FROM (
  SELECT window_start, window_end, url, cnt,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url ASC) AS row_num
  FROM (SELECT ts - pmod(ts, {size}) AS window_start, ts - pmod(ts, {size}) + {size} AS window_end,
               url, count(*) AS cnt
        FROM clicks
        WHERE uname IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL
        GROUP BY ts - pmod(ts, {size}), url))
WHERE row_num <= {n}
"""


def window_top_n_sql(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS, n: int = 3) -> DataFrame:
    """``window_top_n`` written in Spark SQL over a temporary view."""
    _hits(spark, data_dir).createOrReplaceTempView("clicks")
    return spark.sql(WINDOW_TOP_N_SQL.format(size=size_ms, n=n))


def tumble_path(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Per user and window: click count and the non-null URLs joined in arrival order."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL")
    out = windows.tumble_agg(hits, ["uname"], "ts", size_ms, [
        F.count(F.lit(1)).alias("cnt"),
        F.collect_list(F.when(F.col("url").isNotNull(),
                              F.struct(F.col("ingest_time"), F.col("arrival_seq"), F.col("url"))))
        .alias("_visits")])
    path = F.array_join(F.transform(F.sort_array("_visits"), lambda v: v["url"]), ", ")
    return out.select("uname", "window_start", "window_end", "cnt", path.alias("path"))


def hop_count(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS,
              slide_ms: int = FIVE_SECONDS) -> DataFrame:
    """Clicks per user in overlapping windows (10 s every 5 s by default)."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL")
    out = windows.hop_agg(hits, ["uname"], "ts", size_ms, slide_ms, [F.count(F.lit(1)).alias("cnt")])
    return out.select("uname", "window_start", "window_end", "cnt")


def cumulate_count(spark: SparkSession, data_dir: str, step_ms: int = FIVE_SECONDS,
                   max_ms: int = TEN_SECONDS) -> DataFrame:
    """Clicks per user in windows sharing a start and growing by ``step`` up to ``max``."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL")
    out = windows.cumulate_agg(hits, ["uname"], "ts", step_ms, max_ms, [F.count(F.lit(1)).alias("cnt")])
    return out.select("uname", "window_start", "window_end", "cnt")


def tumble_int_avg(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Per user and window: count and the truncated integer mean of event times."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL")
    out = windows.tumble_agg(hits, ["uname"], "ts", size_ms,
                             [F.count(F.lit(1)).alias("cnt"), int_mean("ts").alias("avg_ts")])
    return out.select("uname", "window_start", "window_end", "cnt", "avg_ts")


def _latest_first_arrival():
    """Ordering for 'largest ts, earliest arrival on ties' as a max_by key."""
    return F.struct(F.col("ts"), -F.unix_micros("ingest_time"), -F.col("arrival_seq"))


def tumble_latest(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Per user and window, the click with the latest event time (earliest arrival on ties)."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL")
    out = windows.tumble_agg(hits, ["uname"], "ts", size_ms, [
        F.max_by(F.struct("url", "ts", "arrival_seq"), _latest_first_arrival()).alias("_pick")])
    return out.select("uname", "window_start", "window_end", "_pick.url", "_pick.ts", "_pick.arrival_seq")


def tumble_all_latest(spark: SparkSession, data_dir: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Per window over all users, the click with the latest event time (earliest arrival on ties)."""
    hits = _hits(spark, data_dir).where("ts IS NOT NULL")
    out = windows.tumble_agg(hits, [], "ts", size_ms, [
        F.max_by(F.struct("uname", "url", "ts", "arrival_seq"), _latest_first_arrival()).alias("_pick")])
    return out.select("window_start", "window_end", "_pick.uname", "_pick.url", "_pick.ts",
                      "_pick.arrival_seq")


def event_sessions(spark: SparkSession, data_dir: str, gap_ms: int = FIVE_MINUTES) -> DataFrame:
    """All clicks with a user and a time, each with the start of its session."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL") \
        .select("uname", "url", "ts", "ingest_time", "arrival_seq")
    order = [F.col("ts"), F.col("ingest_time"), F.col("arrival_seq")]
    return sessions.gap_sessions(hits, "uname", order, "ts", gap_ms)


def session_count(spark: SparkSession, data_dir: str, gap_ms: int = FIVE_MINUTES) -> DataFrame:
    """Per user, clicks per event-time session closed by ``gap`` of inactivity.

    Clicks exactly ``gap`` apart stay in one session; the session ends at the
    last click plus the gap.
    """
    rows = event_sessions(spark, data_dir, gap_ms)
    out = rows.groupBy("uname", "session_start").agg(F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("_last"))
    return out.select("uname", "session_start", (F.col("_last") + F.lit(gap_ms)).alias("session_end"), "cnt")


def session_stats(spark: SparkSession, data_dir: str, gap_ms: int = FIVE_MINUTES) -> DataFrame:
    """Per user session: clicks, distinct URLs, duration and the path in event-time order."""
    rows = event_sessions(spark, data_dir, gap_ms)
    visit = F.when(F.col("url").isNotNull(),
                   F.struct(F.col("ts"), F.col("ingest_time"), F.col("arrival_seq"), F.col("url")))
    out = rows.groupBy("uname", "session_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("last_ts"), F.collect_list(visit).alias("_visits"))
    urls = F.transform(F.sort_array("_visits"), lambda v: v["url"])
    return out.select("uname", "session_start", "last_ts",
                      (F.col("last_ts") - F.col("session_start")).alias("duration_ms"), "cnt",
                      F.size(F.array_distinct(urls)).cast("bigint").alias("n_urls"),
                      F.array_join(urls, ", ").alias("path"))


def session_top_urls(spark: SparkSession, data_dir: str, gap_ms: int = FIVE_MINUTES, n: int = 3) -> DataFrame:
    """The ``n`` most visited URLs of each user session (ties: smallest URL), with rank and visits."""
    rows = event_sessions(spark, data_dir, gap_ms).where("url IS NOT NULL")
    visits = rows.groupBy("uname", "session_start", "url").agg(F.count(F.lit(1)).alias("cnt"))
    top = ranking.top_n(visits, ["uname", "session_start"], "url", "cnt", n)
    return top.select("uname", "session_start", F.col("rank").cast("int").alias("rank"), "url", "cnt")


def ingest_day_count(spark: SparkSession, data_dir: str, size: str = "1 day",
                     offset: str = "-8 hours") -> DataFrame:
    """Clicks per user per arrival-time day, days starting at 16:00 UTC by default."""
    hits = _hits(spark, data_dir).where("uname IS NOT NULL")
    return windows.processing_time_window_agg(hits, ["uname"], "ingest_time", size, offset,
                                              [F.count(F.lit(1)).alias("cnt")])


def dynamic_session_count(spark: SparkSession, data_dir: str, gap_modulus_ms: int = 100_000) -> DataFrame:
    """Per user, arrival-time sessions where each click sets its own idle gap of ``ts mod 100000`` ms.

    A click covers ``[ingest_time, ingest_time + gap)``; overlapping or
    touching spans form one session.  A click with a zero gap covers nothing
    and is left out.
    """
    hits = _hits(spark, data_dir).where("uname IS NOT NULL AND ts IS NOT NULL") \
        .withColumn("_gap_us", F.pmod(F.col("ts"), F.lit(gap_modulus_ms)) * 1000).where("_gap_us > 0")
    start = F.unix_micros("ingest_time")
    rows = sessions.span_sessions(hits, "uname", [F.col("ingest_time"), F.col("arrival_seq")],
                                  start, start + F.col("_gap_us"), "_session_us")
    out = rows.groupBy("uname", "_session_us").agg(F.count(F.lit(1)).alias("cnt"),
                                                  F.max(start + F.col("_gap_us")).alias("_end_us"))
    return out.select("uname", F.timestamp_micros("_session_us").alias("session_start"),
                      F.timestamp_micros("_end_us").alias("session_end"), "cnt")
