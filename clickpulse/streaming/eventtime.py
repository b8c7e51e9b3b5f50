"""Event time and watermarks for Spark's own streaming state.

``with_event_time`` turns an epoch-millisecond column into the event-time
timestamp and declares the watermark: rows more than ``delay`` behind the
largest event time seen may be dropped, and windows close once the
watermark passes their end.  Use it when late rows may be discarded in
exchange for bounded state; the exact jobs in ``streaming.jobs`` keep
every row instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, ts: str = "ts", delay: str = "2 seconds", name: str = "event_time") -> DataFrame:
    """Add the event-time column ``name`` from epoch milliseconds and set the watermark."""
    return df.withColumn(name, F.timestamp_millis(F.col(ts))).withWatermark(name, delay)


def url_view_counts_closed(stream: DataFrame, size: str = "10 seconds", delay: str = "2 seconds") -> DataFrame:
    """Views per URL per tumbling window, each window emitted once, after it closes (append mode).

    Output: ``url, cnt, window_start, window_end`` (epoch milliseconds).
    """
    timed = with_event_time(stream.where("url IS NOT NULL AND ts IS NOT NULL AND uname IS NOT NULL"),
                            "ts", delay)
    counts = timed.groupBy(F.window("event_time", size).alias("w"), "url").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("url", "cnt", F.unix_millis(F.col("w.start")).alias("window_start"),
                         F.unix_millis(F.col("w.end")).alias("window_end"))


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, lower_ms: int, upper_ms: int,
                         delay: str = "10 seconds") -> DataFrame:
    """Stream-stream join on ``key`` with ``left.ts + lower <= right.ts <= left.ts + upper``.

    Both sides carry a watermark, and the time bounds let Spark drop join
    state once the watermark passes them, so state stays bounded by the
    interval plus the delay.  ``left`` and ``right`` need ``key`` and ``ts``
    (epoch ms); right columns come back prefixed with ``r_``.
    """
    lt = with_event_time(left, "ts", delay, "l_time").alias("l")
    renamed = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    rt = with_event_time(renamed, "r_ts", delay, "r_time").alias("r")
    cond = (F.col(f"l.{key}") == F.col(f"r.r_{key}")) & \
        (F.col("r.r_time") >= F.col("l.l_time") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS")) & \
        (F.col("r.r_time") <= F.col("l.l_time") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    return lt.join(rt, cond, "inner").drop("l_time", "r_time")
