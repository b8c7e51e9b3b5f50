"""Watermarks and late data over tables, classified exactly in arrival order.

With ``m`` the largest event time among rows that arrived earlier (over the
whole feed), the watermark a row meets is ``m - delay - 1``.  A row whose
window ended ``delay`` before ``m`` is late for that window; within a
further ``lateness`` it still amends the window's count.  The prefix
maximum is a global ordered scan, cut into chunks so no task holds the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import window_start
from clickpulse.operators.scan import ordered_scan


def max_before(df: DataFrame, order: Sequence[Column], ts: str, name: str = "max_prev_ts") -> DataFrame:
    """Add the largest non-null ``ts`` among rows strictly earlier in ``order``."""
    return ordered_scan(df, [], order, maxes={name: (F.col(ts), False)})


def watermark_audit(df: DataFrame, order: Sequence[Column], ts: str, delay_ms: int) -> DataFrame:
    """Add ``watermark`` (``max_prev_ts - delay - 1``) and ``behind`` (``ts <= watermark``)."""
    seen = max_before(df, order, ts, "_m")
    wm = F.col("_m") - F.lit(delay_ms + 1)
    return seen.withColumn("watermark", wm).withColumn("behind", F.col(ts) <= F.col("watermark")).drop("_m")


def classify_lateness(df: DataFrame, order: Sequence[Column], ts: str, size_ms: int, delay_ms: int,
                      lateness_ms: int) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``lateness_class``: ``on_time``, ``amended`` or ``late``."""
    seen = max_before(df, order, ts, "_m")
    start = window_start(ts, size_ms)
    end = start + F.lit(size_ms)
    cls = F.when(F.col("_m").isNull() | (F.col("_m") < end + F.lit(delay_ms)), F.lit("on_time")) \
        .when(F.col("_m") < end + F.lit(delay_ms + lateness_ms), F.lit("amended")) \
        .otherwise(F.lit("late"))
    return seen.withColumns({"window_start": start, "window_end": end, "lateness_class": cls}).drop("_m")


def late_after_close(df: DataFrame, order: Sequence[Column], ts: str, size_ms: int) -> DataFrame:
    """Add window bounds and ``phase``: ``late`` when an earlier row already passed the window end."""
    seen = max_before(df, order, ts, "_m")
    start = window_start(ts, size_ms)
    end = start + F.lit(size_ms)
    phase = F.when(F.col("_m") >= end, F.lit("late")).otherwise(F.lit("on_time"))
    return seen.withColumns({"window_start": start, "window_end": end, "phase": phase}).drop("_m")


def merged_watermarks(feeds: DataFrame, order: Sequence[Column], feed_col: str, ts: str,
                      names: Sequence[str], delay_ms: int) -> DataFrame:
    """Per arriving row of several merged feeds: each feed's watermark and the merged one.

    A feed's watermark is its largest event time so far minus ``delay + 1``;
    the merged watermark is the lowest of them, and null until every feed
    has delivered a row.
    """
    maxes = {f"_max_{n}": (F.when(F.col(feed_col) == n, F.col(ts)), True) for n in names}
    seen = ordered_scan(feeds, [], order, maxes=maxes)
    marks = {f"{n}_watermark": F.col(f"_max_{n}") - F.lit(delay_ms + 1) for n in names}
    out = seen.withColumns(marks)
    all_present = F.lit(True)
    for n in names:
        all_present = all_present & F.col(f"{n}_watermark").isNotNull()
    merged = F.when(all_present, F.least(*[F.col(f"{n}_watermark") for n in names]))
    return out.withColumn("watermark", merged).drop(*[f"_max_{n}" for n in names])
