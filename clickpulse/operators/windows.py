"""Event-time and arrival-time windows: tumbling, hopping, cumulative and sessions.

Event times are epoch-millisecond ``bigint`` columns and windows are
half-open ``[start, end)`` intervals aligned to the epoch.  Every window
aggregate is a ``groupBy`` with partial (map-side) aggregation, so hot users
or hot windows are pre-combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import cumulate_ends, hop_starts, window_start


def assign_tumble(df: DataFrame, ts: str, size_ms: int, offset_ms: int = 0) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    start = window_start(ts, size_ms, offset_ms)
    return df.withColumns({"window_start": start, "window_end": start + F.lit(size_ms)})


def tumble_agg(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
               aggs: Sequence[Column], offset_ms: int = 0) -> DataFrame:
    """Aggregate per key and tumbling window; one row per non-empty window."""
    start = window_start(ts, size_ms, offset_ms).alias("window_start")
    out = df.groupBy(*keys, start).agg(*aggs)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def hop_agg(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, slide_ms: int,
            aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and sliding window ``[k*slide, k*slide + size)``.

    Each row is expanded to the ``size/slide`` windows holding it before the
    partial aggregate, the same expansion Spark uses for ``window(t, size, slide)``.
    """
    expanded = df.withColumn("window_start", F.explode(hop_starts(ts, size_ms, slide_ms)))
    out = expanded.groupBy(*keys, "window_start").agg(*aggs)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def cumulate_agg(df: DataFrame, keys: Sequence[str], ts: str, step_ms: int, max_ms: int,
                 aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key in cumulative windows that share a start and grow by ``step``.

    A row counts in every cumulative window of its base window whose end is
    after the row's time.
    """
    start = window_start(ts, max_ms)
    expanded = df.withColumns({"window_start": start,
                               "window_end": F.explode(cumulate_ends(ts, step_ms, max_ms))})
    return expanded.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def processing_time_window_agg(df: DataFrame, keys: Sequence[str], time_col: str,
                               size: str, offset: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and tumbling window on a timestamp column with an offset."""
    win = F.window(time_col, size, size, offset).alias("window")
    out = df.groupBy(*keys, win).agg(*aggs)
    return out.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "window")])
