"""Bounded-size summaries: distinct-user sketches and heavy-hitter counters.

``pv_uv_sketch`` keeps one HyperLogLog++ sketch per window (a fixed number
of registers, merged across tasks by Spark's partial aggregation).

``heavy_hitters`` keeps one of Spark's frequent-items sketches per window,
also merged by partial aggregation, sized from the error that is allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import window_start


def pv_uv_sketch(df: DataFrame, ts: str, user: str, size_ms: int, rsd: float = 0.01) -> DataFrame:
    """Exact views and HyperLogLog++ distinct users per tumbling window."""
    start = window_start(ts, size_ms).alias("window_start")
    out = df.groupBy(start).agg(F.count(F.lit(1)).alias("pv"),
                                F.approx_count_distinct(user, rsd).alias("_uv"))
    return out.select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "pv",
                      F.greatest(F.col("_uv").cast("bigint"), F.lit(1).cast("bigint")).alias("uv_est"))


def heavy_hitters(df: DataFrame, ts: str, item: str, size_ms: int, n: int, error: float = 0.001) -> DataFrame:
    """Top ``n`` items per tumbling window with over-estimated counts from bounded summaries.

    With ``N`` rows in a window, every estimate lies within ``[true, true + error * N]``
    and every item with more than ``N/n + error * N`` rows is reported.  Returns
    ``window_start, window_end, url, cnt_est`` (the item column is named ``url`` in
    the output).  Rows with a null item or time are ignored.
    """
    # A sketch with room for m items is off by at most 3.5 N / m, and has room for 4/3 of the items it tracks.
    tracked = max(n, math.ceil(3.5 / error * 0.75))
    rows = df.where(F.col(ts).isNotNull() & F.col(item).isNotNull())
    top = rows.groupBy(window_start(ts, size_ms).alias("window_start")).agg(
        F.call_function("approx_top_k", F.col(item), F.lit(n), F.lit(tracked)).alias("top"))
    return top.select("window_start", F.inline("top").alias("url", "cnt_est")).select(
        "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "url", "cnt_est")
