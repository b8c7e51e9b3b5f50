"""Approximate summaries stay within their stated error bounds against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.approx import heavy_hitters
from clickpulse.plans import windowed as W
from clickpulse.sources.tables import read_table


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_pv_uv_estimate_bounds(spark, sf):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    est = W.pv_uv_approx(spark, data_dir)
    hits = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL AND ts IS NOT NULL")
    exact = hits.groupBy((F.col("ts") - F.pmod("ts", F.lit(60000))).alias("window_start")).agg(
        F.count(F.lit(1)).alias("pv_x"), F.count_distinct("uname").alias("uv"))
    rows = est.join(exact, "window_start", "full_outer").collect()
    assert all(r["pv"] == r["pv_x"] for r in rows)
    close = sum(1 for r in rows if abs(r["uv_est"] - r["uv"]) <= 0.05 * r["uv"])
    assert close >= 0.95 * len(rows)
    assert all(r["uv"] / 2 <= r["uv_est"] <= 2 * r["uv"] and r["uv_est"] >= 1 for r in rows)


def _check_heavy_hitters(spark, df, size_ms, n, error):
    est = heavy_hitters(df, "ts", "url", size_ms, n, error).collect()
    kept = df.where("url IS NOT NULL AND ts IS NOT NULL") \
        .withColumn("window_start", F.col("ts") - F.pmod("ts", F.lit(size_ms)))
    exact = {(r["window_start"], r["url"]): r["c"]
             for r in kept.groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("c")).collect()}
    totals = {r["window_start"]: r["n"] for r in kept.groupBy("window_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    slack = {w: t * error for w, t in totals.items()}
    reported = {}
    for r in est:
        true = exact[(r["window_start"], r["url"])]
        assert true <= r["cnt_est"] <= true + slack[r["window_start"]]
        reported.setdefault(r["window_start"], set()).add(r["url"])
    for (w, url), c in exact.items():
        if c > totals[w] / n + slack[w]:
            assert url in reported.get(w, set())
    assert all(len(v) <= n for v in reported.values())


def test_heavy_hitters_bounds_on_feed(spark, data_dir):
    hits = read_table(spark, data_dir, "page_hits")
    _check_heavy_hitters(spark, hits, 3_600_000, 10, 1 / 1001)


def test_heavy_hitters_bounds_with_small_summaries(spark, data_dir):
    """Sketches far smaller than the number of URLs must drop some and be merged."""
    hits = read_table(spark, data_dir, "page_hits").repartition(4)
    _check_heavy_hitters(spark, hits, 3_600_000, 3, 1 / 21)
