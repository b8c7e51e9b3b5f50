"""Per-user running jobs against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from clickpulse.operators import scan
from clickpulse.plans import running_sql as S
from compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("chunks", [None, 3])
def test_moving_mean_divides_decimals_only_for_large_sums(spark, chunks):
    from pyspark.sql import functions as F

    from clickpulse.operators.running import moving_mean
    most = 2**63 - 1
    users = {"large": [most - 2, most - 1, most, most], "negative": [-most, -most, -8, -7, -7, 0, 1], "odd": [5, 5, None, 6], "": [1]}
    rows = [(user, i, v) for user, values in users.items() for i, v in enumerate(values)]
    means = moving_mean(spark.createDataFrame(rows, "user string, id long, v long"), "user", [F.col("id")], "v", 3, ["id"], chunks)
    want = []
    for user, i, _ in rows:
        some = [v for v in users[user][max(0, i - 2):i + 1] if v is not None]
        want.append((i, user, abs(sum(some)) // len(some) * (1 if sum(some) > 0 else -1)))
    assert_same_rows(rows_of_spark(means), want, "moving_mean")
    assert "div" in (plan := means._jdf.queryExecution().optimizedPlan().toString()) and "try_cast" in plan


@pytest.mark.parametrize("busy_rows", [100, 2])
def test_profile_of_missing_and_empty_pages(spark, monkeypatch, busy_rows):
    from pyspark.sql import functions as F

    from clickpulse.operators.running import profile
    monkeypatch.setattr(scan, "BUSY_ROWS", busy_rows)
    users = {"a": ["/x", None, "", None, "/x", "/x", ""], "": [None, None], "b": ["/x"]}
    clicks = [(i, user, url) for user, urls in users.items() for i, url in enumerate(urls)]
    found = profile(spark.createDataFrame(clicks, "id long, user string, url string"), "user", "url", [F.col("id")])
    want = [(i, user, url, i + 1, users[user][:i + 1].count(url), users[user][i - 1] if i else None) for i, user, url in clicks]
    assert_same_rows(rows_of_spark(found), want, "profile")


def test_profile_sorts_each_page_name_once(spark):
    from pyspark.sql import functions as F

    from clickpulse.operators.running import profile
    clicks = spark.createDataFrame([(1, "a", "/x")], "id long, user string, url string")
    plan = profile(clicks, "user", "url", [F.col("id")])._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    columns = plan.children().head().output()
    names = {columns.apply(i).name() for i in range(columns.size())}
    assert "_item_key" in names and "url" not in names


def test_scan_independent_of_chunking(spark, small_dir):
    from pyspark.sql import functions as F

    from clickpulse.operators.scan import ordered_scan
    from clickpulse.sources.tables import read_table
    hits = read_table(spark, small_dir, "page_hits").where("uname IS NOT NULL")
    order = [F.col("ingest_time"), F.col("arrival_seq")]
    results = []
    for chunks in (1, 3, 16):
        out = ordered_scan(hits, ["uname"], order, row_number="rn",
                           maxes={"m": (F.col("ts"), False)}, chunks=chunks)
        results.append(sorted(rows_of_spark(out.select("arrival_seq", "rn", "m")),
                              key=lambda r: r[0]))
    assert results[0] == results[1] == results[2]


def test_ticks_of_few_clicks_are_made_by_many_tasks(spark):
    from pyspark.sql import functions as F

    from clickpulse.operators.running import periodic_cumulative
    clicks = spark.createDataFrame([(f"user{i}", i) for i in range(100)], "uname string, ts long")
    tasks = periodic_cumulative(clicks, "uname", "ts", 10, 10_000).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 2


def test_tasks_of_a_scan_grow_with_its_rows(spark, monkeypatch):
    rows = spark.range(20_000).selectExpr("cast(id % 500 as string) as user", "id")
    monkeypatch.setattr(scan, "BUSY_ROWS", 200)
    counted = scan.ordered_scan(rows, ["user"], [rows["id"]], row_number="n")
    assert counted.rdd.getNumPartitions() == 100
    assert counted.where("n != id div 500 + 1").count() == 0
