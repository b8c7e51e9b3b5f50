"""Values that are easily lost to rounding, line ends or an ignored setting."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.functions.columns import int_mean
from clickpulse.operators.reconcile import reconcile
from clickpulse.operators.scan import CHUNK, even_splits, with_chunks
from clickpulse.sources.click_log import parse_click_text


def test_integer_mean_is_truncated_exactly(spark):
    big = 9_007_199_254_740_993  # one above what a double can tell apart
    rows = [("a", big), ("a", big), ("b", -7), ("b", 0), ("c", None)]
    got = dict(spark.createDataFrame(rows, "k string, v long").groupBy("k").agg(int_mean("v")).collect())
    assert got == {"a": big, "b": -3, "c": None}
    ones = spark.range(4_000_000).select(F.when(F.col("id") == 0, 0).otherwise(1).cast("long").alias("v"))
    assert ones.agg(int_mean("v")).first()[0] == 0


def test_only_one_carriage_return_is_removed(spark):
    lines = {"a,b,1": True, "a,b,1\r": True, "a,b,1\r\r": False, "a,b,1\n": False, "a,b,-5 \r": True, "a,b,1\r\n": False}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert dict(rows.select("line", parse_click_text("line")["ok"]).collect()) == lines


def test_reconciled_ids_keep_all_digits(spark):
    big = 9_007_199_254_740_993
    pays = spark.createDataFrame([("o", big, 0), ("o", big + 2, 50_000)], "order_id string, event_id long, ts long")
    receipts = spark.createDataFrame([("o", big + 4, 10, 1.0, "x"), ("o", big + 6, 900_000, 1.0, "x")],
                                     "order_id string, receipt_id long, ts long, amount double, platform string")
    got = {tuple(r) for r in reconcile(pays, receipts, 10_000).select("status", "event_id", "receipt_id").collect()}
    assert got == {("matched", big, big + 4), ("missing_right", big + 2, None), ("missing_left", None, big + 6)}


def test_chunks_are_even_on_skewed_times(spark):
    times = [*range(1000), *range(10_000_000, 10_000_200), 5_000_000_000]
    rows = spark.createDataFrame([(t,) for t in times] + [(None,)], "ts long")
    splits = even_splits(rows, F.col("ts"), 8)
    sizes = [r["count"] for r in with_chunks(rows, F.col("ts"), splits=splits).groupBy(CHUNK).count().collect()]
    assert len(splits) >= 7 and max(sizes) <= 2 * len(times) / 8
