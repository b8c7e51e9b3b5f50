"""Event-time progress and late clicks, classified exactly in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import lateness
from clickpulse.operators.scan import ordered_scan
from clickpulse.session import scratch_path
from clickpulse.sinks.files import write_apart
from clickpulse.sources import topics
from clickpulse.sources.tables import read_table



def _arrival():
    """Arrival order of the click feed."""
    return [F.col("ingest_time"), F.col("arrival_seq")]


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hits").where("url IS NOT NULL AND ts IS NOT NULL") \
        .select("arrival_seq", "url", "ts", "ingest_time")


def watermark_audit(spark: SparkSession, data_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """Per click, the watermark in force when it arrived and whether the click is behind it."""
    hits = read_table(spark, data_dir, "page_hits").select("arrival_seq", "ts", "ingest_time")
    out = lateness.watermark_audit(hits, _arrival(), "ts", delay_ms)
    return out.select("arrival_seq", "ts", "watermark", "behind")


def classified_clicks(spark: SparkSession, data_dir: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                      lateness_ms: int = 5_000) -> DataFrame:
    """Every kept click with its window and lateness class (``on_time``, ``amended``, ``late``)."""
    return lateness.classify_lateness(_kept(spark, data_dir), _arrival(), "ts", size_ms, delay_ms, lateness_ms)


def late_click_window_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                            delay_ms: int = 2_000, lateness_ms: int = 5_000, out_dir: str | None = None) -> DataFrame:
    """Per URL and window: clicks counted on time or as amendments, and late clicks diverted.

    The clicks go to outputs of their own in ``out_dir`` (default: the shared folder), those
    that came after their window expired to ``lateness_class=late``.  ``late_window_emissions``
    gives the count again for each amendment.
    """
    classified = write_apart(classified_clicks(spark, data_dir, size_ms, delay_ms, lateness_ms),
                             out_dir or scratch_path(spark, "click-lateness"), "lateness_class")
    cls = F.col("lateness_class")
    return classified.groupBy("url", "window_start", "window_end").agg(
        F.count(F.when(cls != "late", F.lit(1))).alias("cnt"),
        F.count(F.when(cls == "amended", F.lit(1))).alias("amended_cnt"),
        F.count(F.when(cls == "late", F.lit(1))).alias("late_cnt"))


def late_window_emissions(spark: SparkSession, data_dir: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                          lateness_ms: int = 5_000) -> DataFrame:
    """What a late-aware window count emits, in order, per URL and window.

    Emission 1 is the count when the window closes (its on-time clicks);
    every amending click then re-emits the count including itself, in
    arrival order.  Late clicks emit nothing (they go to ``late_clicks``).
    """
    classified = classified_clicks(spark, data_dir, size_ms, delay_ms, lateness_ms)
    cls = F.col("lateness_class")
    on_time = classified.groupBy("url", "window_start", "window_end").agg(
        F.count(F.when(cls == "on_time", F.lit(1))).alias("_on_time"))
    closes = on_time.select("url", "window_start", "window_end", F.lit(1).cast("bigint").alias("emission_no"),
                            F.col("_on_time").alias("cnt"), F.lit("close").alias("trigger"),
                            F.lit(None).cast("bigint").alias("arrival_seq"))
    amended = classified.where(cls == "amended").select("url", "window_start", "window_end", "arrival_seq",
                                                         "ingest_time")
    numbered = ordered_scan(amended, ["url", "window_start"], _arrival(), row_number="_k")
    amends = numbered.join(on_time.select("url", "window_start", "_on_time"), ["url", "window_start"]).select(
        "url", "window_start", "window_end", (F.col("_k") + 1).alias("emission_no"),
        (F.col("_on_time") + F.col("_k")).alias("cnt"), F.lit("amendment").alias("trigger"), "arrival_seq")
    return closes.unionByName(amends)


def late_clicks(spark: SparkSession, data_dir: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                lateness_ms: int = 5_000) -> DataFrame:
    """The side output of ``late_click_window_count``: clicks that arrived after their window expired."""
    classified = classified_clicks(spark, data_dir, size_ms, delay_ms, lateness_ms)
    return classified.where(F.col("lateness_class") == "late").drop("lateness_class")


def tumble_late_deltas(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Per URL and window, the on-time count and one merged count of clicks that came after it closed."""
    phased = lateness.late_after_close(_kept(spark, data_dir), _arrival(), "ts", size_ms)
    return phased.groupBy("url", "window_start", "window_end", "phase").agg(F.count(F.lit(1)).alias("cnt"))


def union_progress(spark: SparkSession, data_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """Watermark of the click feed merged with the click topic, after every arriving row.

    Clicks arrive at their ingest time, topic records at their bus time
    (replays removed, only well-formed values).  Each feed's watermark is
    its largest event time so far minus ``delay + 1``; the merged watermark
    is the lower of the two, null until both feeds have a row.
    """
    hits = read_table(spark, data_dir, "page_hits").select(
        F.lit("hits").alias("feed"), F.col("arrival_seq").alias("source_id"),
        F.lit(None).cast("int").alias("partition"), F.col("ingest_time").alias("arrival_time"), "ts")
    records = topics.parse_click_records(topics.distinct_records(read_table(spark, data_dir, "topic_records")))
    recs = records.where("ok").select(
        F.lit("topic").alias("feed"), F.col("offset").alias("source_id"), "partition",
        F.col("timestamp").alias("arrival_time"), "ts")
    merged = hits.unionByName(recs)
    order = [F.col("arrival_time"), F.col("feed"), F.col("partition"), F.col("source_id")]
    out = lateness.merged_watermarks(merged, order, "feed", "ts", ["hits", "topic"], delay_ms)
    return out.select("feed", "source_id", "partition", "arrival_time", "ts", "hits_watermark",
                      "topic_watermark", "watermark")
