"""Routing, splitting, expanding and merging the click feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import text_or_null, url_ts_text
from clickpulse.operators import ranking
from clickpulse.session import scratch_path
from clickpulse.sinks.files import write_apart
from clickpulse.sources.tables import read_table

HOME = "./home"


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hits")


def _nth_busiest(hits: DataFrame, rank: int):
    row = ranking.most_frequent(hits, "uname", rank).first()
    return None if row is None else row["value"]


def route_first_match(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each click's first matching route: ``hot`` (busiest user), ``home`` (the home page) or ``other``;
    each route is written to its own output."""
    hits = _hits(spark, data_dir)
    hot = _nth_busiest(hits, 1)
    route = F.when(F.col("uname") == F.lit(hot), "hot").when(F.col("url") == HOME, "home").otherwise("other")
    routed = hits.select("arrival_seq", route.alias("route"), "uname", "url", "ts")
    return write_apart(routed, out_dir or scratch_path(spark, "routes"), "route")


def split_by_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Independent branches: ``hot`` (busiest user), ``home`` (the home page) and ``rest`` (neither);
    a click may be in both ``hot`` and ``home``.  Each branch is written to its own output."""
    hits = _hits(spark, data_dir)
    hot = _nth_busiest(hits, 1)
    is_hot = F.coalesce(F.col("uname") == F.lit(hot), F.lit(False))
    is_home = F.coalesce(F.col("url") == HOME, F.lit(False))
    branches = F.filter(F.array(F.when(is_hot, F.lit("hot")), F.when(is_home, F.lit("home")),
                                F.when(~is_hot & ~is_home, F.lit("rest"))), lambda b: b.isNotNull())
    split = hits.select(F.explode(branches).alias("branch"), "arrival_seq", "uname", "url", "ts")
    return write_apart(split, out_dir or scratch_path(spark, "branches"), "branch")


def conditional_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, one or two rows per click: ``user -> url`` for the busiest user, the user and the URL
    as two rows for the second busiest, nothing for the others."""
    hits = _hits(spark, data_dir)
    first, second = _nth_busiest(hits, 1), _nth_busiest(hits, 2)
    out = F.when(F.col("uname") == F.lit(first),
                 F.array(F.concat(F.col("uname"), F.lit(" -> "), text_or_null("url")))) \
        .when(F.col("uname") == F.lit(second), F.array(F.col("uname"), text_or_null("url"))) \
        .otherwise(F.array().cast("array<string>"))
    return hits.select("arrival_seq", F.posexplode(out).alias("pos", "value")) \
        .select("arrival_seq", F.col("pos").cast("int").alias("pos"), "value")


def unpivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per click: the user, and ``'url, ts'``."""
    hits = _hits(spark, data_dir)
    return hits.select("arrival_seq", F.posexplode(F.array(F.col("uname"), url_ts_text())).alias("pos", "value")) \
        .select("arrival_seq", F.col("pos").cast("int").alias("pos"), "value")


def union_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores as ``('number', value)`` and clicks as ``(url, 0)`` in one labelled feed."""
    scores = read_table(spark, data_dir, "user_scores").select(
        F.lit("score").alias("source"), F.col("score_id").alias("source_id"),
        F.lit("number").alias("label"), F.col("value").alias("n"))
    hits = _hits(spark, data_dir).select(
        F.lit("hit").alias("source"), F.col("arrival_seq").alias("source_id"),
        F.col("url").alias("label"), F.lit(0).alias("n"))
    return scores.unionByName(hits)
