"""Jobs that plug caller code into the pipeline: a SQL hash function, window functions, task maps."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.strhash import register_hash32
from clickpulse.operators import udfs
from clickpulse.sources.tables import read_table


def hash_columns(spark: SparkSession, data_dir: str, function_name: str = "hash32") -> DataFrame:
    """Each click with the 32-bit string hash of its user and URL, through a named SQL function."""
    register_hash32(spark, function_name)
    read_table(spark, data_dir, "page_hits").createOrReplaceTempView("clicks")
    return spark.sql(f"SELECT arrival_seq, uname, url, {function_name}(uname) AS uname_hash, "
                     f"{function_name}(url) AS url_hash FROM clicks")


#: Aggregates the window job applies by default: clicks, distinct pages and the time span.
DEFAULT_WINDOW_AGGREGATES = {
    "cnt": lambda: F.count(F.lit(1)),
    "n_urls": lambda: F.count_distinct("url"),
    "first_ts": lambda: F.min("ts"),
    "last_ts": lambda: F.max("ts"),
}


def custom_window_aggregate(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                            aggregates: dict | None = None) -> DataFrame:
    """Apply caller-supplied aggregates (name -> column factory) to each user's clicks per window."""
    hits = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL AND ts IS NOT NULL")
    chosen = aggregates or DEFAULT_WINDOW_AGGREGATES
    out = udfs.window_aggregate(hits, ["uname"], "ts", size_ms, [f().alias(n) for n, f in chosen.items()])
    return out.select("uname", "window_start", "window_end", *chosen)


def window_summary(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole-window function equal to the default aggregates, for ``custom_window_apply``."""
    windows = rows.groupby(["uname", "window_start"], sort=False)
    return windows.agg(cnt=("ts", "size"), n_urls=("url", "nunique"), first_ts=("ts", "min"), last_ts=("ts", "max")).reset_index()


def custom_window_apply(spark: SparkSession, data_dir: str, size_ms: int = 10_000, fn=window_summary,
                        schema: str = "uname string, window_start long, cnt long, n_urls long, "
                                      "first_ts long, last_ts long") -> DataFrame:
    """Apply a caller-supplied whole-window pandas function to each user's clicks per window.

    ``fn`` gets many whole windows at a time, see ``udfs.window_apply``.
    """
    hits = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL AND ts IS NOT NULL") \
        .select("uname", "url", "ts")
    return udfs.window_apply(hits, ["uname"], "ts", size_ms, fn, schema)


def _url_segments(batch: pd.DataFrame, task_index: int, resource) -> pd.DataFrame:
    """One row per non-empty path segment of each click's URL."""
    urls = batch["url"].fillna("")
    parts = urls.str.split(r"[/?&=]+", regex=True).explode()
    parts = parts[parts.notna() & (parts != "") & (parts != ".")]
    pos = parts.groupby(level=0).cumcount()
    return pd.DataFrame({"arrival_seq": batch["arrival_seq"].loc[parts.index].values,
                         "task_index": task_index, "pos": pos.values.astype("int32"),
                         "segment": parts.values, "setup_tag": resource})


def partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-to-many function over the clicks with per-task setup and teardown and the task index.

    The default function splits each URL into its path and query segments.
    """
    hits = read_table(spark, data_dir, "page_hits").select("arrival_seq", "url")
    return udfs.partition_map(hits, _url_segments,
                              "arrival_seq long, task_index int, pos int, segment string, setup_tag string",
                              setup=lambda index: f"task-{index}", teardown=lambda resource: None)
