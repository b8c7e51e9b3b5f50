"""Delivery jobs: relational appends, key-value hashes and keyed file layouts.

Each job returns the rows exactly as the target holds them after the job.
The writers themselves live in ``clickpulse.sinks`` and take connection
settings as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import url_ts_text
from clickpulse.operators import running
from clickpulse.session import scratch_path
from clickpulse.sinks import files, jdbc, keyvalue
from clickpulse.sources.tables import read_table


def click_jdbc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for the relational click table: ``arrival_seq, uname, url_ts`` (re-deliveries kept)."""
    hits = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL")
    return hits.select("arrival_seq", "uname", url_ts_text().alias("url_ts"))


def click_jdbc_append(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "clicks",
                      properties: dict | None = None) -> DataFrame:
    """Append the clicks to a relational table in batches of 10 rows when ``url`` is given;
    returns the rows the table holds after the job."""
    rows = click_jdbc_rows(spark, data_dir)
    if url:
        jdbc.append_jdbc(rows, url, table, properties, batch_size=10)
    return rows


def last_click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last arriving click as a hash entry: ``field = uname``, ``value = 'url, ts'``."""
    hits = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL")
    last = running.latest_by(hits, ["uname"], ["url", "ts"],
                             F.struct(F.col("ingest_time"), F.col("arrival_seq")))
    return last.select(F.col("uname").alias("field"), url_ts_text().alias("value"))


def last_click_store(spark: SparkSession, data_dir: str, client_factory=None,
                     hash_name: str = "clicks") -> DataFrame:
    """Keep each user's last arriving click in hash ``clicks`` when a client factory is given;
    returns the hash's entries after the job."""
    rows = last_click_rows(spark, data_dir)
    if client_factory is not None:
        keyvalue.write_hash(rows, hash_name, "field", "value", client_factory)
    return rows


def keyed_partition_write(spark: SparkSession, data_dir: str, n_files: int | None = None,
                          out_dir: str | None = None, how: str = "key") -> DataFrame:
    """Write the click feed with all rows of a user (nulls included) in one file, and read it back.

    ``n_files`` is one for each million clicks, at least 8, unless given.  ``how`` also offers ``single``, ``random`` and ``even`` layouts.
    """
    hits = read_table(spark, data_dir, "page_hits") \
        .select("arrival_seq", "uname", "url", "ts", "ingest_time", "hit_id")
    target = out_dir or scratch_path(spark, "keyed-clicks")
    n_files = n_files or max(8, hits.count() // 1_000_000)
    files.write_parquet_layout(hits, target, how, n_files, "uname")
    return spark.read.schema(hits.schema).parquet(target)
