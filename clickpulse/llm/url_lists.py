"""Web captures judged by dated block lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame) -> DataFrame:
    """When each pattern was on each list: ``list, pattern, since, until``.

    ``entries`` has ``list, pattern, day`` and ``listed``, true where the pattern
    was added on that day and false where it was removed.  ``until`` is the first
    day it no longer applies, or null.  A removal wins over an addition of the same
    day; repeated additions continue each other.  Entries with a null are ignored.
    """
    days = (entries.select("list", _normal("pattern").alias("pattern"), "day", "listed").dropna()
            .groupBy("list", "pattern", "day").agg(F.min("listed").alias("listed")))
    until = F.lead("day").over(Window.partitionBy("list", "pattern").orderBy("day"))  # at most one row a day
    return days.withColumn("until", until).where("listed").select("list", "pattern", F.col("day").alias("since"), "until")


def _normal(url: str) -> Column:
    """Host in lower case and path, without scheme, user, port, query, fragment and last slash."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^[^/?#]*", 0), r"^[^@]*@|:\d*$|\.$", "")
    return F.concat(F.lower(host), F.regexp_replace(F.regexp_extract(bare, r"^[^/?#]*([^?#]*)", 1), "/+$", ""))


def _patterns(url: Column, depth: int) -> Column:
    """All patterns that cover a normal URL: its host and parent domains, and its paths up to ``depth`` parts."""
    parts = F.split(url, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = [F.when(F.size(parts) > n, F.array_join(F.slice(parts, 1, n + 1), "/")) for n in range(1, depth + 1)]
    return F.array_distinct(F.array_compact(F.concat(domains, F.array(*paths).cast("array<string>"))))


def judged_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched") -> DataFrame:
    """``captures`` with ``lists``, the sorted names of the lists that held the URL on the day it was fetched.

    A pattern is a domain, which covers its subdomains, or a host with a path,
    which covers what lies below it.  Every distinct URL and day is looked up once.
    A capture without URL or time, or on no list, gets an empty array; an existing
    column ``lists`` is replaced.  All captures stay.
    """
    held = intervals(entries)
    depth = held.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    rows = captures.select(F.struct(*(F.col(f"`{c}`") for c in captures.columns if c != "lists")).alias("row"),
                           _normal(url).alias("_url"), F.to_date(fetched).alias("_day"))
    asked = rows.select("_url", "_day").dropna().distinct()
    covered = asked.select("*", F.explode(_patterns(F.col("_url"), depth)).alias("pattern"))
    active = (F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    lists = (covered.join(held, "pattern").where(active).groupBy("_url", "_day")
             .agg(F.sort_array(F.collect_set("list")).alias("lists")))
    return rows.join(lists, ["_url", "_day"], "left").select(
        "row.*", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
