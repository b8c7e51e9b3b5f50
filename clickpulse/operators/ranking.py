"""Top-N per group and leader selection.

Ranks use ``row_number`` over ``(cnt desc, item asc)``; Spark plans a
``WindowGroupLimit`` before and after the shuffle, so every map task sends
at most ``n`` rows per group onward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], item: str, score: str, n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` items per group by ``score`` descending then ``item`` ascending.

    String items compare by code point (Spark compares UTF-8 bytes, which
    orders the same way).  Ranks run 1..n without gaps or repeats.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, group: Sequence[str], item: str, score: str,
             rank_col: str = "row_num") -> DataFrame:
    """Number every item within its group by ``score`` descending then ``item`` ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def most_frequent(df: DataFrame, key: str, rank: int = 1) -> DataFrame:
    """The key value with the ``rank``-th most rows (ties: smallest value), as a one-row frame.

    Null keys are ignored.  Counting is a partially aggregated ``groupBy``;
    only the per-key counts reach the final ordering.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # orderBy + limit plans a per-partition top-k, so only `rank` rows per
    # task reach the single final ordering.
    leaders = counts.orderBy(F.col("_n").desc(), F.col(key).asc()).limit(rank)
    w = Window.orderBy(F.col("_n").desc(), F.col(key).asc())
    return leaders.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == rank) \
        .select(F.col(key).alias("value"))
