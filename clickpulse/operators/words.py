"""Word tokens of text lines and their counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import ColumnOrName, col


def tokens(line: ColumnOrName) -> Column:
    """Tokens of a line: trailing spaces removed, then split on every single space.

    An empty line gives one empty token, a line of only spaces gives none,
    and double spaces give empty tokens.  Tabs, punctuation, case and
    Unicode form stay part of the tokens.
    """
    text = col(line)
    only_spaces = (F.length(text) > 0) & (F.rtrim(text) == "")
    return F.when(only_spaces, F.array().cast("array<string>")) \
        .otherwise(F.split(F.rtrim(text), " ", -1))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per distinct token: ``word``, ``cnt`` (partially aggregated before the shuffle)."""
    words = lines.select(F.explode(tokens(line)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
