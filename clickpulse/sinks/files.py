"""File outputs: rolling text part files, CSV inserts, quarantines and keyed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE_GIB = 1 << 30


def records_per_file(df: DataFrame, text_col: str, max_file_bytes: int = ONE_GIB) -> int:
    """Rows per part file so that no file exceeds ``max_file_bytes``.

    Spark rolls part files by row count, so the bound uses the longest
    record (UTF-8 bytes plus the newline), found with one aggregate.
    """
    longest = df.agg(F.max(F.octet_length(F.col(text_col)) + 1)).first()[0] or 1
    return max(1, max_file_bytes // int(longest))


def write_rolling_text(df: DataFrame, text_col: str, path: str, max_file_bytes: int = ONE_GIB,
                       mode: str = "append") -> int:
    """Append one record per line to text part files of at most ``max_file_bytes``; returns the row cap."""
    cap = records_per_file(df, text_col, max_file_bytes)
    df.select(text_col).write.mode(mode).option("maxRecordsPerFile", cap).text(path)
    return cap


def start_rolling_text_stream(stream: DataFrame, text_col: str, path: str, checkpoint: str,
                              records_per_file: int, trigger: dict | None = None):
    """Start a stream that appends one record per line to text part files of at most
    ``records_per_file`` rows (use ``records_per_file`` for a byte bound); returns the query."""
    writer = (stream.select(text_col).writeStream.format("text")
              .option("path", path)
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", str(records_per_file))
              .outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def write_quarantine(bad: DataFrame, path: str, mode: str = "append") -> None:
    """Keep rejected input with the reason it was rejected, as Parquet."""
    bad.write.mode(mode).parquet(path)


def append_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append rows to a headerless CSV folder, binding columns by position.

    Leading and trailing spaces are written as they are, so text fields
    round-trip unchanged.
    """
    out = df.toDF(*columns) if columns else df
    (out.write.mode("append")
     .option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def layout(df: DataFrame, how: str, n_files: int, key: str | None = None, seed: int = 17) -> DataFrame:
    """Arrange rows for writing: ``key`` (equal keys in one file), ``single``, ``random`` or ``even``."""
    if how == "key":
        return df.repartition(n_files, F.col(key))
    if how == "single":
        return df.repartition(1)
    if how == "random":
        return df.repartition(n_files, F.rand(seed))
    if how == "even":
        return df.repartition(n_files)
    raise ValueError(f"unknown layout {how!r}")


def write_parquet_layout(df: DataFrame, path: str, how: str, n_files: int, key: str | None = None,
                         mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet with one of the layouts of ``layout``."""
    layout(df, how, n_files, key).write.mode(mode).parquet(path)


def write_apart(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write the rows of each value of ``column`` to an output of their own, ``<column>=<value>``, and read all back."""
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
