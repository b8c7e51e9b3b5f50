"""Text files as one row per line, as tables or as a stream of newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder`` as a stream (column ``line``).

    A landing folder replays after a restart from the checkpoint, which a
    socket feed cannot do.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumnRenamed("value", "line")
