"""Running Structured Streaming queries to completion with replay-safe outputs.

Every micro-batch is written to ``<sink>/batch_id=<n>`` with overwrite, so
a batch that is replayed after a failure replaces its own output instead of
adding to it.  Together with the query checkpoint this gives exactly-once
results across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import scratch_path


def stream_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a stream's checkpoint and outputs under the cluster's shared folder."""
    return scratch_path(spark, purpose)


def run_available(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                  per_batch: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None,
                  output_mode: str = "append", filed_by: str | None = None, kept: list[DataFrame] | None = None) -> None:
    """Process all input available now, then stop.

    ``per_batch(batch, batch_id)`` returns named outputs; each is written to
    ``<sink_dir>/<name>/batch_id=<id>``.  Without it the batch itself goes to
    ``<sink_dir>/main``.  Outputs with the column ``filed_by`` get a folder for
    each of its values, so that later batches read only those they need.
    ``per_batch`` may persist what several outputs are made from and add it to
    ``kept``; it is released when the batch is written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # several outputs read it
        try:
            outputs = per_batch(batch, batch_id) if per_batch else {"main": batch}
            for name, out in outputs.items():
                writer = out.write.mode("overwrite")
                if filed_by in out.columns:
                    writer = writer.partitionBy(filed_by)
                writer.parquet(f"{sink_dir}/{name}/batch_id={batch_id}")
        finally:
            for frame in (batch, *(kept or [])):
                frame.unpersist()
            if kept:
                kept.clear()

    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_output(spark: SparkSession, sink_dir: str, name: str, schema: str) -> DataFrame:
    """All micro-batch outputs of ``name`` (with ``batch_id``), or an empty frame."""
    schema = f"{schema}, batch_id int"
    try:
        return spark.read.schema(schema).parquet(f"{sink_dir}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch has ended yet


def read_batch(spark: SparkSession, sink_dir: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """What one micro-batch wrote as ``name``; nothing for a negative id, before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink_dir}/{name}/batch_id={batch_id}")


def newest_time(spark: SparkSession, sink_dir: str, batch_id: int) -> int | None:
    """The largest event time up to the end of a micro-batch, as its ``time_mark`` says."""
    row = read_batch(spark, sink_dir, "time", "newest bigint", batch_id).first()
    return row and row[0]


def time_mark(batch: DataFrame, before: int | None) -> tuple[int | None, DataFrame]:
    """The largest ``ts`` of a micro-batch and all before it, and the output ``time`` that keeps it for the next."""
    newest = max((t for t in (before, batch.agg(F.max("ts")).first()[0]) if t is not None), default=None)
    return newest, batch.sparkSession.createDataFrame([(newest,)], "newest bigint")


def last_batch(spark: SparkSession, sink_dir: str, name: str = "time") -> int:
    """Id of the last micro-batch that wrote rows as ``name``, -1 if none did."""
    last = read_output(spark, sink_dir, name, "newest bigint").agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last
