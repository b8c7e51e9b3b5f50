"""Click records passed on from one topic to another, each once, with the bad ones set aside."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import render_click
from clickpulse.operators.scan import ordered_scan
from clickpulse.operators.sessions import span_sessions
from clickpulse.sinks.topics import as_records
from clickpulse.sources.topics import RECORD_ID, parse_click_records
from clickpulse.streaming.runner import read_batch, run_available


def relay_click_topic(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                      publish: Callable[[DataFrame], None] | None = None) -> None:
    """Relay click records from a topic stream: good ones, rendered as text records, go to
    ``<out_dir>/relayed`` and to ``publish``, bad ones with the reason to ``<out_dir>/quarantine``.

    A record that comes again, in the same micro-batch or any later one, is dropped.  For
    that, the offsets seen are kept as ranges for each partition of a topic: a few
    rows, however long the stream runs.  If a batch fails after ``publish``, it is
    published again, as message buses do; the stored outputs hold each record once.
    """
    ranges = "place string, first bigint, last bigint"

    def per_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        known = read_batch(batch.sparkSession, out_dir, "seen", ranges, batch_id - 1).withColumn("new", F.lit(False))
        rows = batch.dropDuplicates(RECORD_ID).withColumn("place", F.concat_ws(" ", "partition", "topic"))
        spans = rows.select("place", F.col("offset").alias("first"), F.col("offset").alias("last"), F.lit(True).alias("new")).unionByName(known)
        order = [F.col("first"), F.col("new")]
        reached = ordered_scan(spans, ["place"], order, lasts={"until": (F.when(~F.col("new"), F.col("last")), True)})
        again = reached.where("new and until >= first").select("place", F.col("first").alias("offset"))
        parsed = parse_click_records(rows.join(again, ["place", "offset"], "left_anti"))
        # Ranges that touch or overlap become one.
        seen = span_sessions(spans, "place", order, F.col("first"), F.col("last") + 1).groupBy("place", "session_start").agg(F.max("last").alias("last"))
        good = parsed.where("ok").select(*RECORD_ID, "key", render_click().alias("value"))
        if publish:
            publish(as_records(good, F.col("value"), F.col("key")))
        return {"relayed": good, "quarantine": parsed.where("not ok").select(*RECORD_ID, "value", "reason"),
                "seen": seen.withColumnRenamed("session_start", "first")}

    run_available(records, out_dir, checkpoint, per_batch)
