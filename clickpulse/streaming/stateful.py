"""Per-row running values on streams with Spark's state store.

``running_count_stream`` emits, for every click, the user's click count so
far in arrival order, keeping one counter per user in the state store
(``transformWithStateInPandas``).  Within a micro-batch a user's rows are
ordered by ``(ingest_time, arrival_seq)`` before counting, so the result
equals the table job when files arrive in arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

OUTPUT_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("uname", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


class RunningCount(StatefulProcessor):
    """Keeps the number of rows seen per key and numbers new rows in arrival order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        batch = batch.sort_values(["ingest_time", "arrival_seq"], kind="mergesort")
        before = int(self.seen.get()[0]) if self.seen.exists() else 0
        counts = before + pd.RangeIndex(1, len(batch) + 1).to_numpy()
        self.seen.update((before + len(batch),))
        yield pd.DataFrame({"arrival_seq": batch["arrival_seq"].to_numpy(), "uname": key[0], "cnt": counts})

    def close(self) -> None:
        pass


def running_count_stream(clicks: DataFrame) -> DataFrame:
    """Per click of a stream: ``arrival_seq, uname, cnt`` (the user's clicks so far).

    The session must use the RocksDB state store (``ROCKSDB_PROVIDER``).
    """
    kept = clicks.where("uname IS NOT NULL").select("arrival_seq", "uname", "ingest_time")
    return kept.groupBy("uname").transformWithStateInPandas(
        statefulProcessor=RunningCount(), outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode="None")
