"""Two-sided reconciliation: pair events of one feed with confirmations of another.

Per key, both sides are taken in order ``(ts, left before right, id)``.  A row
pairs with the oldest still-unpaired row of the other side whose time is at
least its own time minus ``tolerance``; otherwise it waits.  Whatever stays
unpaired is reported as missing its partner, with an alert time of its own
time plus the tolerance.  Amounts are never compared.

Keys with at most one row per side (the usual case) are settled with a
join: they match exactly when the two times are at most ``tolerance``
apart.  Only keys with repeated rows on a side go through the ordered
pairing, as a grouped pandas function over that key's rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


RESULT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("pay_ts", T.LongType()),
    T.StructField("receipt_ts", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("platform", T.StringType()),
    T.StructField("alert_ts", T.LongType()),
])

#: Pairing output: results final now (``kind = 'result'``), results the end of
#: input would add (``'flush'``) and carried rows (``'waiting'`` already
#: processed, ``'pending'`` not yet processed).
ADVANCE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    *RESULT_SCHEMA.fields,
    T.StructField("side", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("ts", T.LongType()),
])

_SIDE_COLUMNS = ["order_id", "side", "row_id", "ts", "amount", "platform", "kind"]


class _Row(tuple):
    """One side row: order_id, side, row_id, ts, amount, platform, kind."""
    __slots__ = ()
    order_id = property(lambda r: r[0])
    side = property(lambda r: r[1])
    row_id = property(lambda r: r[2])
    ts = property(lambda r: r[3])
    amount = property(lambda r: r[4])
    platform = property(lambda r: r[5])
    kind = property(lambda r: r[6])


def _pair_key(rows: list, tolerance_ms: int, watermark: int | None, full: bool) -> list:
    """Continue the ordered pairing of one key's rows (already sorted by ts, side, row_id).

    ``waiting`` rows were processed earlier; ``pending`` rows are processed
    when at or behind ``watermark`` (all of them when ``full``).  Returns
    ``(kind, status, pay, receipt)`` results, with kind ``result`` (final),
    ``flush`` (released only by the end of input), and carried rows as
    ``(kind, None, row, None)`` with kind ``waiting`` or ``pending``.
    """
    waiting = {0: deque(), 1: deque()}
    ready, later = [], []
    for row in rows:
        if row.kind == "waiting":
            waiting[row.side].append(row)
        elif full or (watermark is not None and row.ts <= watermark):
            ready.append(row)
        else:
            later.append(row)
    out = []

    def missing(kind, row):
        out.append((kind, "missing_right", row, None) if row.side == 0 else (kind, "missing_left", None, row))

    def step(kind, row):
        other = waiting[1 - row.side]
        while other and other[0].ts < row.ts - tolerance_ms:
            missing(kind, other.popleft())
        if other:
            partner = other.popleft()
            out.append((kind, "matched", row, partner) if row.side == 0 else (kind, "matched", partner, row))
        else:
            waiting[row.side].append(row)

    for row in ready:
        step("result", row)
    if full:
        for side in (0, 1):
            for row in waiting[side]:
                missing("result", row)
        return out
    for side in (0, 1):
        keep = deque()
        for row in waiting[side]:
            if watermark is not None and row.ts + tolerance_ms <= watermark:
                missing("result", row)
            else:
                keep.append(row)
                out.append(("waiting", None, row, None))
        waiting[side] = keep
    for row in later:
        out.append(("pending", None, row, None))
    # What the end of input would add: the later rows processed, then everything left.
    for row in later:
        step("flush", row)
    for side in (0, 1):
        for row in waiting[side]:
            missing("flush", row)
    return out


def _as_record(order_id: str, item: tuple, tolerance_ms: int) -> tuple:
    kind, status, pay, rec = item
    if status is None:
        row = pay
        return (kind, order_id, None, None, None, None, None, row.amount, row.platform, None,
                row.side, row.row_id, row.ts)
    alert = None
    if status == "missing_right":
        alert = pay.ts + tolerance_ms
    elif status == "missing_left":
        alert = rec.ts + tolerance_ms
    return (kind, order_id, status,
            None if pay is None else pay.row_id, None if rec is None else rec.row_id,
            None if pay is None else pay.ts, None if rec is None else rec.ts,
            None if rec is None else rec.amount, None if rec is None else rec.platform, alert,
            None, None, None)


def _pairing_partitions(tolerance_ms: int, watermark: int | None, full: bool):
    """mapInPandas body: walk a partition sorted by (order_id, ts, side, row_id), one key at a time."""
    def frame(records: list[tuple]) -> pd.DataFrame:
        # Nullable integers: a float column would round long ids next to a missing one.
        whole = {f.name: "Int64" for f in ADVANCE_SCHEMA.fields if isinstance(f.dataType, T.IntegralType)}
        return pd.DataFrame(records, columns=ADVANCE_SCHEMA.names, dtype=object).astype(whole)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, []
        for batch in batches:
            out = []
            if "kind" not in batch.columns:
                batch = batch.assign(kind="pending")
            columns = [batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in _SIDE_COLUMNS]
            for values in zip(*columns):
                row = _Row(values)
                if acc and row.order_id != current:
                    out.extend(_as_record(current, item, tolerance_ms)
                               for item in _pair_key(acc, tolerance_ms, watermark, full))
                    acc = []
                current = row.order_id
                acc.append(row)
            if out:
                yield frame(out)
        if acc:
            yield frame([_as_record(current, item, tolerance_ms)
                         for item in _pair_key(acc, tolerance_ms, watermark, full)])
    return run


def pair_in_order(sides: DataFrame, tolerance_ms: int, watermark: int | None = None,
                  full: bool = True) -> DataFrame:
    """Ordered pairing per order over ``sides`` (see ``sides_of``; an optional ``kind`` column marks
    rows carried from an earlier batch as ``waiting``), as ``ADVANCE_SCHEMA`` rows.

    Rows are hash-partitioned by order and sorted within each partition, and
    every task walks its orders in one Python pass: no per-order pandas frames.
    The exchange is keyed on ``xxhash64(order_id)``, which no input can
    already claim, so the optimizer never drops it in favour of an upstream
    partitioning that adaptive execution may have coalesced differently.
    """
    prepared = sides.repartition(F.xxhash64("order_id")).sortWithinPartitions("order_id", "ts", "side", "row_id")
    return prepared.mapInPandas(_pairing_partitions(tolerance_ms, watermark, full), ADVANCE_SCHEMA)


def sides_of(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both feeds as one frame of ``order_id, side (0 left, 1 right), row_id, ts, amount, platform``."""
    pays = left.select("order_id", F.lit(0).alias("side"), F.col("event_id").alias("row_id"), "ts",
                       F.lit(None).cast("double").alias("amount"), F.lit(None).cast("string").alias("platform"))
    receipts = right.select("order_id", F.lit(1).alias("side"), F.col("receipt_id").alias("row_id"), "ts",
                            "amount", "platform")
    return pays.unionByName(receipts)


def reconcile(left: DataFrame, right: DataFrame, tolerance_ms: int) -> DataFrame:
    """Pair ``left`` (``order_id, event_id, ts``) with ``right``
    (``order_id, receipt_id, ts, amount, platform``) and flag unpaired rows.

    Returns ``order_id, status, event_id, receipt_id, pay_ts, receipt_ts,
    amount, platform, alert_ts`` with status ``matched``, ``missing_right``
    (a left row without partner) or ``missing_left`` (a right row without
    partner).

    One partially aggregated ``groupBy(order_id)`` yields, per order, the
    row counts of both sides and, for orders with at most one row per side,
    the rows themselves, which settles those orders without a join.  Only
    the orders with repeated rows are paired in order by a grouped pandas
    function.
    """
    sides = sides_of(left, right)
    row = F.struct(F.col("row_id").alias("id"), F.col("ts").alias("ts"), F.col("amount").alias("amount"),
                   F.col("platform").alias("platform"))
    per_order = sides.groupBy("order_id").agg(
        F.count(F.when(F.col("side") == 0, F.lit(1))).alias("_nl"),
        F.count(F.when(F.col("side") == 1, F.lit(1))).alias("_nr"),
        F.max(F.when(F.col("side") == 0, row)).alias("_p"),
        F.max(F.when(F.col("side") == 1, row)).alias("_r"))
    single = (F.col("_nl") <= 1) & (F.col("_nr") <= 1)

    simple = per_order.where(single)
    has_p, has_r = F.col("_p").isNotNull(), F.col("_r").isNotNull()
    close = F.abs(F.col("_p.ts") - F.col("_r.ts")) <= F.lit(tolerance_ms)
    outcome = F.when(has_p & has_r & close, F.array(F.lit("matched"))) \
        .otherwise(F.filter(F.array(F.when(has_p, F.lit("missing_right")), F.when(has_r, F.lit("missing_left"))),
                            lambda x: x.isNotNull()))
    exploded = simple.withColumn("status", F.explode(outcome))
    pay_row = F.col("status") != "missing_left"
    rec_row = F.col("status") != "missing_right"
    settled = exploded.select(
        "order_id", "status",
        F.when(pay_row, F.col("_p.id")).alias("event_id"),
        F.when(rec_row, F.col("_r.id")).alias("receipt_id"),
        F.when(pay_row, F.col("_p.ts")).alias("pay_ts"),
        F.when(rec_row, F.col("_r.ts")).alias("receipt_ts"),
        F.when(rec_row, F.col("_r.amount")).alias("amount"),
        F.when(rec_row, F.col("_r.platform")).alias("platform"),
        F.when(F.col("status") == "missing_right", F.col("_p.ts") + F.lit(tolerance_ms))
        .when(F.col("status") == "missing_left", F.col("_r.ts") + F.lit(tolerance_ms))
        .cast("bigint").alias("alert_ts"))

    repeated = per_order.where(~single).select("order_id")
    ordered = pair_in_order(sides.join(repeated, "order_id", "left_semi"), tolerance_ms)
    return settled.unionByName(ordered.select(*[f.name for f in RESULT_SCHEMA.fields]))
