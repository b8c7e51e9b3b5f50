"""Event-sequence detection per key: adjacent runs, timeouts and followed-by matches.

Rows are taken per key in a total order.  "Adjacent" steps look at the next
rows of the key with nothing skipped, so predicates are evaluated on the
rows *before* any filtering.  The next ``n - 1`` rows of every row are
gathered with ``frame_by_row_number`` (bounded groups of ``n`` rows); the
next matching row of any distance comes from a backward ``ordered_scan``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.scan import frame_by_row_number, ordered_scan


def next_rows(df: DataFrame, key: str, order: Sequence[Column], n: int,
              fields: dict[str, Column]) -> DataFrame:
    """Per row: ``key``, ``start_rn`` and ``steps``, the row and up to ``n - 1`` following rows
    of its key as ``array<struct<o, fields...>>`` in order (``o`` is the distance)."""
    counted = ordered_scan(df.select(key, *[c.alias(name) for name, c in fields.items()], *order),
                           [key], order, row_number="_rn")
    step = F.struct(F.col("_offset").alias("o"), *[F.col(name) for name in fields])
    return frame_by_row_number(counted, [key], "_rn", 0, n - 1,
                               [F.sort_array(F.collect_list(step)).alias("steps")], target="start_rn")


def adjacent_matches(df: DataFrame, key: str, order: Sequence[Column], is_step: Column, ts: Column,
                     row_id: Column, n: int, within_ms: int) -> DataFrame:
    """Every row that starts ``n`` adjacent qualifying rows spanning less than ``within``.

    Matches overlap: ``n + 1`` qualifying rows in a row give two matches.
    Returns ``key``, ``first_id`` and ``times`` (the ``n`` times in order).
    """
    seq = next_rows(df, key, order, n, {"ok": is_step, "t": ts, "rid": row_id})
    steps = F.col("steps")
    complete = (F.size(steps) == n) & F.forall(steps, lambda s: F.coalesce(s["ok"], F.lit(False))) & \
        ((F.element_at(steps, n)["t"] - F.element_at(steps, 1)["t"]) < F.lit(within_ms))
    return seq.where(complete).select(key, F.element_at(steps, 1)["rid"].alias("first_id"),
                                      F.transform(steps, lambda s: s["t"]).alias("times"))


def attempt_outcomes(df: DataFrame, key: str, order: Sequence[Column], is_step: Column, ts: Column,
                     row_id: Column, n: int, within_ms: int) -> DataFrame:
    """Fate of the attempt each qualifying row starts: ``matched``, ``broken`` or ``timeout``.

    The attempt walks the following rows: one at or after ``start + within``
    (or the end of the key's rows) before completion is a timeout at
    ``start + within``; a non-qualifying row first breaks it; ``n``
    qualifying adjacent rows within the time match it.
    """
    seq = next_rows(df, key, order, n, {"ok": is_step, "t": ts, "rid": row_id})
    first = F.element_at("steps", 1)
    start = first["t"]
    outcome = F.lit("matched")
    for i in range(n, 1, -1):
        step = F.when(F.size("steps") >= i, F.element_at("steps", i))
        outcome = F.when(step.isNull() | (step["t"] - start >= F.lit(within_ms)), F.lit("timeout")) \
            .when(~F.coalesce(step["ok"], F.lit(False)), F.lit("broken")) \
            .otherwise(outcome)
    started = seq.where(F.coalesce(first["ok"], F.lit(False)))
    return started.select(key, first["rid"].alias("row_id"), start.alias("start_ts"), outcome.alias("outcome"),
                          F.when(outcome == "timeout", start + F.lit(within_ms)).alias("timeout_ts"))


def followed_by(df: DataFrame, key: str, ts: str, row_id: str, is_first: Column, is_then: Column,
                within_ms: int, carry: Sequence[str] = ()) -> DataFrame:
    """For each row satisfying ``is_first``, the first later row of its key satisfying ``is_then``
    (rows between are skipped; several starts may share one match).

    Order is ``(ts, row_id)``.  Returns the start rows with ``then_id`` and
    ``then_ts`` of the match, or nulls, and ``matched`` when it came less
    than ``within`` after the start.
    """
    marked = df.select(key, ts, row_id, *carry, is_first.alias("_first"), is_then.alias("_then"))
    later = F.when(F.coalesce(F.col("_then"), F.lit(False)),
                   F.struct(F.col(ts).alias("t"), F.col(row_id).alias("rid")))
    scanned = ordered_scan(marked, [key], [-F.col(ts), -F.col(row_id)], lasts={"_next": (later, False)})
    starts = scanned.where(F.coalesce(F.col("_first"), F.lit(False)))
    matched = F.col("_next").isNotNull() & ((F.col("_next.t") - F.col(ts)) < F.lit(within_ms))
    return starts.select(key, ts, row_id, *carry, F.col("_next.rid").alias("then_id"),
                         F.col("_next.t").alias("then_ts"), matched.alias("matched"))
