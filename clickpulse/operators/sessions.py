"""Per-key sessions without gathering a key in one task.

Rows cover spans ``[start, end]``; a row opens a new session when its start
lies after every earlier span of its key has ended, so overlapping or
touching spans share a session.  Gap sessions are spans ``[ts, ts + gap]``
(rows exactly ``gap`` apart stay together); arrival-time sessions with a
per-row idle gap are spans ``[t, t + gap_r]``.

Two scans of ``operators.scan`` over rows that are shuffled once find the
sessions: the largest span end before a row decides whether it opens one,
and the last row that did so gives the start of its session.  Sessions
are then ordinary ``groupBy(key, session_start)`` groups, aggregated
partially before the shuffle, so a busy key spreads over as many groups as
it has sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.scan import ordered_scan, with_key_chunks


def span_sessions(df: DataFrame, key: str, order: Sequence[Column], start: Column, end: Column,
                  name: str = "session_start", chunks: int | None = None) -> DataFrame:
    """Add the start of each row's session.  ``order`` must sort rows by ``start`` first
    and end with a unique id; ``key`` must not be null."""
    staged, deal = with_key_chunks(df.withColumns({"_span_start": start, "_span_end": end}), [key], order[0], chunks)
    reached = ordered_scan(staged, [key], order, maxes={"_reach": (F.col("_span_end"), False)}, deal=deal)
    opens = F.when(F.col("_reach").isNull() | (F.col("_span_start") > F.col("_reach")), F.col("_span_start"))
    return ordered_scan(reached, [key], order, lasts={name: (opens, True)}).select(*df.columns, name)


def gap_sessions(df: DataFrame, key: str, order: Sequence[Column], ts: str, gap: int,
                 name: str = "session_start", chunks: int | None = None) -> DataFrame:
    """Add the ``ts`` of the first row of each row's session; a gap of more than ``gap``
    after the previous row opens a new session, exactly ``gap`` does not."""
    return span_sessions(df, key, order, F.col(ts), F.col(ts) + F.lit(gap), name, chunks)
