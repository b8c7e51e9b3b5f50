"""Skew-safe ordered scans: running values per key without one task per key.

A plain ``Window.partitionBy(user).orderBy(t)`` sends all rows of a user to
one task, and one user may hold a third of a feed.  ``ordered_scan`` instead
cuts the rows of busy keys into *chunks* that are contiguous ranges of the scan
order, runs the window inside each ``(key, chunk)`` piece, and adds a carry-in
computed from a small table of per-piece summaries.  Other keys are one piece
each and need no carry-in.

Chunk boundaries come from row counts per range of the leading order column;
they are computed once and applied with a binary search (``Bucketizer``).  The chunk
of a row is therefore a pure function of the row: every branch of the plan,
and every retry after a lost executor, assigns the same chunk.

``frame_by_row_number`` turns fixed-size row frames (the last ``k`` rows,
the next ``k`` rows) into bounded groups: every row is copied to the few
frame positions that include it and the frames are aggregated with
ordinary, partially aggregated ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
#: Keys with more rows than this are cut into chunks.
BUSY_ROWS = 500_000
_LRN = "_local_rn"


def default_chunks(df: DataFrame) -> int:
    """Number of chunks: one per shuffle partition of the session."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _numeric_lead(df: DataFrame, lead: Column) -> Column:
    lead_type = df.select(lead.alias("_lead")).schema[0].dataType
    if isinstance(lead_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(lead).cast("double")
    return lead.cast("double")


def even_splits(df: DataFrame, lead: Column, chunks: int | None = None, rounds: int = 8) -> list[float]:
    """Boundaries that cut ``lead`` into at most ``chunks`` ranges of about equal row counts.

    Rows are counted per narrow range with an ordinary ``groupBy``, which combines
    before the shuffle; ranges that still hold too much are cut finer in the next
    round, at most ``rounds`` times.  Usually one round is enough.  Each is a job
    over one column, so compute the boundaries once and pass them to all scans that
    share the lead order column.
    """
    n = chunks or default_chunks(df)
    lead = _numeric_lead(df, lead)
    low, high, total = df.select(lead.alias("x")).where("x is not null and not isnan(x)").agg(
        F.min("x"), F.max("x"), F.count("x")).first()
    if n <= 1 or not total or low == high:
        return []
    most, edges, heavy = total / n, [low, high], {0: total}
    for _ in range(rounds):
        finer = {edges[i] + (edges[i + 1] - edges[i]) * k / parts for i, rows in heavy.items()
                 for parts in [4 * ceil(rows / most)] for k in range(1, parts)}
        edges = sorted({*edges, *finer})
        counts = dict(with_chunks(df.select(lead.alias("x")).where("x is not null and not isnan(x)"), F.col("x"),
                                  splits=edges[1:-1]).groupBy(CHUNK).count().collect())
        heavy = {i: rows for i, rows in counts.items() if rows > most}
        if not heavy:
            break
    splits, held = [], 0
    for i, edge in enumerate(edges[1:-1]):
        held += counts.get(i, 0)
        if held + counts.get(i + 1, 0) > most:
            splits.append(edge)
            held = 0
    return splits


def with_chunks(df: DataFrame, lead: Column, chunks: int | None = None,
                splits: list[float] | None = None) -> DataFrame:
    """Add ``_chunk``: the index of the range of ``lead`` that holds each row.

    Chunks are contiguous in ascending ``lead`` order (nulls in chunk 0,
    where Spark sorts them), and hold about equal numbers of rows.  The
    boundaries are ``splits`` when given, else ``even_splits``.
    """
    if splits is None:
        splits = even_splits(df, lead, chunks)
    if not splits:
        return df.withColumn(CHUNK, F.lit(0))
    # NaN goes to an extra last chunk, where Spark also sorts it.
    bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")],
                            inputCol="_chunk_lead", outputCol="_chunk_idx", handleInvalid="keep")
    staged = df.withColumn("_chunk_lead", F.coalesce(_numeric_lead(df, lead), F.lit(float("-inf"))))
    return bucketizer.transform(staged).withColumn(CHUNK, F.col("_chunk_idx").cast("int")) \
        .drop("_chunk_lead", "_chunk_idx")


def with_key_chunks(df: DataFrame, keys: Sequence[str], lead: Column,
                    chunks: int | None = None) -> tuple[DataFrame, tuple]:
    """Add ``_chunk``: for rows of busy keys the index of their range of ``lead``, -1 for all others.

    Busy keys have over ``BUSY_ROWS`` rows, or one of ``chunks`` equal parts of the input where given.
    Also returns how to ``repartition`` the rows for scans so that each task sorts about ``BUSY_ROWS``
    of them: a number of tasks and columns, or nothing where the session has as many cores.
    """
    most = BUSY_ROWS if chunks is None else df.count() // chunks
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total, busy = sizes.agg(F.sum("_rows"), F.collect_list(F.when(F.col("_rows") > most, F.struct(*keys, "_rows")))).first()
    tasks = ceil((total or 0) / BUSY_ROWS)
    deal = (tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else ()
    if not busy:
        return df.withColumn(CHUNK, F.lit(-1)), deal
    # There are at most as many busy keys as such parts in the input.
    known = df.sparkSession.createDataFrame([tuple(r)[:-1] for r in busy], df.select(*keys).schema)
    marked = df.join(F.broadcast(known.withColumn("_busy", F.lit(True))), list(keys), "left")
    parts = ceil(sum(r["_rows"] for r in busy) / max(most, 1))
    splits = even_splits(marked.where("_busy"), lead, parts)
    return with_chunks(marked, lead, splits=splits).withColumn(
        CHUNK, F.when(F.col("_busy"), F.col(CHUNK)).otherwise(-1)).select(*df.columns, CHUNK), deal and (*deal, CHUNK)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column], *,
                 row_number: str | None = None,
                 maxes: dict[str, tuple[Column, bool]] | None = None,
                 lasts: dict[str, tuple[Column, bool]] | None = None,
                 sums: dict[str, tuple[Column, bool]] | None = None,
                 chunks: int | None = None, deal: tuple = ()) -> DataFrame:
    """Add running values per key in a total order.

    ``keys`` are grouping columns that must not be null (filter first); an
    empty list scans the whole input as one sequence.  ``order`` is a list of
    ascending sort expressions that orders the rows of a key totally (end
    with a unique id); negate a numeric expression to scan backwards.  Each output is given
    as ``name -> (expression, inclusive)``; ``inclusive`` says whether the
    current row is part of its own prefix.

    * ``row_number``: 1-based position of the row within its key;
    * ``maxes``: largest non-null value so far;
    * ``lasts``: last non-null value so far;
    * ``sums``: sum so far, nulls counted as 0.

    Scans that follow each other in the same order share one shuffle if ``df`` has
    the column ``_chunk`` of ``with_key_chunks`` for these keys or some of them.  The first
    one then takes what else that returns as ``deal``.
    """
    maxes, lasts, sums = maxes or {}, lasts or {}, sums or {}
    keys = list(keys)
    if CHUNK in df.columns:
        ranged = df
    elif keys:
        ranged, deal = with_key_chunks(df, keys, order[0], chunks)
    else:
        ranged = with_chunks(df, order[0], chunks)

    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = [F.row_number().over(w).alias(_LRN)]
    for name, (expr, inclusive) in maxes.items():
        local_cols.append(F.max(expr).over(incl if inclusive else excl).alias(f"_lm_{name}"))
    for name, (expr, inclusive) in lasts.items():
        local_cols.append(F.last(expr, ignorenulls=True).over(incl if inclusive else excl)
                          .alias(f"_ll_{name}"))
    for name, (expr, inclusive) in sums.items():
        local_cols.append(F.coalesce(F.sum(F.coalesce(expr, F.lit(0))).over(incl if inclusive else excl),
                                     F.lit(0)).alias(f"_ls_{name}"))
    local = (ranged.repartition(*deal) if deal else ranged).select("*", *local_cols)

    # One summary row per (key, chunk) of the busy keys.
    # It is aggregated from the chunked input with partial aggregation, so
    # only the summaries are shuffled.
    position = F.struct(*order)
    summary_aggs = [F.count(F.lit(1)).alias("_cc")]
    for name, (expr, _) in maxes.items():
        summary_aggs.append(F.max(expr).alias(f"_cm_{name}"))
    for name, (expr, _) in lasts.items():
        summary_aggs.append(F.max_by(expr, F.when(expr.isNotNull(), position)).alias(f"_cl_{name}"))
    for name, (expr, _) in sums.items():
        summary_aggs.append(F.sum(F.coalesce(expr, F.lit(0))).alias(f"_cs_{name}"))
    summary = ranged.where(F.col(CHUNK) >= 0).groupBy(*keys, CHUNK).agg(*summary_aggs)

    wc = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))) \
        .orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_cc").over(wc), F.lit(0)).alias("_kc")]
    for name in maxes:
        carry_cols.append(F.max(f"_cm_{name}").over(wc).alias(f"_km_{name}"))
    for name in lasts:
        carry_cols.append(F.last(f"_cl_{name}", ignorenulls=True).over(wc).alias(f"_kl_{name}"))
    for name in sums:
        carry_cols.append(F.coalesce(F.sum(f"_cs_{name}").over(wc), F.lit(0)).alias(f"_ks_{name}"))
    carry = summary.select(*keys, CHUNK, *carry_cols)
    if not keys:
        # At most one row per chunk, so broadcasting it is bounded.
        carry = F.broadcast(carry)

    joined = local.join(carry, on=[*keys, CHUNK], how="left")
    out = []
    if row_number:
        out.append((F.col(_LRN) + F.coalesce("_kc", F.lit(0))).alias(row_number))
    for name in maxes:
        out.append(F.greatest(F.col(f"_lm_{name}"), F.col(f"_km_{name}")).alias(name))
    for name in lasts:
        out.append(F.coalesce(F.col(f"_ll_{name}"), F.col(f"_kl_{name}")).alias(name))
    for name in sums:
        out.append((F.col(f"_ls_{name}") + F.coalesce(f"_ks_{name}", F.lit(0))).alias(name))
    return joined.select(*df.columns, *out)


def frame_by_row_number(df: DataFrame, keys: Sequence[str], rn: str, lo: int, hi: int,
                        aggs: Sequence[Column], *, target: str = "target_rn",
                        target_filter=None) -> DataFrame:
    """Aggregate the row frame ``[t + lo, t + hi]`` for every row position ``t`` of a key.

    ``rn`` is the 1-based position within the key (see ``ordered_scan``).
    Row ``r`` is copied to each ``t`` in ``[r - hi, r - lo]`` (``hi - lo + 1``
    copies), optionally restricted by ``target_filter(t)``; then
    ``groupBy(keys, t)`` aggregates each frame.  Only positions that exist
    are returned.  The output has ``keys``, ``target`` and the ``aggs``;
    ``aggs`` may use the columns ``_is_anchor`` (true on row ``t`` itself)
    and ``_offset`` (``r - t``, the row's place in the frame).
    """
    r = F.col(rn)
    targets = F.sequence(r - F.lit(hi), r - F.lit(lo))
    if target_filter is not None:
        targets = F.filter(targets, target_filter)
    copied = df.select("*", F.explode(targets).alias(target)) \
        .withColumns({"_is_anchor": F.col(target) == r, "_offset": r - F.col(target)})
    grouped = copied.groupBy(*keys, target).agg(F.max("_is_anchor").alias("_has_anchor"), *aggs)
    return grouped.where("_has_anchor").drop("_has_anchor")
