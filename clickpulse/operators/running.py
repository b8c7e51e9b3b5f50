"""Running per-key values in arrival or event-time order.

Keyed folds of a stream (running counts, latest record, click paths,
leaders, changelogs, count windows) re-expressed over tables.  Order
positions come from ``ordered_scan`` and fixed-size row frames from
``frame_by_row_number``, so none of them puts a whole key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import exact_sum, truncated_div
from clickpulse.operators.scan import CHUNK, default_chunks, even_splits, frame_by_row_number, ordered_scan, with_chunks, with_key_chunks


def running_count(df: DataFrame, key: str, order: Sequence[Column], name: str = "cnt") -> DataFrame:
    """Rows of the key up to and including each row (1, 2, ... per key)."""
    return ordered_scan(df, [key], order, row_number=name)


def latest_by(df: DataFrame, keys: Sequence[str], values: Sequence[str], rank: Column) -> DataFrame:
    """Per key, the values of the row with the largest ``rank`` (a partially aggregated ``max_by``)."""
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def path_per_key(df: DataFrame, key: str, order: Sequence[Column], item: str,
                 last_value: str, chunks: int | None = None) -> DataFrame:
    """Per key: row count, non-null ``item`` values joined by ``', '`` in ``order``,
    and ``last_value`` of the last row.

    Built in two levels so no task collects a whole key: the input is cut
    into ranges of the order, each (key, range) piece sorts its own items,
    and the final step only concatenates one list per range.
    """
    position = F.struct(*order)
    ranged = with_chunks(df, order[0], chunks)
    pieces = ranged.groupBy(key, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_list(F.when(F.col(item).isNotNull(), F.struct(position.alias("p"), F.col(item).alias("v"))))
        .alias("_items"),
        F.max_by(F.col(last_value), position).alias("_last"))
    pieces = pieces.select(key, CHUNK, "_n", "_last",
                           F.transform(F.sort_array("_items"), lambda x: x["v"]).alias("_vals"))
    whole = pieces.groupBy(key).agg(
        F.sum("_n").alias("cnt"),
        F.sort_array(F.collect_list(F.struct(F.col(CHUNK).alias("c"), F.col("_vals").alias("v"))))
        .alias("_parts"),
        F.max_by("_last", CHUNK).alias(last_value))
    path = F.array_join(F.flatten(F.transform("_parts", lambda x: x["v"])), ", ")
    return whole.select(key, "cnt", path.alias("path"), last_value)


def leader_after_each(df: DataFrame, key: str, order: Sequence[Column], ids: Sequence[str]) -> DataFrame:
    """After each row, the key with the most rows so far; the most recently active key wins ties.

    Counts only grow, so the leader after row ``r`` is the key of the row
    with the largest ``(running count, position)`` among rows up to ``r``:
    a per-key running count, then a prefix maximum over all rows.  The
    prefix maximum runs per chunk of the order; what earlier chunks
    contribute comes from a small per-(key, chunk) aggregate of the input
    (a key's count through the chunk and its last position there), so the
    per-key counts are not computed twice.
    """
    splits = even_splits(df, order[0])
    position = F.struct(*order)
    counted = ordered_scan(df, [key], order, row_number="_cnt")

    per_key = with_chunks(df, order[0], splits=splits).groupBy(key, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"), F.max(position).alias("_last"))
    through = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best_of_key = per_key.select(CHUNK, F.struct(F.sum("_n").over(through).alias("_cnt"),
                                                 *[F.col(f"_last.{f}") for f in _field_names(df, order)],
                                                 F.col(key).alias("_key")).alias("_b"))
    earlier = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk: bounded, so it is broadcast.
    carry = best_of_key.groupBy(CHUNK).agg(F.max("_b").alias("_chunk_best")) \
        .select(CHUNK, F.max("_chunk_best").over(earlier).alias("_carry_best"))

    best = F.struct(F.col("_cnt"), *order, F.col(key).alias("_key"))
    local = with_chunks(counted, order[0], splits=splits)
    upto = Window.partitionBy(CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led = local.withColumn("_local_best", F.max(best).over(upto)).join(F.broadcast(carry), CHUNK) \
        .withColumn("_best", F.greatest("_local_best", "_carry_best"))
    return led.select(*ids, F.col("_best._key").alias("leader"), F.col("_best._cnt").alias("leader_cnt"))


def _field_names(df: DataFrame, order: Sequence[Column]) -> list[str]:
    """Names of the fields of ``struct(*order)`` as Spark assigns them."""
    return [f.name for f in df.select(F.struct(*order).alias("_p")).schema["_p"].dataType.fields]


def ttl_running_count(df: DataFrame, key: str, order: Sequence[Column], time_col: str,
                      ttl_us: int, name: str = "cnt", start: str | None = None) -> DataFrame:
    """Running count per key that restarts at 1 when the gap to the key's previous row reaches ``ttl``.

    A restart on a row with a value in column ``start`` begins there instead.
    """
    ranged, deal = with_key_chunks(df, [key], order[0])
    first = ordered_scan(ranged, [key], order, row_number="_rn", lasts={"_prev_t": (F.col(time_col), False)}, deal=deal)
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("_prev_t"))
    marked = first.withColumn("_reset", F.col("_prev_t").isNull() | (gap >= F.lit(ttl_us)))
    begun = F.coalesce(F.col(start), F.lit(1)) if start else F.lit(1)
    second = ordered_scan(marked, [key], order, lasts={"_before": (F.when(F.col("_reset"), F.col("_rn") - begun), True)})
    return second.withColumn(name, F.col("_rn") - F.col("_before")).drop("_rn", "_prev_t", "_reset", "_before", CHUNK)


def profile(df: DataFrame, key: str, item: str, order: Sequence[Column]) -> DataFrame:
    """Per row: the key's rows so far, the key's rows with the same ``item`` so far
    (nulls equal), and the previous row's ``item``."""
    ranged, deal = with_key_chunks(df, [key], order[0])
    first = ordered_scan(ranged, [key], order, row_number="user_cnt",
                         lasts={"_prev": (F.struct(F.col(item).alias("v")), False)}, deal=deal)
    # The item itself is left out while the rows are sorted again, and made from its key afterwards.
    keyed = first.withColumns({"_item_null": F.col(item).isNull(), "_item_key": F.coalesce(F.col(item), F.lit(""))}).drop(item)
    second = ordered_scan(keyed, [key, "_item_null", "_item_key"], order, row_number="url_cnt")
    return second.withColumn(item, F.when(~F.col("_item_null"), F.col("_item_key"))).select(
        *df.columns, "user_cnt", "url_cnt", F.col("_prev.v").alias("prev_url"))


def count_changelog(df: DataFrame, key: str, order: Sequence[Column], ids: Sequence[str]) -> DataFrame:
    """The running count per key as changes: ``+I 1`` for a new key, then ``-U n-1``, ``+U n``."""
    counted = running_count(df, key, order, "_n")
    changes = F.when(F.col("_n") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("_n").alias("cnt")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (F.col("_n") - 1).alias("cnt")),
                           F.struct(F.lit("+U").alias("op"), F.col("_n").alias("cnt"))))
    exploded = counted.select(*ids, key, F.posexplode(changes).alias("_pos", "_c"))
    return exploded.select(*ids, (F.col("_pos") + 1).cast("int").alias("change_no"),
                           F.col("_c.op").alias("op"), key, F.col("_c.cnt").alias("cnt"))


def fold_changelog(df: DataFrame, key: str, change_id: str, op: str, value: str) -> DataFrame:
    """Current table of a changelog: per key the change with the largest id decides;
    inserts and update-afters keep a row, retractions and deletes remove it.
    Repeated deliveries of a change (same id) are harmless."""
    last = df.groupBy(key).agg(F.max_by(F.struct(F.col(op).alias("op"), F.col(value).alias("v")),
                                        F.col(change_id)).alias("_last"))
    return last.where(F.col("_last.op").isin("+I", "+U")).select(key, F.col("_last.v").alias(value))


def count_blocks(df: DataFrame, key: str, order: Sequence[Column], n: int,
                 aggs: Sequence[Column]) -> DataFrame:
    """Per key, one row per full block of ``n`` consecutive rows (``block_no`` from 1).

    A trailing partial block gives no row.  ``aggs`` run over each block.
    """
    counted = running_count(df, key, order, "_rn")
    blocks = counted.withColumn("block_no", F.floor((F.col("_rn") - 1) / n).cast("bigint") + 1)
    out = blocks.groupBy(key, "block_no").agg(F.count(F.lit(1)).alias("_size"), *aggs)
    return out.where(F.col("_size") == n).drop("_size")


def sliding_count(df: DataFrame, key: str, order: Sequence[Column], size: int, slide: int,
                  aggs: Sequence[Column]) -> DataFrame:
    """On every ``slide``-th row of a key, ``aggs`` over its last ``size`` rows (``row_no``)."""
    counted = running_count(df, key, order, "_rn")
    return frame_by_row_number(counted, [key], "_rn", 1 - size, 0, aggs, target="row_no",
                               target_filter=lambda t: F.pmod(t, F.lit(slide)) == 0)


def moving_mean(df: DataFrame, key: str, order: Sequence[Column], value: str, rows: int,
                carry: Sequence[str], chunks: int | None = None) -> DataFrame:
    """Truncated integer mean of ``value`` over each row and up to ``rows - 1`` rows before it.

    Returns the ``carry`` columns of the row itself, the key and ``avg_<value>``.  The first rows
    of a busy key's chunk also need the last ones of its earlier chunks, which come from a small table.
    """
    ranged, deal = with_key_chunks(df, [key], order[0], chunks)
    piece = Window.partitionBy(key, CHUNK)
    frame = piece.orderBy(*order).rowsBetween(1 - rows, 0)
    local = (ranged.repartition(*deal) if deal else ranged).select("*", exact_sum(value).over(frame).alias("_sum"), F.count(value).over(frame).alias("_n"),
                          F.row_number().over(piece.orderBy(*order)).alias("_at"))
    newest = F.row_number().over(piece.orderBy(*[o.desc() for o in order]))
    tails = ranged.where(F.col(CHUNK) >= 0).withColumn("_back", newest).where(F.col("_back") < rows).groupBy(key, CHUNK).agg(
        F.sort_array(F.collect_list(F.struct("_back", F.col(value).cast("decimal(38,0)").alias("v")))).alias("_tail"))
    earlier = Window.partitionBy(key).orderBy(F.desc(CHUNK)).rowsBetween(1, max(rows - 1, 1))
    tails = tails.select(key, CHUNK, F.flatten(F.collect_list("_tail").over(earlier)).alias("_earlier"))
    missing = F.slice("_earlier", 1, F.greatest(F.lit(rows) - F.col("_at"), F.lit(0)))
    found = F.filter(F.coalesce(missing, F.array().cast(tails.schema["_earlier"].dataType)), lambda x: x["v"].isNotNull())
    total = F.aggregate(found, F.coalesce("_sum", F.lit(0)).cast("decimal(38,0)"), lambda a, x: (a + x["v"]).cast("decimal(38,0)"))
    n = F.col("_n") + F.size(found)
    # Dividing decimals is slow and needed only for the rare sum that does not fit a bigint.
    mean = F.coalesce(truncated_div(total.try_cast("bigint"), n), truncated_div(total, n.cast("decimal(38,0)")))
    return local.join(tails, [key, CHUNK], "left").select(*[c for c in carry if c != key], key, mean.alias(f"avg_{value}"))


def periodic_cumulative(df: DataFrame, key: str, ts: str, period_ms: int, horizon: int) -> DataFrame:
    """Per key, ticks every ``period`` from the key's first time up to ``horizon``, with the
    number of rows at or before each tick.  Idle keys keep ticking; counts never reset.

    Rows are counted per (key, first tick at or after them), a running sum over
    those sparse steps gives the counts, and each step is expanded over the
    ticks until the next step.  The running sum is keyed by tick steps, not
    rows, so its size is bounded by the time span.
    """
    firsts = df.groupBy(key).agg(F.min(ts).alias("_first"))
    steps = df.join(firsts, key).groupBy(key, "_first", first_tick(ts, "_first", period_ms).alias("_k")).agg(
        F.count(F.lit(1)).alias("_add"))
    return ticks_of_runs(tick_runs(steps, key, period_ms, horizon), key, period_ms)


def first_tick(ts: str | Column, first: str, period_ms: int) -> Column:
    """Number of the first tick at or after ``ts`` for a key whose first time is ``first``; ticks begin with 1."""
    time = F.col(ts) if isinstance(ts, str) else ts
    return F.greatest(F.lit(1), F.ceil((time - F.col(first)) / F.lit(period_ms))).cast("bigint")


def tick_runs(steps: DataFrame, key: str, period_ms: int, horizon: int) -> DataFrame:
    """Runs of ticks with equal counts: ticks ``_k`` to ``_to``, each with ``cnt``, the sum of ``_add`` so far.

    They cover every tick from a key's first step ``_k`` up to ``horizon``.  A key has at most one step a
    period, so its steps fit in one task; keys keep their number of tasks, because few steps make many ticks.
    """
    by_step = Window.partitionBy(key).orderBy("_k")
    last = F.floor((F.lit(horizon) - F.col("_first")) / F.lit(period_ms)).cast("bigint")
    runs = steps.repartition(4 * default_chunks(steps), key).select(
        key, "_first", "_k", F.least(F.lead("_k").over(by_step) - 1, last).alias("_to"), F.sum("_add").over(by_step).alias("cnt"))
    return runs.where(F.col("_k") <= F.col("_to"))


def ticks_of_runs(runs: DataFrame, key: str, period_ms: int) -> DataFrame:
    """One row per tick of ``tick_runs``: ``key, tick_ts, cnt``."""
    ticks = runs.select(key, "_first", "cnt", F.explode(F.sequence("_k", "_to")).alias("_tick"))
    return ticks.select(key, (F.col("_first") + F.col("_tick") * F.lit(period_ms)).alias("tick_ts"), "cnt")
