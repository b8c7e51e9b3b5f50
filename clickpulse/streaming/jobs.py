"""Streaming forms of the click, word and sign-in jobs.

Each job reads its table as a file stream (new files in the folder are
picked up incrementally), keeps progress in a checkpoint, and returns the
final result once all available input has been processed; it equals the
batch job on the same rows.

* Running counts without event time (words, users) use Spark's own
  streaming aggregation in ``update`` mode; the result is the last update of
  every key.
* Windowed counts are aggregated per micro-batch and the partial counts are
  summed, so rows arriving hours late still count exactly and no window
  state lives in memory.
* Late-row classification keeps the feed's high-water mark per batch id,
  so a replayed batch is classified the same way.
* Every job takes the folder ``base`` that keeps its progress; passing the folder of
  an earlier run resumes it.  Sign-in alerts, reconciliation and order timeouts
  write rows that come more than ``delay_ms`` late to a side output (``late_rows``).
* Sign-in alerts keep only the rows that can still take part in a match
  (those within the sequence time limit of the event-time watermark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import window_start
from clickpulse.operators import ranking, sequences, words
from clickpulse.operators.reconcile import pair_in_order
from clickpulse.operators.lateness import classify_lateness
from clickpulse.sinks.topics import latest_per_key
from clickpulse.sources.tables import read_stream_table, table_path
from clickpulse.streaming.runner import read_output, run_available, stream_folder


def _source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_stream_table(spark, table_path(data_dir, name), name, max_files)


def _late(batch: DataFrame, watermark: int | None) -> DataFrame:
    """Rows of a micro-batch that came after the watermark had passed them."""
    return batch.where(F.lit(False) if watermark is None else F.col("ts") <= watermark)


def late_rows(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Rows that came too late to take part in the alerts or matches of the job kept in ``base``."""
    return read_output(spark, f"{base}/out", "late", schema)


def word_count_stream(spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Running word counts over a feed of text lines; the final counts."""
    base = base or stream_folder(spark, "word-count")
    lines = read_stream_table(spark, source, "text_lines", max_files) if source else _source(spark, data_dir, "text_lines")
    counts = lines.select(F.explode(words.tokens("line")).alias("word")).groupBy("word").count()
    run_available(counts, f"{base}/out", f"{base}/checkpoint", output_mode="update")
    updates = read_output(spark, f"{base}/out", "main", "word string, count bigint")
    return latest_per_key(updates, "word", "batch_id").select("word", F.col("count").alias("cnt"))


def resumable_click_count(spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None,
                          base: str | None = None) -> DataFrame:
    """Per-user click counts kept in a checkpoint; a later run resumes where the last one stopped.

    Pass the same ``base`` folder to resume; every delivery counts once.
    """
    base = base or stream_folder(spark, "click-count")
    hits = read_stream_table(spark, source, "page_hits", max_files) if source else _source(spark, data_dir, "page_hits")
    counts = hits.where("uname IS NOT NULL").groupBy("uname").count()
    run_available(counts, f"{base}/out", f"{base}/checkpoint", output_mode="update")
    updates = read_output(spark, f"{base}/out", "main", "uname string, count bigint")
    return latest_per_key(updates, "uname", "batch_id").select("uname", F.col("count").alias("cnt"))


def _windowed_partials(spark: SparkSession, stream: DataFrame, keys: list[str], size_ms: int,
                       purpose: str, base: str | None = None) -> DataFrame:
    base = base or stream_folder(spark, purpose)

    def per_batch(batch: DataFrame, batch_id: int):
        ws = window_start("ts", size_ms).alias("window_start")
        return {"counts": batch.groupBy(ws, *keys).agg(F.count(F.lit(1)).alias("cnt"))}

    run_available(stream, f"{base}/out", f"{base}/checkpoint", per_batch)
    schema = ", ".join(["window_start bigint", *[f"{k} string" for k in keys], "cnt bigint"])
    partial = read_output(spark, f"{base}/out", "counts", schema)
    return partial.groupBy("window_start", *keys).agg(F.sum("cnt").alias("cnt"))


def stream_window_top_n(spark: SparkSession, data_dir: str, size_ms: int = 10_000, n: int = 3,
                        source: str | None = None, max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Top ``n`` URLs per window of the click feed read as a stream."""
    hits = read_stream_table(spark, source, "page_hits", max_files) if source else _source(spark, data_dir, "page_hits")
    kept = hits.where("url IS NOT NULL AND ts IS NOT NULL AND uname IS NOT NULL").select("url", "ts")
    counts = _windowed_partials(spark, kept, ["url"], size_ms, "window-top-n", base)
    top = ranking.top_n(counts, ["window_start"], "url", "cnt", n)
    return top.select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                      F.col("rank").cast("int").alias("rank"), "url", "cnt")


def stream_pv_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                 source: str | None = None, max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Page views and exact distinct users per window on the click feed read as a stream."""
    hits = read_stream_table(spark, source, "page_hits", max_files) if source else _source(spark, data_dir, "page_hits")
    kept = hits.where("uname IS NOT NULL AND ts IS NOT NULL").select("uname", "ts")
    per_user = _windowed_partials(spark, kept, ["uname"], size_ms, "pv-uv", base)
    out = per_user.groupBy("window_start").agg(F.sum("cnt").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return out.select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                      "pv", "uv", (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv"))


def stream_late_click_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                            delay_ms: int = 2_000, lateness_ms: int = 5_000,
                            source: str | None = None, max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Late-aware per-URL window counts on the click feed read as a stream; late clicks are
    written to a side output.

    Each micro-batch is classified exactly: the largest event time seen
    before it is read from the stored high-water marks of earlier batch ids,
    and rows inside the batch are ordered by arrival.  Files must arrive in
    arrival order.
    """
    base = base or stream_folder(spark, "late-clicks")
    hits = read_stream_table(spark, source, "page_hits", max_files) if source else _source(spark, data_dir, "page_hits")
    kept = hits.where("url IS NOT NULL AND ts IS NOT NULL").select("arrival_seq", "url", "ts", "ingest_time")

    def per_batch(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        earlier = read_output(session, f"{base}/out", "marks", "hwm bigint").where(F.col("batch_id") < batch_id)
        prior = earlier.agg(F.max("hwm")).first()[0]
        seeded = batch
        if prior is not None:
            # A leading pseudo-row carries the earlier maximum into the ordered scan.
            seed = session.createDataFrame([(-1, None, int(prior), None)],
                                           "arrival_seq long, url string, ts long, ingest_time timestamp")
            seeded = batch.unionByName(seed)
        order = [F.coalesce(F.col("ingest_time"), F.lit("0001-01-01").cast("timestamp")), F.col("arrival_seq")]
        classified = classify_lateness(seeded, order, "ts", size_ms, delay_ms, lateness_ms) \
            .where(F.col("url").isNotNull())
        cls = F.col("lateness_class")
        counts = classified.groupBy("url", "window_start", "window_end").agg(
            F.count(F.when(cls != "late", F.lit(1))).alias("cnt"),
            F.count(F.when(cls == "late", F.lit(1))).alias("late_cnt"))
        late = classified.where(cls == "late").drop("lateness_class")
        mark = batch.agg(F.max("ts").alias("hwm"))
        return {"counts": counts, "late": late, "marks": mark}

    run_available(kept, f"{base}/out", f"{base}/checkpoint", per_batch)
    partial = read_output(spark, f"{base}/out", "counts",
                          "url string, window_start bigint, window_end bigint, cnt bigint, late_cnt bigint")
    return partial.groupBy("url", "window_start", "window_end").agg(
        F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"))


def stream_login_fail_alerts(spark: SparkSession, data_dir: str, within_ms: int = 10_000,
                             delay_ms: int = 60_000, source: str | None = None, max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Three adjacent failed sign-ins within ``within``, detected on the attempts read as a stream.

    Rows may arrive up to ``delay`` behind the largest event time seen.  Each
    micro-batch matches over the new rows plus the kept rows that can still
    be part of a match, and emits the matches whose last row is now behind
    the watermark; the end of input releases the rest.
    """
    base = base or stream_folder(spark, "login-alerts")
    attempts = read_stream_table(spark, source, "login_attempts", max_files) if source \
        else _source(spark, data_dir, "login_attempts")
    cols = "attempt_id bigint, user_id string, ip string, status string, ts bigint"

    def per_batch(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        kept = read_output(session, f"{base}/out", "kept", cols).where(F.col("batch_id") == batch_id - 1) \
            .drop("batch_id")
        marks = read_output(session, f"{base}/out", "marks", "hwm bigint").where(F.col("batch_id") < batch_id)
        prev_wm = marks.agg(F.max("hwm")).first()[0]
        rows = batch.select(*[c.split()[0] for c in cols.split(", ")]).unionByName(kept)
        hwm = rows.agg(F.max("ts")).first()[0]
        wm = None if hwm is None else hwm - delay_ms
        matches = _alerts(rows, within_ms)
        lower = F.lit(prev_wm if prev_wm is not None else -(1 << 62))
        upper = F.lit(wm if wm is not None else -(1 << 62))
        final = matches.where((F.col("third_ts") > lower) & (F.col("third_ts") <= upper))
        keep_from = (wm if wm is not None else -(1 << 62)) - within_ms
        return {"late": _late(batch, prev_wm), "alerts": final, "kept": rows.where(F.col("ts") > F.lit(keep_from)),
                "marks": session.createDataFrame([(wm,)], "hwm bigint"),
                "open": matches.where(F.col("third_ts") > upper)}

    run_available(attempts, f"{base}/out", f"{base}/checkpoint", per_batch)
    schema = "user_id string, first_attempt_id bigint, first_ts bigint, second_ts bigint, third_ts bigint"
    done = read_output(spark, f"{base}/out", "alerts", schema)
    # End of input: matches still waiting for the watermark are released by the last batch.
    last_id = read_output(spark, f"{base}/out", "marks", "hwm bigint").agg(F.max("batch_id")).first()[0]
    pending = read_output(spark, f"{base}/out", "open", schema) \
        .where(F.col("batch_id") == (-1 if last_id is None else last_id))
    return done.drop("batch_id").unionByName(pending.drop("batch_id"))


def _alerts(rows: DataFrame, within_ms: int) -> DataFrame:
    failed = F.coalesce(F.col("status") == "fail", F.lit(False))
    runs = sequences.adjacent_matches(rows, "user_id", [F.col("ts"), F.col("attempt_id")], failed,
                                      F.col("ts"), F.col("attempt_id"), 3, within_ms)
    return runs.select("user_id", F.col("first_id").alias("first_attempt_id"),
                       F.get("times", 0).alias("first_ts"), F.get("times", 1).alias("second_ts"),
                       F.get("times", 2).alias("third_ts"))


def stream_reconcile(spark: SparkSession, data_dir: str, tolerance_ms: int = 10_000, delay_ms: int = 3_600_000,
                     pay_source: str | None = None, receipt_source: str | None = None,
                     max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Pay events matched with receipts within ``tolerance`` on both feeds read as streams,
    with warnings for sides left unmatched.

    Rows may arrive up to ``delay`` behind the largest event time seen.  Each
    micro-batch continues the ordered pairing of the touched orders up to
    the watermark; rows still waiting for a partner (at most ``delay +
    tolerance`` of event time) are carried to the next batch under its batch
    id, so a replayed batch starts from the same state.  The end of input
    releases whatever still waits.
    """
    base = base or stream_folder(spark, "reconcile")
    pays = read_stream_table(spark, pay_source, "order_events", max_files) if pay_source \
        else _source(spark, data_dir, "order_events", max_files)
    receipts = read_stream_table(spark, receipt_source, "pay_receipts", max_files) if receipt_source \
        else _source(spark, data_dir, "pay_receipts", max_files)
    sides = pays.where(F.col("status") == "pay").select(
        "order_id", F.lit(0).alias("side"), F.col("event_id").alias("row_id"), "ts",
        F.lit(None).cast("double").alias("amount"), F.lit(None).cast("string").alias("platform")) \
        .unionByName(receipts.select("order_id", F.lit(1).alias("side"), F.col("receipt_id").alias("row_id"),
                                     "ts", "amount", "platform"))
    result_cols = ["order_id", "status", "event_id", "receipt_id", "pay_ts", "receipt_ts", "alert_ts"]

    step_cols = "kind string, order_id string, status string, event_id bigint, receipt_id bigint, " \
                "pay_ts bigint, receipt_ts bigint, amount double, platform string, alert_ts bigint, side int, " \
                "row_id bigint, ts bigint"

    def per_batch(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        carried = read_output(session, f"{base}/out", "steps", step_cols) \
            .where((F.col("batch_id") == batch_id - 1) & F.col("kind").isin("waiting", "pending")) \
            .select("kind", "order_id", "side", "row_id", "ts", "amount", "platform")
        marks = read_output(session, f"{base}/out", "marks", "hwm bigint").where(F.col("batch_id") < batch_id)
        prior = marks.agg(F.max("hwm")).first()[0]
        newest = batch.agg(F.max("ts")).first()[0]
        seen = [v for v in (prior, newest) if v is not None]
        hwm = max(seen) if seen else None
        watermark = None if hwm is None else hwm - delay_ms
        rows = batch.select(F.lit("pending").alias("kind"), "order_id", "side", "row_id", "ts", "amount",
                            "platform").unionByName(carried)
        steps = pair_in_order(rows, tolerance_ms, watermark, full=False)
        return {"late": _late(batch, None if prior is None else prior - delay_ms), "steps": steps,
                "marks": session.createDataFrame([(hwm,)], "hwm bigint")}

    run_available(sides, f"{base}/out", f"{base}/checkpoint", per_batch)
    last_id = read_output(spark, f"{base}/out", "marks", "hwm bigint").agg(F.max("batch_id")).first()[0]
    last_id = -1 if last_id is None else last_id
    steps = read_output(spark, f"{base}/out", "steps", step_cols)
    # Results that became final in any batch, plus what the end of input releases after the last one.
    final = steps.where((F.col("kind") == "result") | ((F.col("kind") == "flush") & (F.col("batch_id") == last_id)))
    return final.select(*result_cols)


def stream_order_pay_timeouts(spark: SparkSession, data_dir: str, within_ms: int = 900_000,
                              delay_ms: int = 60_000, source: str | None = None,
                              max_files: int | None = None, base: str | None = None) -> DataFrame:
    """For each order creation, the first later payment within ``within`` or a timeout alert,
    on order events read as a stream; equal to ``order_pay_timeouts`` on the same rows.

    A creation is decided once the watermark (largest event time minus
    ``delay``) has passed its deadline: every row that could be its payment
    has arrived by then.  Rows that can still decide an open creation are
    carried to the next batch under its batch id; the end of input decides
    the rest.
    """
    from clickpulse.plans.patterns import order_timeouts_of

    base = base or stream_folder(spark, "order-timeouts")
    events = read_stream_table(spark, source, "order_events", max_files) if source \
        else _source(spark, data_dir, "order_events", max_files)
    cols = "event_id bigint, order_id string, user_id string, status string, ts bigint"
    out_schema = ("order_id string, user_id string, event_id bigint, create_ts bigint, status string, "
                  "pay_event_id bigint, pay_ts bigint, timeout_ts bigint")

    def per_batch(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        kept = read_output(session, f"{base}/out", "kept", cols).where(F.col("batch_id") == batch_id - 1) \
            .drop("batch_id")
        marks = read_output(session, f"{base}/out", "marks", "hwm bigint").where(F.col("batch_id") < batch_id)
        prior = marks.agg(F.max("hwm")).first()[0]
        newest = batch.agg(F.max("ts")).first()[0]
        seen = [v for v in (prior, newest) if v is not None]
        hwm = max(seen) if seen else None
        wm = -(1 << 62) if hwm is None else hwm - delay_ms
        rows = batch.select(*[c.split()[0] for c in cols.split(", ")]).unionByName(kept)
        decided = order_timeouts_of(rows, within_ms)
        is_create = F.col("status") == "create"
        # Keep creations still open and every row an open creation could still pay with.
        open_from = wm - within_ms
        return {"late": _late(batch, None if prior is None else prior - delay_ms),
                "final": decided.where(F.col("create_ts") + F.lit(within_ms) <= F.lit(wm)),
                "open": decided.where(F.col("create_ts") + F.lit(within_ms) > F.lit(wm)),
                "kept": rows.where((is_create & (F.col("ts") + F.lit(within_ms) > F.lit(wm)))
                                   | (~is_create & (F.col("ts") > F.lit(open_from)))
                                   | F.col("status").isNull() & (F.col("ts") > F.lit(open_from))),
                "marks": session.createDataFrame([(hwm,)], "hwm bigint")}

    run_available(events, f"{base}/out", f"{base}/checkpoint", per_batch)
    last_id = read_output(spark, f"{base}/out", "marks", "hwm bigint").agg(F.max("batch_id")).first()[0]
    done = read_output(spark, f"{base}/out", "final", out_schema)
    pending = read_output(spark, f"{base}/out", "open", out_schema) \
        .where(F.col("batch_id") == (-1 if last_id is None else last_id))
    return done.drop("batch_id").unionByName(pending.drop("batch_id"))


def running_user_count_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                              max_files: int | None = None, base: str | None = None) -> DataFrame:
    """After each click of the feed read as a stream, the user's click count so far, with one
    counter per user in the state store; equal to ``running_user_count`` on the same rows.

    Switches the session to the RocksDB state store, which this operator needs.
    """
    from clickpulse.streaming.stateful import ROCKSDB_PROVIDER, OUTPUT_SCHEMA, running_count_stream

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    base = base or stream_folder(spark, "running-count")
    hits = read_stream_table(spark, source, "page_hits", max_files) if source \
        else _source(spark, data_dir, "page_hits", max_files)
    query = (running_count_stream(hits).writeStream.format("parquet")
             .option("path", f"{base}/out").option("checkpointLocation", f"{base}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{base}/out")


def user_count_upsert_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                             max_files: int | None = None, base: str | None = None) -> DataFrame:
    """Per-user counts of good click records from a topic stream, published as keyed upserts
    (``msg_key`` user, ``msg_value`` ``'user,count'``); returns what a compacted topic holds at
    the end, equal to ``user_count_upsert``.

    Replays of a record are removed inside each micro-batch and across batches
    by the stream's own de-duplication state on the record identity.
    """
    from clickpulse.sources.topics import RECORD_ID, parse_click_records

    base = base or stream_folder(spark, "user-upserts")
    records = read_stream_table(spark, source, "topic_records", max_files) if source \
        else _source(spark, data_dir, "topic_records", max_files)
    good = parse_click_records(records.dropDuplicates(RECORD_ID)).where("ok")
    counts = good.groupBy("uname").count()
    updates = counts.select(F.col("uname").alias("msg_key"),
                            F.concat(F.col("uname"), F.lit(","), F.col("count").cast("string")).alias("msg_value"),
                            F.col("count").alias("cnt"))
    run_available(updates, f"{base}/out", f"{base}/checkpoint", output_mode="update")
    published = read_output(spark, f"{base}/out", "main", "msg_key string, msg_value string, cnt bigint")
    return latest_per_key(published, "msg_key", "batch_id").select("msg_key", "msg_value", "cnt")
