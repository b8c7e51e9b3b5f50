"""Sign-in alerts, order timeouts and payment reconciliation.

Sequences are matched per user or order in event-time order, with the row
id breaking ties, as a pattern matcher over a keyed stream would see them
once every row has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import window_start
from clickpulse.operators import reconcile as rec
from clickpulse.operators import sequences
from clickpulse.session import scratch_path
from clickpulse.sinks.files import write_apart
from clickpulse.sources.tables import read_table

TEN_SECONDS = 10_000
FIFTEEN_MINUTES = 900_000


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_attempts")


def _failed() -> F.Column:
    return F.coalesce(F.col("status") == "fail", F.lit(False))


def login_fail_runs(spark: SparkSession, data_dir: str, n: int = 3, within_ms: int = TEN_SECONDS) -> DataFrame:
    """Every run of ``n`` adjacent failed sign-ins of a user spanning less than ``within``."""
    attempts = _attempts(spark, data_dir)
    runs = sequences.adjacent_matches(attempts, "user_id", [F.col("ts"), F.col("attempt_id")], _failed(),
                                      F.col("ts"), F.col("attempt_id"), n, within_ms)
    return runs.select("user_id", F.col("first_id").alias("first_attempt_id"), F.col("times").alias("fail_ts"))


def login_fail_alerts(spark: SparkSession, data_dir: str, within_ms: int = TEN_SECONDS) -> DataFrame:
    """Alerts for three adjacent failed sign-ins of a user spanning less than ``within``."""
    runs = login_fail_runs(spark, data_dir, 3, within_ms)
    return runs.select("user_id", "first_attempt_id", F.get("fail_ts", 0).alias("first_ts"),
                       F.get("fail_ts", 1).alias("second_ts"), F.get("fail_ts", 2).alias("third_ts"))


def login_fail_timeouts(spark: SparkSession, data_dir: str, within_ms: int = TEN_SECONDS,
                        out_dir: str | None = None) -> DataFrame:
    """Fate of every failed sign-in as the start of a triple: matched, broken or timed out,
    each fate written to its own output."""
    attempts = _attempts(spark, data_dir)
    out = sequences.attempt_outcomes(attempts, "user_id", [F.col("ts"), F.col("attempt_id")], _failed(),
                                     F.col("ts"), F.col("attempt_id"), 3, within_ms)
    fates = out.select("user_id", F.col("row_id").alias("attempt_id"), "start_ts", "outcome", "timeout_ts")
    return write_apart(fates, out_dir or scratch_path(spark, "sign-ins"), "outcome")


def order_pay_timeouts(spark: SparkSession, data_dir: str, within_ms: int = FIFTEEN_MINUTES,
                       out_dir: str | None = None) -> DataFrame:
    """For each order creation, the first later payment within ``within``, or a timeout alert;
    payments and timeouts are written to outputs of their own."""
    decided = order_timeouts_of(read_table(spark, data_dir, "order_events"), within_ms)
    return write_apart(decided, out_dir or scratch_path(spark, "order-timeouts"), "status")


def order_timeouts_of(events: DataFrame, within_ms: int = FIFTEEN_MINUTES) -> DataFrame:
    """``order_pay_timeouts`` over any frame of order events."""
    out = sequences.followed_by(events, "order_id", "ts", "event_id",
                                F.col("status") == "create", F.col("status") == "pay", within_ms,
                                carry=["user_id"])
    paid = F.col("matched")
    return out.select("order_id", "user_id", "event_id", F.col("ts").alias("create_ts"),
                      F.when(paid, "paid").otherwise("timeout").alias("status"),
                      F.when(paid, F.col("then_id")).alias("pay_event_id"),
                      F.when(paid, F.col("then_ts")).alias("pay_ts"),
                      F.when(~paid, F.col("ts") + F.lit(within_ms)).alias("timeout_ts"))


def reconcile(spark: SparkSession, data_dir: str, tolerance_ms: int = TEN_SECONDS) -> DataFrame:
    """Match order pay events with platform receipts within ``tolerance``; flag unmatched sides."""
    pays = read_table(spark, data_dir, "order_events").where(F.col("status") == "pay") \
        .select("order_id", "event_id", "ts")
    receipts = read_table(spark, data_dir, "pay_receipts") \
        .select("order_id", "receipt_id", "ts", "amount", "platform")
    return rec.reconcile(pays, receipts, tolerance_ms)


def order_settlement_status(spark: SparkSession, data_dir: str, tolerance_ms: int = TEN_SECONDS,
                            pay_within_ms: int = FIFTEEN_MINUTES) -> DataFrame:
    """One status per order combining timely payment and receipt confirmation."""
    events = read_table(spark, data_dir, "order_events")
    receipts = read_table(spark, data_dir, "pay_receipts").select("order_id", F.col("ts").alias("r_ts"))
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "create", F.col("ts"))).alias("first_create_ts"),
        F.min(F.when(F.col("status") == "pay", F.col("ts"))).alias("first_pay_ts"),
        F.count(F.when(F.col("status") == "pay", F.lit(1))).alias("n_pay"))
    checked = receipts.join(per_order.select("order_id", "first_pay_ts"), "order_id", "left") \
        .groupBy("order_id").agg(
            F.count(F.lit(1)).alias("n_receipts"),
            F.max(F.coalesce(F.abs(F.col("r_ts") - F.col("first_pay_ts")) <= F.lit(tolerance_ms),
                             F.lit(False))).alias("confirmed"))
    both = per_order.join(checked, "order_id", "full_outer")
    n_pay = F.coalesce(F.col("n_pay"), F.lit(0)).cast("bigint")
    n_rec = F.coalesce(F.col("n_receipts"), F.lit(0)).cast("bigint")
    state = F.when(F.col("first_pay_ts").isNull() & F.col("first_create_ts").isNull() & (n_rec > 0),
                   "receipt_only") \
        .when(F.col("first_pay_ts").isNull(), "unpaid") \
        .when(F.coalesce(F.col("confirmed"), F.lit(False)), "settled") \
        .otherwise("unconfirmed")
    in_time = (F.col("first_pay_ts") - F.col("first_create_ts")) < F.lit(pay_within_ms)
    return both.select("order_id", "first_create_ts", "first_pay_ts", n_pay.alias("n_pay"),
                       n_rec.alias("n_receipts"), state.alias("state"), in_time.alias("paid_in_time"))


def hourly_conversion(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Per hour: users with a click, those of them who also paid an order in the same hour,
    and the share.

    Both sides are first reduced to distinct (hour, user) pairs with partial
    aggregation, then joined on them, so no hour's rows meet in one distinct set.
    """
    clickers = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL AND ts IS NOT NULL") \
        .select(window_start("ts", size_ms).alias("window_start"), F.col("uname").alias("user")).distinct()
    payers = read_table(spark, data_dir, "order_events").where(F.col("status") == "pay") \
        .select(window_start("ts", size_ms).alias("window_start"), F.col("user_id").alias("user")).distinct() \
        .withColumn("_paid", F.lit(True))
    both = clickers.join(payers, ["window_start", "user"], "left")
    out = both.groupBy("window_start").agg(F.count(F.lit(1)).alias("clicking_users"),
                                           F.count("_paid").alias("paying_clickers"))
    return out.select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                      "clicking_users", "paying_clickers",
                      (F.col("paying_clickers") / F.col("clicking_users")).cast("double").alias("conversion"))
