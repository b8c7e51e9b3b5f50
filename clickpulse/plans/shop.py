"""Reports that combine the shop's feeds: the lasting click table, revenue, funnels and guessed sign-ins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import window_start
from clickpulse.operators import ranking
from clickpulse.operators.scan import frame_by_row_number, ordered_scan
from clickpulse.plans.windowed import event_sessions
from clickpulse.session import scratch_path
from clickpulse.sources.tables import read_table

DAY = 86_400_000
QUARTER = 900_000
CLICK = ("hit_id", "uname", "url", "ts", "day_start", "first_arrival", "deliveries")
USABLE = "uname IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL"


def first_deliveries(hits: DataFrame) -> DataFrame:
    """One row per click, ``hit_id``, with the values of its first usable delivery and the last one's arrival."""
    arrival = [F.col("ingest_time").alias("at"), F.col("arrival_seq").alias("seq")]
    found = hits.where(USABLE).groupBy("hit_id").agg(
        F.min(F.struct(*arrival, "uname", "url", "ts")).alias("first"), F.max(F.struct(*arrival)).alias("last"),
        F.count(F.lit(1)).alias("deliveries"))
    return found.select("hit_id", "first.uname", "first.url", "first.ts", window_start("first.ts", DAY).alias("day_start"),
                        F.col("first.seq").alias("first_arrival"), "deliveries", "last")


def extend_click_table(hits: DataFrame, target: str, previous: str | None = None) -> None:
    """Write the click table with ``hits`` added to a new folder: ``clicks``, filed by day, and ``unusable``.

    ``previous`` is the folder of the table so far.  Portions come in order of arrival;
    deliveries that are not newer than what the table has seen are known already,
    so feeding a portion again changes nothing.
    """
    spark, arrival = hits.sparkSession, F.struct(F.col("ingest_time").alias("at"), F.col("arrival_seq").alias("seq"))
    reason = F.concat_ws(", ", *(F.when(F.col(c).isNull(), f"no {c}") for c in ("uname", "url", "ts")))
    old = [spark.read.parquet(f"{previous}/{part}") for part in ("clicks", "unusable")] if previous else []
    if old:
        seen = old[0].select("last").unionByName(old[1].select(arrival.alias("last"))).agg(F.max("last").alias("seen")).first()[0]
        if seen:
            hits = hits.where(arrival > F.struct(F.lit(seen["at"]).alias("at"), F.lit(seen["seq"]).alias("seq")))
    clicks, unusable = first_deliveries(hits), hits.where(f"NOT ({USABLE})").withColumn("reason", reason)
    if old:
        values = F.struct("first_arrival", "uname", "url", "ts", "day_start")
        both = old[0].withColumn("age", F.lit(0)).unionByName(clicks.withColumn("age", F.lit(1)))
        clicks = both.groupBy("hit_id").agg(F.min_by(values, "age").alias("v"), F.sum("deliveries").alias("deliveries"),
                                            F.max("last").alias("last")).select("hit_id", "v.*", "deliveries", "last")
        unusable = old[1].unionByName(unusable)
    clicks.repartition("day_start", F.pmod(F.xxhash64("hit_id"), F.lit(16))).write.partitionBy("day_start").parquet(f"{target}/clicks")
    unusable.write.parquet(f"{target}/unusable")


def clean_click_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each click once, as first delivered, from a table written to ``target`` (default: the shared folder)."""
    target = target or scratch_path(spark, "click-table")
    extend_click_table(read_table(spark, data_dir, "page_hits"), target)
    return spark.read.parquet(f"{target}/clicks").withColumn("day_start", F.col("day_start").cast("bigint")).select(*CLICK)


def revenue_by_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders and their revenue by the page that the payer viewed last before paying."""
    pay = F.struct("ts", "event_id", "user_id")
    paid = (read_table(spark, data_dir, "order_events").where("status = 'pay'").groupBy("order_id").agg(F.min(pay).alias("pay"))
            .select("order_id", F.col("pay.user_id").alias("uname"), "pay.ts", F.col("pay.event_id").alias("event_id")))
    receipts = read_table(spark, data_dir, "pay_receipts").groupBy("order_id").agg(F.sum("amount").alias("amount"))
    nothing = F.lit(None)
    clicks = read_table(spark, data_dir, "page_hits").where(USABLE).select(
        "uname", "ts", F.lit(0).alias("paying"), (-F.unix_micros("ingest_time")).alias("newest"), (-F.col("arrival_seq")).alias("id"),
        F.struct("url").alias("page"), nothing.cast("string").alias("order_id"))
    pays = paid.select("uname", "ts", F.lit(1).alias("paying"), F.lit(0).cast("bigint").alias("newest"), F.col("event_id").alias("id"),
                       nothing.cast("struct<url:string>").alias("page"), "order_id")
    order = [F.col(c) for c in ("ts", "paying", "newest", "id")]  # the earliest arrival of equal times comes last
    seen = ordered_scan(clicks.unionByName(pays), ["uname"], order, lasts={"last_page": (F.col("page"), False)})
    return (seen.where("paying = 1").join(receipts, "order_id", "left").groupBy(F.col("last_page.url").alias("url"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("revenue")))


def product_funnel(spark: SparkSession, data_dir: str, within_ms: int = QUARTER) -> DataFrame:
    """Per product page, its viewers, those who went on to the cart, and those who then paid, all ``within_ms``."""
    hits = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL AND ts IS NOT NULL")
    views = hits.where(F.col("url").startswith("./prod?")).select("uname", "ts", "url").distinct()
    carts = hits.where("url = './cart'").select("uname", "ts").distinct()
    pays = read_table(spark, data_dir, "order_events").where("status = 'pay'").select(F.col("user_id").alias("uname"), "ts").distinct()
    # Backwards in time, the last row seen is the next one; of equal times, what is looked for comes after.
    later = F.when(F.col("step") == 1, F.col("ts"))
    rows = carts.withColumn("step", F.lit(0)).unionByName(pays.withColumn("step", F.lit(1)))
    carts = ordered_scan(rows, ["uname"], [-F.col("ts"), F.col("step")], lasts={"paid_at": (later, False)}).where("step = 0")
    rows = views.select("*", F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("paid_at")).unionByName(
        carts.select("uname", "ts", F.lit(None).cast("string").alias("url"), F.lit(1).alias("step"), "paid_at"))
    cart = F.when(F.col("step") == 1, F.struct("ts", "paid_at"))
    seen = ordered_scan(rows, ["uname"], [-F.col("ts"), F.col("step"), F.col("url")], lasts={"cart": (cart, False)}).where("step = 0")
    until = F.col("ts") + within_ms
    users = seen.groupBy("url", "uname").agg(F.max(F.coalesce(F.col("cart.ts") < until, F.lit(False))).alias("carted"),
                                             F.max(F.coalesce(F.col("cart.paid_at") < until, F.lit(False))).alias("paid"))
    return users.groupBy("url").agg(F.count(F.lit(1)).alias("viewers"), F.count_if("carted").alias("carted"), F.count_if("paid").alias("paid"))


def suspicious_orders(spark: SparkSession, data_dir: str, quick_ms: int = 10_000, within_ms: int = QUARTER) -> DataFrame:
    """Orders created soon after a sign-in that succeeded right after three quick failures."""
    attempts = read_table(spark, data_dir, "login_attempts").select("attempt_id", "user_id", "status", "ts")
    placed = ordered_scan(attempts, ["user_id"], [F.col("ts"), F.col("attempt_id")], row_number="rn")
    at = lambda k, c: F.max(F.when(F.col("_offset") == k, F.col(c)))
    frames = frame_by_row_number(placed, ["user_id"], "rn", -3, 0, [
        F.count_if((F.col("_offset") < 0) & (F.col("status") == "fail")).alias("fails"), at(-3, "ts").alias("first_fail"),
        at(-1, "ts").alias("last_fail"), at(0, "status").alias("status"), at(0, "ts").alias("ts"), at(0, "attempt_id").alias("attempt_id")])
    guessed = frames.where((F.col("status") == "success") & (F.col("fails") == 3) & (F.col("last_fail") - F.col("first_fail") < quick_ms))
    login = F.struct("attempt_id", F.col("ts").alias("login_ts"))
    created = read_table(spark, data_dir, "order_events").where("status = 'create'").select(
        "user_id", "ts", F.lit(1).alias("step"), F.col("event_id").alias("id"), "order_id",
        F.lit(None).cast("struct<attempt_id:bigint,login_ts:bigint>").alias("login"))
    rows = created.unionByName(guessed.select("user_id", "ts", F.lit(0).alias("step"), F.col("attempt_id").alias("id"),
                                              F.lit(None).cast("string").alias("order_id"), login.alias("login")))
    seen = ordered_scan(rows, ["user_id"], [F.col("ts"), F.col("step"), F.col("id")], lasts={"before": (F.col("login"), False)})
    return seen.where((F.col("step") == 1) & (F.col("ts") < F.col("before.login_ts") + within_ms)).select(
        F.col("id").alias("event_id"), "order_id", "user_id", F.col("ts").alias("create_ts"), "before.attempt_id", "before.login_ts")


def related_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each product page, the ``n`` others most often viewed in the same user session.

    Pages are numbered, since there are far more pairs than clicks and numbers are counted much faster than names.
    """
    product = F.col("url").startswith("./prod?")
    urls = read_table(spark, data_dir, "page_hits").where(product).select("url").distinct()
    pages = ordered_scan(urls, [], [F.xxhash64("url"), F.col("url")], row_number="page").select("url", F.col("page").cast("int").alias("page"))
    seen = event_sessions(spark, data_dir).where(product).join(pages, "url").groupBy("uname", "session_start").agg(
        F.collect_set("page").alias("pages"))
    firsts = seen.select(F.sort_array("pages").alias("pages")).select("pages", F.posexplode("pages").alias("place", "first"))
    pairs = firsts.select("first", F.explode(F.slice("pages", F.col("place") + 2, F.size("pages"))).alias("second")).groupBy(
        "first", "second").agg(F.count(F.lit(1)).alias("sessions"))
    ways = F.explode(F.array(F.struct(F.col("first").alias("page"), F.col("second").alias("related")),
                             F.struct(F.col("second").alias("page"), F.col("first").alias("related"))))
    # Names only decide between equal counts, so they are needed for the first places alone.
    most = Window.partitionBy("page").orderBy(F.desc("sessions"))
    ahead = pairs.select("sessions", ways.alias("way")).select("sessions", "way.*").withColumn("place", F.rank().over(most)).where(F.col("place") <= n)
    both = ahead.join(pages, "page").join(pages.select(F.col("url").alias("related_url"), F.col("page").alias("related")), "related")
    return ranking.top_n(both, ["url"], "related_url", "sessions", n).select(
        "url", F.col("rank").cast("int").alias("rank"), "related_url", "sessions")


def daily_shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per day: views, visitors, orders created and paid, revenue and failed sign-ins."""
    day = window_start("ts", DAY).alias("day_start")
    clicks = first_deliveries(read_table(spark, data_dir, "page_hits")).groupBy("day_start", "uname").agg(F.count(F.lit(1)).alias("n"))
    events = read_table(spark, data_dir, "order_events").where("status IN ('create', 'pay')").select(day, "order_id", "status").distinct()
    feeds = [
        clicks.groupBy("day_start").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("visitors")),
        events.groupBy("day_start").agg(F.count_if(F.col("status") == "create").alias("orders_created"),
                                        F.count_if(F.col("status") == "pay").alias("orders_paid")),
        read_table(spark, data_dir, "pay_receipts").groupBy(day).agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("revenue")),
        read_table(spark, data_dir, "login_attempts").where("status = 'fail'").groupBy(day).agg(F.count(F.lit(1)).alias("failed_logins")),
    ]
    report = reduce(lambda a, b: a.join(b, "day_start", "full"), feeds)
    return report.na.fill(0)
