"""Ingest, routing, lateness, delivery and extension jobs against independent SQL and models."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import extensions as X
from clickpulse.plans import ingest as I
from clickpulse.plans import ingest_sql as S
from clickpulse.plans import lateness as L
from clickpulse.plans import outputs as O
from clickpulse.plans import routing as R
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import duck_for

CASES = [
    (I.parse_click_log, S.PARSED_CLICK_LOG_SQL),
    (I.click_log_quarantine, S.REJECTED_LOG_LINES_SQL),
    (I.click_log_archive, S.ARCHIVED_CLICK_RECORDS_SQL),
    (I.click_csv_filter_insert, S.BUSIEST_USER_CSV_ROWS_SQL),
    (I.merge_click_feeds, S.MERGED_CLICK_FEEDS_SQL),
    (I.click_topic_relay, S.RELAYED_CLICK_RECORDS_SQL),
    (I.click_topic_csv_filter, S.BUSIEST_USER_CSV_MESSAGES_SQL),
    (I.user_count_upsert, S.UPSERTED_USER_COUNTS_SQL),
    (I.word_count_batch, S.WORD_COUNTS_SQL),
    (O.click_jdbc_append, S.CLICK_TABLE_ROWS_SQL),
    (O.last_click_store, S.LAST_CLICK_HASH_SQL),
    (O.keyed_partition_write, S.KEYED_CLICK_FILE_ROWS_SQL),
    (R.route_first_match, S.FIRST_MATCH_ROUTES_SQL),
    (R.split_by_filter, S.INDEPENDENT_BRANCHES_SQL),
    (R.conditional_expand, S.EXPANDED_BY_USER_SQL),
    (R.unpivot_fields, S.UNPIVOTED_FIELDS_SQL),
    (R.union_mapped, S.LABELLED_FEED_SQL),
    (L.watermark_audit, S.WATERMARK_PER_CLICK_SQL),
    (L.late_click_window_count, S.LATE_AWARE_WINDOW_COUNTS_SQL),
    (L.tumble_late_deltas, S.LATE_DELTA_COUNTS_SQL),
    (L.late_clicks, S.LATE_CLICKS_SQL),
    (L.late_window_emissions, S.LATE_WINDOW_EMISSIONS_SQL),
    (X.custom_window_aggregate, S.WINDOW_SUMMARY_PER_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    expected = rows_of_duck(duck_for(data_dir), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected, job.__name__)


def java_string_hash(s):
    if s is None:
        return None
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hash_columns_matches_python(spark, data_dir):
    out = rows_of_spark(X.hash_columns(spark, data_dir))
    for arrival_seq, uname, url, uh, rh in out:
        assert uh == java_string_hash(uname), (uname, uh)
        assert rh == java_string_hash(url), (url, rh)


def test_hash_known_values(spark):
    from clickpulse.functions.strhash import hash32
    df = spark.createDataFrame([("Alice",), ("Bob",), ("Cary",), ("Mary",), (" ./home",), ("\U0001F600",),
                                ("",), (None,)], "s string")
    got = dict(rows_of_spark(df.select("s", hash32("s"))))
    assert got == {"Alice": 63350368, "Bob": 66965, "Cary": 2092869, "Mary": 2390779,
                   " ./home": -301098432, "\U0001F600": 1772899, "": 0, None: None}


def test_window_apply_equals_aggregate(spark, data_dir):
    agg = X.custom_window_aggregate(spark, data_dir).drop("window_end")
    applied = X.custom_window_apply(spark, data_dir)
    assert_same_rows(rows_of_spark(applied), rows_of_spark(agg.select(*applied.columns)), "window_apply")


def test_partition_map_runs_per_task(spark, small_dir):
    out = X.partition_map(spark, small_dir)
    rows = out.collect()
    assert rows and all(r["setup_tag"] == f"task-{r['task_index']}" for r in rows)


def test_keyed_write_keeps_users_together(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "keyed")
    back = O.keyed_partition_write(spark, small_dir, n_files=4, out_dir=target)
    per_user = back.select("uname", F.input_file_name().alias("f")).groupBy("uname") \
        .agg(F.countDistinct("f").alias("n")).where("n > 1")
    assert per_user.count() == 0
    assert back.count() == spark.read.parquet(os.path.join(small_dir, "page_hits.parquet")).count()


def test_archive_writes_bounded_part_files(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "archive")
    records = I.click_log_archive(spark, small_dir, out_dir=target)
    written = spark.read.text(os.path.join(target, "records")).collect()
    assert sorted(r.value for r in written) == sorted(r.record for r in records.collect())
    bad = spark.read.parquet(os.path.join(target, "quarantine"))
    assert bad.where("reason IS NULL").count() == 0
    parts = glob.glob(os.path.join(target, "records", "part-*"))
    assert parts and all(os.path.getsize(p) <= (1 << 30) for p in parts)


def test_small_part_file_limit_is_respected(spark, small_dir, scratch_dir):
    from clickpulse.sinks.files import write_rolling_text
    target = os.path.join(scratch_dir, "rolling-small")
    records = I.click_log_archive(spark, small_dir)
    write_rolling_text(records, "record", target, max_file_bytes=4096)
    parts = glob.glob(os.path.join(target, "part-*"))
    assert len(parts) > 1 and all(os.path.getsize(p) <= 4096 for p in parts)


def test_csv_insert_round_trip_keeps_spaces(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "csv-insert")
    chosen = I.click_csv_filter_insert(spark, small_dir, out_dir=target)
    back = spark.read.schema("url string, uname string").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(target)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(chosen.select("url", "uname")))


def test_hash_store_with_a_recording_client(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "hash-store")
    os.makedirs(target, exist_ok=True)

    class FileHashClient:
        """Stand-in key-value client made up for the test: appends every hash write to a file."""

        def __init__(self, folder):
            import uuid
            self.path = os.path.join(folder, f"{uuid.uuid4().hex}.tsv")

        def hset(self, name, mapping):
            with open(self.path, "a", encoding="utf-8") as fh:
                for field, value in mapping.items():
                    fh.write(f"{name}\t{field}\t{value}\n")

        def close(self):
            pass

    def factory():
        return FileHashClient(target)

    stored = O.last_click_store(spark, small_dir, client_factory=factory)
    seen = {}
    for path in glob.glob(os.path.join(target, "*.tsv")):
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                name, field, value = line.rstrip("\n").split("\t")
                seen[field] = value
    assert seen == {r["field"]: r["value"] for r in stored.collect()}


def test_union_progress_is_lowest_feed_watermark(spark, small_dir):
    out = L.union_progress(spark, small_dir).collect()
    for r in out:
        if r["hits_watermark"] is None or r["topic_watermark"] is None:
            assert r["watermark"] is None
        else:
            assert r["watermark"] == min(r["hits_watermark"], r["topic_watermark"])
