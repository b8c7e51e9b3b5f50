"""Windowed click metrics against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from clickpulse.plans import windowed as W
from clickpulse.plans import windowed_sql as S
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import duck_for

CASES = [
    (W.url_view_count, S.VIEWS_PER_URL_WINDOW_SQL),
    (W.window_top_n, S.TOP3_URLS_PER_WINDOW_SQL),
    (W.window_top1, S.TOP_URL_PER_WINDOW_SQL),
    (W.window_rank, S.URL_RANK_PER_WINDOW_SQL),
    (W.hop_top_n, S.TOP3_URLS_PER_HOUR_EVERY_5MIN_SQL),
    (W.pv_uv, S.PV_UV_PER_WINDOW_SQL),
    (W.user_window_count, S.CLICKS_PER_USER_WINDOW_SQL),
    (W.user_window_count_sql, S.CLICKS_PER_USER_WINDOW_SQL),
    (W.window_top_n_sql, S.TOP3_URLS_PER_WINDOW_SQL),
    (W.tumble_path, S.PATH_PER_USER_WINDOW_SQL),
    (W.hop_count, S.CLICKS_PER_USER_HOP_SQL),
    (W.cumulate_count, S.CLICKS_PER_USER_CUMULATE_SQL),
    (W.tumble_int_avg, S.MEAN_TIME_PER_USER_WINDOW_SQL),
    (W.tumble_latest, S.LATEST_CLICK_PER_USER_WINDOW_SQL),
    (W.tumble_all_latest, S.LATEST_CLICK_PER_WINDOW_SQL),
    (W.session_count, S.SESSIONS_PER_USER_SQL),
    (W.session_stats, S.SESSION_STATS_SQL),
    (W.ingest_day_count, S.CLICKS_PER_USER_ARRIVAL_DAY_SQL),
    (W.session_top_urls, S.SESSION_TOP_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    expected = rows_of_duck(duck_for(data_dir), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected, job.__name__)


def _sessions_by_union(rows):
    """Plain model: per user, merge [start, start + gap) spans that overlap or touch."""
    from collections import defaultdict
    spans = defaultdict(list)
    for uname, start_us, gap_ms in rows:
        if uname is None or gap_ms is None or gap_ms == 0:
            continue
        spans[uname].append((start_us, start_us + gap_ms * 1000))
    out = []
    for uname, items in spans.items():
        items.sort()
        cur_s, cur_e, n = None, None, 0
        for s_, e_ in items:
            if cur_s is not None and s_ <= cur_e:
                cur_e, n = max(cur_e, e_), n + 1
            else:
                if cur_s is not None:
                    out.append((uname, cur_s, cur_e, n))
                cur_s, cur_e, n = s_, e_, 1
        out.append((uname, cur_s, cur_e, n))
    return out


def test_dynamic_sessions_match_interval_union(spark, data_dir):
    from pyspark.sql import functions as F
    from clickpulse.sources.tables import read_table
    hits = read_table(spark, data_dir, "page_hits").where("uname IS NOT NULL AND ts IS NOT NULL")
    rows = [(r[0], r[1], r[2]) for r in hits.select(
        "uname", F.unix_micros("ingest_time"), F.pmod("ts", F.lit(100000))).collect()]
    got = W.dynamic_session_count(spark, data_dir).select(
        "uname", F.unix_micros("session_start"), F.unix_micros("session_end"), "cnt")
    assert_same_rows(rows_of_spark(got), _sessions_by_union(rows), "dynamic_session_count")
