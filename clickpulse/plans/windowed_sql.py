"""Independent SQL statements of the windowed click metrics, for result checks.

Each constant is plain SQL over views named after the tables (``page_hits``
and so on), written for an embedded analytical database such as DuckDB.
The test-suite runs them next to the Spark jobs and compares the rows.
``pmod`` is spelled out as ``((x % m) + m) % m``.
"""

VIEWS_PER_URL_WINDOW_SQL = """
SELECT url, count(*) AS cnt, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end
FROM page_hits WHERE uname IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 3, 4
"""

TOP3_URLS_PER_WINDOW_SQL = """
SELECT window_start, window_end, CAST(rnk AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url ASC) AS rnk FROM (
    SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start,
           ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, url, count(*) AS cnt
    FROM page_hits WHERE uname IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3))
WHERE rnk <= 3
"""

TOP_URL_PER_WINDOW_SQL = """
SELECT window_start, window_end, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url ASC) AS rnk FROM (
    SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start,
           ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, url, count(*) AS cnt
    FROM page_hits WHERE uname IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3))
WHERE rnk = 1
"""

URL_RANK_PER_WINDOW_SQL = """
SELECT window_start, window_end, url, cnt,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url ASC) AS INTEGER) AS row_num
FROM (SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start,
             ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, url, count(*) AS cnt
      FROM page_hits WHERE url IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3)
"""

TOP3_URLS_PER_HOUR_EVERY_5MIN_SQL = """
WITH expanded AS (
  SELECT url, s.ws AS window_start
  FROM page_hits,
       LATERAL (SELECT unnest(range(ts - ((ts % 300000) + 300000) % 300000 - 3300000,
                                    ts - ((ts % 300000) + 300000) % 300000 + 1, 300000)) AS ws) s
  WHERE url IS NOT NULL AND ts IS NOT NULL),
counts AS (SELECT window_start, url, count(*) AS cnt FROM expanded GROUP BY 1, 2)
SELECT window_start, window_start + 3600000 AS window_end, CAST(rnk AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url ASC) AS rnk FROM counts)
WHERE rnk <= 3
"""

PV_UV_PER_WINDOW_SQL = """
SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS pv, count(DISTINCT uname) AS uv,
       CAST(count(*) AS DOUBLE) / count(DISTINCT uname) AS pv_per_uv
FROM page_hits WHERE ts IS NOT NULL AND uname IS NOT NULL GROUP BY 1, 2
"""

CLICKS_PER_USER_WINDOW_SQL = """
SELECT uname, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS cnt
FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

PATH_PER_USER_WINDOW_SQL = """
SELECT uname, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS cnt,
       coalesce(string_agg(url, ', ' ORDER BY ingest_time, arrival_seq) FILTER (WHERE url IS NOT NULL), '') AS path
FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

CLICKS_PER_USER_HOP_SQL = """
SELECT uname, ws AS window_start, ws + 10000 AS window_end, count(*) AS cnt FROM (
  SELECT uname, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT uname, ts - ((ts % 5000) + 5000) % 5000 - 5000 FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1, 2, 3
"""

CLICKS_PER_USER_CUMULATE_SQL = """
SELECT uname, window_start, window_end, count(*) AS cnt FROM (
  SELECT uname, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
         ts - ((ts % 10000) + 10000) % 10000 + 5000 AS window_end, ts
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT uname, ts - ((ts % 10000) + 10000) % 10000, ts - ((ts % 10000) + 10000) % 10000 + 10000, ts
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL)
WHERE window_end > ts GROUP BY 1, 2, 3
"""

MEAN_TIME_PER_USER_WINDOW_SQL = """
SELECT uname, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS cnt,
       CAST(sum(CAST(ts AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts
FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

LATEST_CLICK_PER_USER_WINDOW_SQL = """
SELECT uname, window_start, window_end, url, ts, arrival_seq FROM (
  SELECT uname, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
         ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, url, ts, arrival_seq,
         row_number() OVER (PARTITION BY uname, ts - ((ts % 10000) + 10000) % 10000
                            ORDER BY ts DESC, ingest_time ASC, arrival_seq ASC) AS rn
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
"""

LATEST_CLICK_PER_WINDOW_SQL = """
SELECT window_start, window_end, uname, url, ts, arrival_seq FROM (
  SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start,
         ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, uname, url, ts, arrival_seq,
         row_number() OVER (PARTITION BY ts - ((ts % 10000) + 10000) % 10000
                            ORDER BY ts DESC, ingest_time ASC, arrival_seq ASC) AS rn
  FROM page_hits WHERE ts IS NOT NULL) WHERE rn = 1
"""

SESSIONS_PER_USER_SQL = """
WITH marked AS (
  SELECT uname, ts, CASE WHEN lag(ts) OVER (PARTITION BY uname ORDER BY ts) IS NULL
                           OR ts - lag(ts) OVER (PARTITION BY uname ORDER BY ts) > 300000 THEN 1 ELSE 0 END AS s
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY uname ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM marked)
SELECT uname, min(ts) AS session_start, max(ts) + 300000 AS session_end, count(*) AS cnt
FROM numbered GROUP BY uname, sid
"""

SESSION_STATS_SQL = """
WITH ordered AS (
  SELECT *, lag(ts) OVER (PARTITION BY uname ORDER BY ts, ingest_time, arrival_seq) AS prev_ts
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 300000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY uname ORDER BY ts, ingest_time, arrival_seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM ordered)
SELECT uname, min(ts) AS session_start, max(ts) AS last_ts, max(ts) - min(ts) AS duration_ms, count(*) AS cnt,
       count(DISTINCT url) AS n_urls,
       coalesce(string_agg(url, ', ' ORDER BY ts, ingest_time, arrival_seq) FILTER (WHERE url IS NOT NULL), '') AS path
FROM numbered GROUP BY uname, sid
"""

CLICKS_PER_USER_ARRIVAL_DAY_SQL = """
WITH b AS (
  SELECT uname, ((epoch_us(ingest_time) + 28800000000) // 86400000000) * 86400000000 - 28800000000 AS start_us
  FROM page_hits WHERE uname IS NOT NULL)
SELECT uname, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 86400000000) AS window_end,
       count(*) AS cnt
FROM b GROUP BY uname, start_us
"""

SESSION_TOP_URLS_SQL = """
WITH ordered AS (
  SELECT *, lag(ts) OVER (PARTITION BY uname ORDER BY ts, ingest_time, arrival_seq) AS prev_ts
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, max(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 300000 THEN ts END)
         OVER (PARTITION BY uname ORDER BY ts, ingest_time, arrival_seq ROWS UNBOUNDED PRECEDING) AS session_start
  FROM ordered),
visits AS (SELECT uname, session_start, url, count(*) AS cnt FROM numbered WHERE url IS NOT NULL GROUP BY 1, 2, 3)
SELECT uname, session_start, CAST(r AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY uname, session_start ORDER BY cnt DESC, url) AS r FROM visits)
WHERE r <= 3
"""

#: The first click, in arrival order, of any later window closes a window; clicks after it do not count.
TOP3_URLS_AT_WINDOW_CLOSE_SQL = """
WITH hits AS (
  SELECT url, arrival_seq, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS window_start,
         row_number() OVER (ORDER BY ingest_time, arrival_seq) AS pos
  FROM page_hits WHERE url IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT window_start, min(pos) AS pos FROM hits GROUP BY 1),
closers AS (
  SELECT window_start, min(pos) OVER (ORDER BY window_start ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closer
  FROM firsts),
counts AS (
  SELECT window_start, closer, url, count(*) AS cnt
  FROM hits JOIN closers USING (window_start) WHERE closer IS NULL OR pos < closer GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank FROM counts)
SELECT r.window_start, r.window_start + 10000 AS window_end, CAST(r.rank AS INT) AS rank, r.url, r.cnt, h.arrival_seq AS closed_by
FROM ranked r LEFT JOIN hits h ON h.pos = r.closer WHERE r.rank <= 3
"""
