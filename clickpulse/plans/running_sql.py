"""Independent SQL statements of the per-user running jobs, for result checks.

Plain SQL over views named after the tables, written for an embedded
analytical database such as DuckDB; the test-suite compares them with the
Spark jobs row for row.
"""

RUNNING_CLICKS_PER_USER_SQL = """
SELECT arrival_seq, uname,
       row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS cnt
FROM page_hits WHERE uname IS NOT NULL
"""

CLICKS_PER_USER_SQL = """
SELECT uname, count(*) AS cnt FROM page_hits WHERE uname IS NOT NULL GROUP BY uname
"""

LATEST_CLICK_PER_USER_SQL = """
SELECT uname, arrival_seq, url, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY uname ORDER BY ts DESC, ingest_time, arrival_seq) AS rn
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
"""

PATH_PER_USER_SQL = """
SELECT uname, count(*) AS cnt,
       coalesce(string_agg(url, ', ' ORDER BY ingest_time, arrival_seq) FILTER (WHERE url IS NOT NULL), '') AS path,
       (array_agg(ts ORDER BY ingest_time DESC, arrival_seq DESC))[1] AS last_ts
FROM page_hits WHERE uname IS NOT NULL GROUP BY uname
"""

LEADER_AFTER_EACH_CLICK_SQL = """
WITH counted AS (
  SELECT arrival_seq, uname, ingest_time,
         row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS c
  FROM page_hits WHERE uname IS NOT NULL),
best AS (
  SELECT arrival_seq,
         max((c, epoch_us(ingest_time), arrival_seq, uname)) OVER (
           ORDER BY ingest_time, arrival_seq ROWS UNBOUNDED PRECEDING) AS b
  FROM counted)
SELECT arrival_seq, b[4] AS leader, b[1] AS leader_cnt FROM best
"""

CLICK_PROFILE_SQL = """
SELECT arrival_seq, uname, url,
       row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS user_cnt,
       row_number() OVER (PARTITION BY uname, url ORDER BY ingest_time, arrival_seq) AS url_cnt,
       lag(url) OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS prev_url
FROM page_hits WHERE uname IS NOT NULL
"""

IDLE_RESET_COUNT_SQL = """
WITH marked AS (
  SELECT arrival_seq, uname, ingest_time,
         row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS rn,
         lag(ingest_time) OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS prev_t
  FROM page_hits WHERE uname IS NOT NULL),
resets AS (
  SELECT *, max(CASE WHEN prev_t IS NULL OR epoch_us(ingest_time) - epoch_us(prev_t) >= 86400000000
                     THEN rn END) OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq
                                        ROWS UNBOUNDED PRECEDING) AS reset_rn
  FROM marked)
SELECT arrival_seq, uname, rn - reset_rn + 1 AS cnt FROM resets
"""

COUNT_CHANGELOG_SQL = """
WITH counted AS (
  SELECT arrival_seq, uname, row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS n
  FROM page_hits WHERE uname IS NOT NULL)
SELECT arrival_seq, 1 AS change_no, '+I' AS op, uname, n AS cnt FROM counted WHERE n = 1
UNION ALL SELECT arrival_seq, 1, '-U', uname, n - 1 FROM counted WHERE n > 1
UNION ALL SELECT arrival_seq, 2, '+U', uname, n FROM counted WHERE n > 1
"""

FOLDED_COUNTS_SQL = """
SELECT uname, cnt FROM (
  SELECT uname, op, cnt, row_number() OVER (PARTITION BY uname ORDER BY change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM count_changes))
WHERE rn = 1 AND op IN ('+I', '+U')
"""

BLOCKS_OF_TEN_SQL = """
WITH numbered AS (
  SELECT uname, ts, row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS rn
  FROM page_hits WHERE uname IS NOT NULL)
SELECT uname, (rn - 1) // 10 + 1 AS block_no, count(*) AS cnt, min(ts) AS min_ts, max(ts) AS max_ts
FROM numbered GROUP BY uname, (rn - 1) // 10 + 1 HAVING count(*) = 10
"""

LAST_TEN_EVERY_SECOND_SQL = """
WITH numbered AS (
  SELECT uname, ts, row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS rn
  FROM page_hits WHERE uname IS NOT NULL),
framed AS (
  SELECT uname, rn AS row_no,
         count(*) OVER w AS cnt, min(ts) OVER w AS min_ts, max(ts) OVER w AS max_ts
  FROM numbered WINDOW w AS (PARTITION BY uname ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT * FROM framed WHERE row_no % 2 = 0
"""

BLOCK_MEAN_TIME_SQL = """
WITH numbered AS (
  SELECT uname, ts, row_number() OVER (PARTITION BY uname ORDER BY ingest_time, arrival_seq) AS rn
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL)
SELECT uname, (rn - 1) // 5 + 1 AS block_no, CAST(sum(CAST(ts AS HUGEINT)) // 5 AS BIGINT) AS avg_ts
FROM numbered GROUP BY uname, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""

MOVING_MEAN_TIME_SQL = """
SELECT arrival_seq, uname, ts,
       CAST(sum(CAST(ts AS HUGEINT)) OVER w // count(*) OVER w AS BIGINT) AS avg_ts
FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY uname ORDER BY trunc(ts / 1000), ts, arrival_seq
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

PERIODIC_COUNTS_SQL = """
WITH kept AS (SELECT uname, ts FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT uname, min(ts) AS first_ts FROM kept GROUP BY uname),
horizon AS (SELECT max(ts) AS h FROM kept),
ticks AS (
  SELECT f.uname, f.first_ts + k * 10000 AS tick_ts
  FROM firsts f, horizon, LATERAL (SELECT unnest(range(1, (h - f.first_ts) // 10000 + 1)) AS k)),
per_step AS (
  SELECT k.uname, greatest(1, CAST(ceil((k.ts - f.first_ts) / 10000.0) AS BIGINT)) AS step, count(*) AS n
  FROM kept k JOIN firsts f USING (uname) GROUP BY 1, 2),
cum AS (
  SELECT uname, step, sum(n) OVER (PARTITION BY uname ORDER BY step) AS c FROM per_step)
SELECT t.uname, t.tick_ts,
       (SELECT max(c) FROM cum WHERE cum.uname = t.uname
          AND cum.step <= (t.tick_ts - f.first_ts) // 10000) AS cnt
FROM ticks t JOIN firsts f USING (uname)
"""

FOLLOW_UPS_SQL = """
SELECT uname, ts + 10000 AS fire_ts, count(*) AS n_sources
FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""
