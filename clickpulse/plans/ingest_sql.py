"""Independent SQL statements of the ingest, routing, lateness and hash jobs, for result checks.

Plain SQL over views named after the tables, for an embedded analytical
database such as DuckDB.  Line parsing is spelled out with regular
expressions: one trailing carriage return removed, exactly three
comma-separated fields, spaces trimmed, and an integer time that fits
``bigint``.
"""

_PARSED = """
WITH raw AS (SELECT line_id, file_name, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS p
             FROM access_lines),
parsed AS (
  SELECT line_id, file_name, line, p,
         len(p) = 3 AND regexp_matches(trim(p[3], ' '), '^[+-]?[0-9]+$')
           AND TRY_CAST(trim(p[3], ' ') AS BIGINT) IS NOT NULL AS ok
  FROM raw)
"""

PARSED_CLICK_LOG_SQL = _PARSED + """
SELECT line_id, file_name, ok,
       CASE WHEN ok THEN trim(p[1], ' ') END AS uname, CASE WHEN ok THEN trim(p[2], ' ') END AS url,
       CASE WHEN ok THEN CAST(trim(p[3], ' ') AS BIGINT) END AS ts
FROM parsed
"""

REJECTED_LOG_LINES_SQL = _PARSED + """
SELECT line_id, file_name, line,
       CASE WHEN len(p) <> 3 THEN 'field_count' ELSE 'bad_ts' END AS reason
FROM parsed WHERE NOT ok
"""

ARCHIVED_CLICK_RECORDS_SQL = _PARSED + """
SELECT line_id, 'ClickEvent{user=''' || trim(p[1], ' ') || ''', url=''' || trim(p[2], ' ') || ''', ts='
       || CAST(CAST(trim(p[3], ' ') AS BIGINT) AS VARCHAR) || '}' AS record
FROM parsed WHERE ok
"""

BUSIEST_USER_CSV_ROWS_SQL = _PARSED + """
, good AS (SELECT line_id, p[1] AS uname, p[2] AS url FROM parsed WHERE ok),
target AS (SELECT trim(uname, ' ') AS t FROM good GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT line_id, url, uname FROM good, target WHERE uname = target.t
"""

MERGED_CLICK_FEEDS_SQL = _PARSED + """
SELECT 'hit' AS source, arrival_seq AS source_id, uname, url, ts FROM page_hits
UNION ALL
SELECT 'log', line_id, trim(p[1], ' '), trim(p[2], ' '), CAST(trim(p[3], ' ') AS BIGINT) FROM parsed WHERE ok
"""

_GOOD_RECORDS = """
WITH rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
txt AS (SELECT *, CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS text FROM rec),
raw AS (SELECT *, string_split(regexp_replace(text, '\\r$', ''), ',') AS p FROM txt WHERE text IS NOT NULL),
good AS (
  SELECT "partition", "offset", key, trim(p[1], ' ') AS uname, trim(p[2], ' ') AS url,
         CAST(trim(p[3], ' ') AS BIGINT) AS ts
  FROM raw WHERE len(p) = 3 AND regexp_matches(trim(p[3], ' '), '^[+-]?[0-9]+$')
             AND TRY_CAST(trim(p[3], ' ') AS BIGINT) IS NOT NULL)
"""

RELAYED_CLICK_RECORDS_SQL = _GOOD_RECORDS + """
SELECT "partition", "offset", key AS out_key,
       'ClickEvent{user=''' || uname || ''', url=''' || url || ''', ts=' || CAST(ts AS VARCHAR) || '}' AS out_value
FROM good
"""

BUSIEST_USER_CSV_MESSAGES_SQL = _GOOD_RECORDS + """
, target AS (SELECT uname AS t FROM good GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT "partition", "offset", uname, url, ts,
       concat_ws(',',
         CASE WHEN uname LIKE '%,%' OR uname LIKE '%"%' THEN '"' || replace(uname, '"', '""') || '"' ELSE uname END,
         CASE WHEN url LIKE '%,%' OR url LIKE '%"%' THEN '"' || replace(url, '"', '""') || '"' ELSE url END,
         CAST(ts AS VARCHAR)) AS out_value
FROM good, target WHERE uname = target.t
"""

UPSERTED_USER_COUNTS_SQL = _GOOD_RECORDS + """
SELECT uname AS msg_key, uname || ',' || CAST(count(*) AS VARCHAR) AS msg_value, count(*) AS cnt
FROM good GROUP BY uname
"""

WORD_COUNTS_SQL = """
WITH t AS (
  SELECT unnest(CASE WHEN length(line) > 0 AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
SELECT word, count(*) AS cnt FROM t GROUP BY word
"""

CLICK_TABLE_ROWS_SQL = """
SELECT arrival_seq, uname, coalesce(url, 'null') || ', ' || coalesce(CAST(ts AS VARCHAR), 'null') AS url_ts
FROM page_hits WHERE uname IS NOT NULL
"""

LAST_CLICK_HASH_SQL = """
SELECT uname AS field, coalesce(url, 'null') || ', ' || coalesce(CAST(ts AS VARCHAR), 'null') AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY uname ORDER BY ingest_time DESC, arrival_seq DESC) AS rn
  FROM page_hits WHERE uname IS NOT NULL) WHERE rn = 1
"""

KEYED_CLICK_FILE_ROWS_SQL = """
SELECT arrival_seq, uname, url, ts, ingest_time, hit_id FROM page_hits
"""

_HOT_USER = """
WITH hot AS (SELECT uname AS h FROM page_hits WHERE uname IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

FIRST_MATCH_ROUTES_SQL = _HOT_USER + """
SELECT arrival_seq, CASE WHEN uname = h THEN 'hot' WHEN url = './home' THEN 'home' ELSE 'other' END AS route,
       uname, url, ts
FROM page_hits, hot
"""

INDEPENDENT_BRANCHES_SQL = _HOT_USER + """
SELECT 'hot' AS branch, arrival_seq, uname, url, ts FROM page_hits, hot WHERE uname = h
UNION ALL SELECT 'home', arrival_seq, uname, url, ts FROM page_hits WHERE url = './home'
UNION ALL SELECT 'rest', arrival_seq, uname, url, ts FROM page_hits, hot
  WHERE NOT coalesce(uname = h, false) AND NOT coalesce(url = './home', false)
"""

EXPANDED_BY_USER_SQL = """
WITH ranked AS (
  SELECT uname, row_number() OVER (ORDER BY count(*) DESC, uname) AS r
  FROM page_hits WHERE uname IS NOT NULL GROUP BY uname)
SELECT arrival_seq, 0 AS pos, uname || ' -> ' || coalesce(url, 'null') AS value
FROM page_hits JOIN ranked USING (uname) WHERE r = 1
UNION ALL SELECT arrival_seq, 0, uname FROM page_hits JOIN ranked USING (uname) WHERE r = 2
UNION ALL SELECT arrival_seq, 1, coalesce(url, 'null') FROM page_hits JOIN ranked USING (uname) WHERE r = 2
"""

UNPIVOTED_FIELDS_SQL = """
SELECT arrival_seq, 0 AS pos, uname AS value FROM page_hits
UNION ALL
SELECT arrival_seq, 1, coalesce(url, 'null') || ', ' || coalesce(CAST(ts AS VARCHAR), 'null') FROM page_hits
"""

LABELLED_FEED_SQL = """
SELECT 'score' AS source, score_id AS source_id, 'number' AS label, value AS n FROM user_scores
UNION ALL SELECT 'hit', arrival_seq, url, 0 FROM page_hits
"""

WATERMARK_PER_CLICK_SQL = """
SELECT arrival_seq, ts, m - 2001 AS watermark, ts <= m - 2001 AS behind FROM (
  SELECT arrival_seq, ts, max(ts) OVER (ORDER BY ingest_time, arrival_seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM page_hits)
"""

_CLASSIFIED = """
WITH k AS (
  SELECT arrival_seq, ingest_time, url, ts, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
         max(ts) OVER (ORDER BY ingest_time, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM page_hits WHERE url IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT *, window_start + 10000 AS window_end,
         CASE WHEN m IS NULL OR m < window_start + 10000 + 2000 THEN 'on_time'
              WHEN m < window_start + 10000 + 7000 THEN 'amended' ELSE 'late' END AS cls
  FROM k)
"""

LATE_AWARE_WINDOW_COUNTS_SQL = _CLASSIFIED + """
SELECT url, window_start, window_end, count(*) FILTER (WHERE cls <> 'late') AS cnt,
       count(*) FILTER (WHERE cls = 'amended') AS amended_cnt, count(*) FILTER (WHERE cls = 'late') AS late_cnt
FROM c GROUP BY 1, 2, 3
"""

LATE_WINDOW_EMISSIONS_SQL = _CLASSIFIED + """
, o AS (SELECT url, window_start, window_end, count(*) FILTER (WHERE cls = 'on_time') AS on_time
        FROM c GROUP BY 1, 2, 3)
SELECT url, window_start, window_end, 1 AS emission_no, on_time AS cnt, 'close' AS trigger,
       CAST(NULL AS BIGINT) AS arrival_seq
FROM o
UNION ALL
SELECT c.url, c.window_start, c.window_end,
       row_number() OVER (PARTITION BY c.url, c.window_start ORDER BY c.ingest_time, c.arrival_seq) + 1,
       o.on_time + row_number() OVER (PARTITION BY c.url, c.window_start ORDER BY c.ingest_time, c.arrival_seq),
       'amendment', c.arrival_seq
FROM c JOIN o USING (url, window_start) WHERE c.cls = 'amended'
"""

LATE_CLICKS_SQL = _CLASSIFIED + """
SELECT arrival_seq, url, ts, ingest_time, window_start, window_end FROM c WHERE cls = 'late'
"""

LATE_DELTA_COUNTS_SQL = """
WITH k AS (
  SELECT url, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
         max(ts) OVER (ORDER BY ingest_time, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM page_hits WHERE url IS NOT NULL AND ts IS NOT NULL)
SELECT url, window_start, window_start + 10000 AS window_end,
       CASE WHEN m >= window_start + 10000 THEN 'late' ELSE 'on_time' END AS phase, count(*) AS cnt
FROM k GROUP BY 1, 2, 3, 4
"""

WINDOW_SUMMARY_PER_USER_SQL = """
SELECT uname, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS cnt, count(DISTINCT url) AS n_urls, min(ts) AS first_ts, max(ts) AS last_ts
FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""
