"""SQL statements, independent of the jobs, of what the reports in ``shop`` return."""

FIRST_DELIVERIES_SQL = """
WITH usable AS (
  SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY ingest_time, arrival_seq) AS n,
         count(*) OVER (PARTITION BY hit_id) AS deliveries
  FROM page_hits WHERE uname IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL)
SELECT hit_id, uname, url, ts, ts - ((ts % 86400000) + 86400000) % 86400000 AS day_start,
       arrival_seq AS first_arrival, deliveries
FROM usable WHERE n = 1
"""

REVENUE_PER_LAST_PAGE_SQL = """
WITH paid AS (
  SELECT order_id, user_id, ts FROM order_events WHERE status = 'pay'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, event_id) = 1),
page AS (
  SELECT p.order_id, h.url FROM paid p LEFT JOIN page_hits h
    ON h.uname = p.user_id AND h.ts <= p.ts AND h.url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY h.ts DESC NULLS LAST, h.ingest_time, h.arrival_seq) = 1),
money AS (SELECT order_id, sum(coalesce(amount, 0)) AS amount FROM pay_receipts GROUP BY order_id)
SELECT url, count(*) AS orders, sum(coalesce(amount, 0)) AS revenue
FROM page LEFT JOIN money USING (order_id) GROUP BY url
"""

PRODUCT_FUNNEL_SQL = """
WITH views AS (SELECT DISTINCT url, uname, ts FROM page_hits
               WHERE starts_with(url, './prod?') AND uname IS NOT NULL AND ts IS NOT NULL),
carts AS (SELECT DISTINCT uname, ts FROM page_hits WHERE url = './cart' AND uname IS NOT NULL AND ts IS NOT NULL),
pays AS (SELECT DISTINCT user_id AS uname, ts FROM order_events WHERE status = 'pay'),
steps AS (
  SELECT v.url, v.uname, c.ts IS NOT NULL AS carted, p.ts IS NOT NULL AS paid
  FROM views v LEFT JOIN carts c ON c.uname = v.uname AND c.ts > v.ts AND c.ts < v.ts + 900000
  LEFT JOIN pays p ON p.uname = v.uname AND p.ts > c.ts AND p.ts < v.ts + 900000)
SELECT url, count(DISTINCT uname) AS viewers, count(DISTINCT uname) FILTER (carted) AS carted,
       count(DISTINCT uname) FILTER (paid) AS paid
FROM steps GROUP BY url
"""

ORDERS_AFTER_GUESSED_SIGN_IN_SQL = """
WITH seen AS (
  SELECT *, lag(status, 1) OVER w AS s1, lag(status, 2) OVER w AS s2, lag(status, 3) OVER w AS s3,
         lag(ts, 1) OVER w - lag(ts, 3) OVER w AS span
  FROM login_attempts WINDOW w AS (PARTITION BY user_id ORDER BY ts, attempt_id)),
guessed AS (SELECT * FROM seen WHERE status = 'success' AND s1 = 'fail' AND s2 = 'fail' AND s3 = 'fail' AND span < 10000)
SELECT o.event_id, o.order_id, o.user_id, o.ts AS create_ts, g.attempt_id, g.ts AS login_ts
FROM order_events o JOIN guessed g ON g.user_id = o.user_id AND g.ts <= o.ts AND o.ts < g.ts + 900000
WHERE o.status = 'create'
QUALIFY row_number() OVER (PARTITION BY o.event_id ORDER BY g.ts DESC, g.attempt_id DESC) = 1
"""

RELATED_PRODUCTS_SQL = """
WITH marked AS (
  SELECT uname, url, ts, arrival_seq, ts - lag(ts) OVER (PARTITION BY uname ORDER BY ts, arrival_seq) AS gap
  FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT uname, url, sum(CASE WHEN gap > 300000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY uname ORDER BY ts, arrival_seq) AS session FROM marked),
products AS (SELECT DISTINCT uname, session, url FROM numbered WHERE starts_with(url, './prod?')),
pairs AS (SELECT a.url, b.url AS related_url, count(*) AS sessions
          FROM products a JOIN products b ON a.uname = b.uname AND a.session = b.session AND a.url <> b.url GROUP BY ALL)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY sessions DESC, related_url) AS rank, related_url, sessions
FROM pairs QUALIFY rank <= 3
"""

DAILY_SHOP_REPORT_SQL = f"""
WITH clicks AS ({FIRST_DELIVERIES_SQL}),
facts AS (
  SELECT ts, 'view' AS kind, uname AS name, 0.0 AS amount FROM clicks
  UNION ALL SELECT ts, status, order_id, 0.0 FROM order_events WHERE status IN ('create', 'pay')
  UNION ALL SELECT ts, 'receipt', NULL, coalesce(amount, 0) FROM pay_receipts
  UNION ALL SELECT ts, 'fail', user_id, 0.0 FROM login_attempts WHERE status = 'fail')
SELECT ts - ((ts % 86400000) + 86400000) % 86400000 AS day_start, count(*) FILTER (kind = 'view') AS views,
       count(DISTINCT name) FILTER (kind = 'view') AS visitors, count(DISTINCT name) FILTER (kind = 'create') AS orders_created,
       count(DISTINCT name) FILTER (kind = 'pay') AS orders_paid, sum(amount) AS revenue,
       count(*) FILTER (kind = 'fail') AS failed_logins
FROM facts GROUP BY 1
"""
