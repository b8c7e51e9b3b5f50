"""Independent SQL statements of the sign-in, order and settlement jobs, for result checks.

Plain SQL over views named after the tables, for an embedded analytical
database such as DuckDB.  Reconciliation pairs rows one by one in order and
has no compact SQL form; it is checked against a plain-Python model instead.
"""

FAILED_SIGN_IN_RUNS_SQL = """
WITH o AS (
  SELECT user_id, attempt_id, ts, coalesce(status = 'fail', false) AS f,
         lead(coalesce(status = 'fail', false), 1) OVER w AS f1, lead(ts, 1) OVER w AS t1,
         lead(coalesce(status = 'fail', false), 2) OVER w AS f2, lead(ts, 2) OVER w AS t2
  FROM login_attempts WINDOW w AS (PARTITION BY user_id ORDER BY ts, attempt_id))
SELECT user_id, attempt_id AS first_attempt_id, [ts, t1, t2] AS fail_ts
FROM o WHERE f AND f1 AND f2 AND t2 - ts < 10000
"""

FAILED_SIGN_IN_ALERTS_SQL = """
WITH o AS (
  SELECT user_id, attempt_id, ts, coalesce(status = 'fail', false) AS f,
         lead(coalesce(status = 'fail', false), 1) OVER w AS f1, lead(ts, 1) OVER w AS t1,
         lead(coalesce(status = 'fail', false), 2) OVER w AS f2, lead(ts, 2) OVER w AS t2
  FROM login_attempts WINDOW w AS (PARTITION BY user_id ORDER BY ts, attempt_id))
SELECT user_id, attempt_id AS first_attempt_id, ts AS first_ts, t1 AS second_ts, t2 AS third_ts
FROM o WHERE f AND f1 AND f2 AND t2 - ts < 10000
"""

FAILED_SIGN_IN_OUTCOMES_SQL = """
WITH o AS (
  SELECT user_id, attempt_id, ts, coalesce(status = 'fail', false) AS f,
         lead(coalesce(status = 'fail', false), 1) OVER w AS f1, lead(ts, 1) OVER w AS t1,
         lead(coalesce(status = 'fail', false), 2) OVER w AS f2, lead(ts, 2) OVER w AS t2
  FROM login_attempts WINDOW w AS (PARTITION BY user_id ORDER BY ts, attempt_id)),
c AS (
  SELECT user_id, attempt_id, ts AS start_ts,
         CASE WHEN t1 IS NULL OR t1 - ts >= 10000 THEN 'timeout'
              WHEN NOT f1 THEN 'broken'
              WHEN t2 IS NULL OR t2 - ts >= 10000 THEN 'timeout'
              WHEN NOT f2 THEN 'broken'
              ELSE 'matched' END AS outcome
  FROM o WHERE f)
SELECT *, CASE WHEN outcome = 'timeout' THEN start_ts + 10000 END AS timeout_ts FROM c
"""

CREATE_THEN_PAY_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, event_id) AS rn FROM order_events),
p AS (SELECT order_id, rn, event_id, ts FROM e WHERE status = 'pay'),
c AS (SELECT * FROM e WHERE status = 'create'),
m AS (
  SELECT c.event_id, arg_min(p.event_id, p.rn) AS pay_id, arg_min(p.ts, p.rn) AS p_ts
  FROM c LEFT JOIN p ON p.order_id = c.order_id AND p.rn > c.rn GROUP BY c.event_id)
SELECT c.order_id, c.user_id, c.event_id, c.ts AS create_ts,
       CASE WHEN m.p_ts - c.ts < 900000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN m.p_ts - c.ts < 900000 THEN m.pay_id END AS pay_event_id,
       CASE WHEN m.p_ts - c.ts < 900000 THEN m.p_ts END AS pay_ts,
       CASE WHEN m.p_ts - c.ts < 900000 THEN NULL ELSE c.ts + 900000 END AS timeout_ts
FROM c JOIN m USING (event_id)
"""

SETTLEMENT_STATE_SQL = """
WITH o AS (
  SELECT order_id, min(ts) FILTER (WHERE status = 'create') AS first_create_ts,
         min(ts) FILTER (WHERE status = 'pay') AS first_pay_ts,
         count(*) FILTER (WHERE status = 'pay') AS n_pay
  FROM order_events GROUP BY order_id),
r AS (
  SELECT r.order_id, count(*) AS n_receipts,
         coalesce(bool_or(abs(r.ts - o.first_pay_ts) <= 10000), false) AS confirmed
  FROM pay_receipts r LEFT JOIN o USING (order_id) GROUP BY r.order_id),
b AS (SELECT coalesce(o.order_id, r.order_id) AS order_id, first_create_ts, first_pay_ts,
             coalesce(n_pay, 0) AS n_pay, coalesce(n_receipts, 0) AS n_receipts, coalesce(confirmed, false) AS c
      FROM o FULL OUTER JOIN r ON o.order_id = r.order_id)
SELECT order_id, first_create_ts, first_pay_ts, n_pay, n_receipts,
       CASE WHEN first_pay_ts IS NULL AND first_create_ts IS NULL AND n_receipts > 0 THEN 'receipt_only'
            WHEN first_pay_ts IS NULL THEN 'unpaid' WHEN c THEN 'settled' ELSE 'unconfirmed' END AS state,
       first_pay_ts - first_create_ts < 900000 AS paid_in_time
FROM b
"""

CLICK_SCORE_SAME_WINDOW_SQL = """
SELECT h.uname, h.ts - ((h.ts % 10000) + 10000) % 10000 AS window_start, h.arrival_seq, h.url,
       h.ts AS left_ts, s.score_id, s.value, s.ts AS right_ts
FROM page_hits h JOIN user_scores s
  ON h.uname = s.uname
 AND h.ts - ((h.ts % 10000) + 10000) % 10000 = s.ts - ((s.ts % 10000) + 10000) % 10000
WHERE h.ts IS NOT NULL AND s.ts IS NOT NULL
"""

CLICK_SCORE_INTERVAL_SQL = """
SELECT h.uname, h.arrival_seq, h.url, h.ts AS left_ts, s.score_id, s.value, s.ts AS right_ts
FROM page_hits h JOIN user_scores s
  ON h.uname = s.uname AND s.ts BETWEEN h.ts - 5000 AND h.ts + 3000
"""

CLICK_SCORE_HISTORY_SQL = """
SELECT h.uname, h.arrival_seq, h.url, s.score_id, s.value
FROM page_hits h JOIN user_scores s ON h.uname = s.uname
"""

HOURLY_CONVERSION_SQL = """
WITH c AS (SELECT DISTINCT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start, uname AS u
           FROM page_hits WHERE uname IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT DISTINCT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start, user_id AS u
      FROM order_events WHERE status = 'pay')
SELECT c.window_start, c.window_start + 3600000 AS window_end, count(*) AS clicking_users,
       count(p.u) AS paying_clickers, CAST(count(p.u) AS DOUBLE) / count(*) AS conversion
FROM c LEFT JOIN p ON c.window_start = p.window_start AND c.u = p.u GROUP BY c.window_start
"""
