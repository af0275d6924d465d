WITH e AS (
  SELECT session_id, ts, item_id, 1 AS c, 0 AS b, NULL AS r FROM click_log
  UNION ALL SELECT session_id, ts, NULL, 0, 1, price * quantity FROM buy_log
)
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, sum(c)::BIGINT AS clicks, count(DISTINCT item_id) AS items_clicked,
  sum(b)::BIGINT AS buys, sum(r)::BIGINT AS revenue
FROM e GROUP BY session_id
