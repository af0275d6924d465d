WITH counts AS (
  SELECT CAST(month(ts) AS INTEGER) AS month, item_id, count(*) AS clicks
  FROM click_log WHERE ts IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT month, item_id, clicks,
         rank() OVER (PARTITION BY month ORDER BY clicks DESC) AS rank
  FROM counts)
SELECT month, item_id, clicks, rank FROM ranked WHERE rank <= 9
