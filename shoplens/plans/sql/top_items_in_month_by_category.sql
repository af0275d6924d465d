WITH c AS (SELECT category, item_id, count(*) AS clicks FROM click_log WHERE month(ts) = 4 GROUP BY ALL)
SELECT category, item_id, clicks, rank() OVER (PARTITION BY category ORDER BY clicks DESC) AS rank FROM c QUALIFY rank <= 9
