WITH tagged AS (
  SELECT item_id, 'buy' AS kind FROM buy_log
  UNION ALL SELECT item_id, 'click' FROM click_log)
SELECT item_id,
       count(*) FILTER (WHERE kind = 'buy') AS buys,
       count(*) FILTER (WHERE kind = 'click') AS clicks
FROM tagged GROUP BY item_id
