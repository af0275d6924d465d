WITH weekly AS (
  SELECT item_id, CAST(date_trunc('week', ts) AS DATE) AS week, count(*) AS clicks FROM click_log GROUP BY ALL
), compared AS (
  SELECT now.item_id, now.week, now.clicks, CAST(coalesce(sum(past.clicks), 0) AS BIGINT) AS past_clicks
  FROM weekly now LEFT JOIN weekly past
    ON past.item_id = now.item_id AND past.week < now.week AND past.week >= now.week - INTERVAL 56 DAY
  GROUP BY ALL
)
SELECT * FROM compared
WHERE clicks >= 10 AND 4 * clicks >= past_clicks AND week >= (SELECT min(week) FROM weekly) + INTERVAL 56 DAY
