WITH counts AS (SELECT item_id, count(*) AS clicks FROM click_log GROUP BY item_id)
SELECT item_id, clicks, row_number() OVER (ORDER BY clicks DESC, item_id) AS pos
FROM counts ORDER BY pos
