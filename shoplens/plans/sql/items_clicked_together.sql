WITH items AS (SELECT DISTINCT session_id, item_id FROM click_log),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS sessions
  FROM items a JOIN items b ON a.session_id = b.session_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id
)
SELECT item_id, other_item_id, sessions, row_number() OVER (PARTITION BY item_id ORDER BY sessions DESC, other_item_id) AS pos
FROM pairs
QUALIFY pos <= 10
