WITH visits AS (
  SELECT session_id, list(item_id ORDER BY ts, item_id) AS items FROM click_log GROUP BY session_id
), moves AS (
  SELECT session_id, [items[i] FOR i IN range(1, len(items) + 1) IF i = 1 OR items[i] <> items[i - 1]] AS items FROM visits
), paths AS (
  SELECT DISTINCT session_id, items[i] AS first_item, items[i + 1] AS second_item, items[i + 2] AS third_item
  FROM (SELECT session_id, items, unnest(range(1, len(items) - 1)) AS i FROM moves)
), counted AS (
  SELECT first_item, second_item, third_item, count(*) AS sessions FROM paths GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY sessions DESC, first_item, second_item, third_item) AS pos
FROM counted QUALIFY pos <= 100 ORDER BY pos
