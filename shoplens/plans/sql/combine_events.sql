SELECT item_id, 'buy' AS kind FROM buy_log
UNION ALL
SELECT item_id, 'click' AS kind FROM click_log
