SELECT b.*, (SELECT max(c.ts) FROM click_log c WHERE c.session_id = b.session_id AND c.item_id = b.item_id AND c.ts <= b.ts) AS clicked_at
FROM buy_log b
