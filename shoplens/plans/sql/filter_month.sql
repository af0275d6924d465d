SELECT * FROM click_log WHERE month(ts) = 4
