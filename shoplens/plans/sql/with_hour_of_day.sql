SELECT *, strftime(ts, '%H') AS hour FROM buy_log
