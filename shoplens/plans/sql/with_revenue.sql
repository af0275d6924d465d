SELECT *, price * quantity AS revenue FROM buy_log
