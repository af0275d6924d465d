WITH h AS (
  SELECT isodow(ts)::INT AS weekday, strftime(ts, '%H') AS hour, sum(price::HUGEINT * quantity)::BIGINT AS revenue
  FROM buy_log GROUP BY ALL
)
SELECT weekday, hour, revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, weekday, hour) AS pos FROM h ORDER BY pos
