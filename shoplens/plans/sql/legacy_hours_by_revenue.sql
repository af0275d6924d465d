WITH hours AS (
  SELECT strftime(ts, '%H') AS hour, CAST(sum(price * quantity) AS BIGINT) AS total
  FROM buy_log GROUP BY 1),
wrapped AS (
  SELECT hour,
         CAST(((CAST(total AS HUGEINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296
              - 2147483648 AS BIGINT) AS revenue
  FROM hours)
SELECT hour, revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, hour) AS pos
FROM wrapped ORDER BY pos
