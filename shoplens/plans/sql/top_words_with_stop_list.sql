WITH tokens AS (
  SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM corpus_lines),
words AS (SELECT lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word FROM tokens),
counts AS (
  SELECT word, count(*) AS n FROM words
  WHERE word <> '' AND word NOT IN ($STOP_WORDS)
    AND word NOT IN (SELECT word FROM stop_list WHERE word IS NOT NULL)
  GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS pos
FROM counts ORDER BY pos LIMIT 2000
