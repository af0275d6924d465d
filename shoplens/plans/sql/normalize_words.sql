WITH tokens AS (
  SELECT path, line_no, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM corpus_lines),
words AS (
  SELECT path, line_no, lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word FROM tokens)
SELECT path, line_no, word FROM words WHERE word <> ''
