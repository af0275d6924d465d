WITH click_records AS (
  SELECT 'clicks' AS source, path, line_no,
         unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS record
  FROM click_lines),
buy_records AS (
  SELECT 'buys' AS source, path, line_no,
         unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS record
  FROM buy_lines),
fields AS (
  SELECT source, path, line_no, record,
         string_split(regexp_replace(record, ',+$', ''), ',') AS f
  FROM (SELECT * FROM click_records UNION ALL SELECT * FROM buy_records)),
checked AS (
  SELECT *, TRY_CAST(regexp_replace(f[2], '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') AS TIMESTAMP) AS ts
  FROM fields)
SELECT source, path, line_no, record FROM checked
WHERE len(f) < 3 OR ts IS NULL
   OR (source = 'buys' AND (len(f) < 5 OR TRY_CAST(f[4] AS BIGINT) IS NULL OR TRY_CAST(f[5] AS BIGINT) IS NULL))
