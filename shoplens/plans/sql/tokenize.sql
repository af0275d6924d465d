SELECT path, line_no, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token
FROM corpus_lines
