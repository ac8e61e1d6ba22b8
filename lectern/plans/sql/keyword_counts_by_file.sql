-- Listed keyword counts per file.
SELECT doc_id, word, count(*) AS occurrences FROM (SELECT doc_id, tok AS word FROM (SELECT doc_id, unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS tok FROM subtitle_lines WHERE value IS NOT NULL) WHERE regexp_matches(tok, '[^ \t\n\x0B\f\r]')) WHERE word IN ('this', 'running', 'docker', 'tame', 'spring', 'microservice') GROUP BY 1, 2
