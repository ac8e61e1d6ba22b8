-- Listed keyword counts by word, first 50 by word.
SELECT word, count(*) AS occurrences FROM (SELECT tok AS word FROM (SELECT unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS tok FROM subtitle_lines WHERE value IS NOT NULL) WHERE regexp_matches(tok, '[^ \t\n\x0B\f\r]')) WHERE word IN ('this', 'running', 'docker', 'tame', 'spring', 'microservice') GROUP BY word ORDER BY word LIMIT 50
