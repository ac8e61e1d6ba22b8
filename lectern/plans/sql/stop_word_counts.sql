-- The 50 rarest stop-list words that occur.
SELECT word, occurrences, CAST(row_number() OVER (ORDER BY occurrences, word) AS INTEGER) AS position
FROM (SELECT word, count(*) AS occurrences FROM (SELECT tok AS word FROM (SELECT unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS tok FROM subtitle_lines WHERE value IS NOT NULL) WHERE regexp_matches(tok, '[^ \t\n\x0B\f\r]')) WHERE word IN (SELECT word FROM boring_words) GROUP BY word) ORDER BY occurrences, word LIMIT 50
