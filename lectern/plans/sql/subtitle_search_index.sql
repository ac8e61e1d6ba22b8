-- Weight of each content word in each subtitle file.
WITH t AS (SELECT doc_id, tok AS word FROM (SELECT doc_id, unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS tok FROM subtitle_lines WHERE value IS NOT NULL) WHERE regexp_matches(tok, '[^ \t\n\x0B\f\r]')),
     c AS (SELECT word, doc_id, count(*) AS occurrences FROM t WHERE word NOT IN (SELECT word FROM boring_words) GROUP BY ALL),
     f AS (SELECT word, count(*) AS files_with_word FROM c GROUP BY word)
SELECT word, doc_id, occurrences, files_with_word,
       occurrences * ln((SELECT count(DISTINCT doc_id) FROM subtitle_lines) / files_with_word) AS weight
FROM c JOIN f USING (word)
