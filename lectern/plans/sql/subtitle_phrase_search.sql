-- Lines in which a phrase starts, with the start of the cue they belong to.
WITH phrases AS (SELECT phrase, string_split(phrase, ' ') AS parts FROM (VALUES
  ('docker container'), ('spring microservice'), ('the data'), ('this is')) t(phrase)),
lines AS (SELECT doc_id, line_no, regexp_extract_all(lower(regexp_replace(value, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), '[a-z]+') AS words,
    CASE WHEN regexp_matches(value, '^[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}$') THEN value[1:12] END AS cue
  FROM subtitle_lines),
cues AS (SELECT *, last_value(cue IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cue_start
  FROM lines),
words AS (SELECT doc_id, line_no, cue_start, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM cues),
pairs AS (SELECT *, lead(word) OVER (PARTITION BY doc_id ORDER BY line_no, number) AS next FROM words)
SELECT phrase, doc_id, line_no, count(*) AS occurrences, any_value(cue_start) AS cue_start
FROM pairs JOIN phrases ON word = parts[1] AND next = parts[2]
GROUP BY phrase, doc_id, line_no
