-- Space-separated tokens longer than one character.
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM log_lines)
WHERE length(token) > 1 GROUP BY token
