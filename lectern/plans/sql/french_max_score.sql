-- Highest French score as a number.
WITH t AS (SELECT student_id, subject, (CASE WHEN regexp_matches(year, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS year, (CASE WHEN regexp_matches(score, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(score, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS score, grade FROM exam_results)
SELECT max(score) AS max_score FROM t WHERE subject = 'French'
