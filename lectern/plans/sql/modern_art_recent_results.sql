-- Modern Art results from 2007 on.
SELECT student_id, subject, (CASE WHEN regexp_matches(year, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS year, score, grade FROM exam_results
WHERE subject = 'Modern Art' AND (CASE WHEN regexp_matches(year, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) >= 2007
