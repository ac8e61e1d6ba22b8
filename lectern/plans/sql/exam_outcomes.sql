-- Every result with its flags.
WITH t AS (SELECT student_id, subject, (CASE WHEN regexp_matches(year, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS year, (CASE WHEN regexp_matches(score, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(score, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS score, grade FROM exam_results)
SELECT student_id, subject, year, score, grade, grade = 'A+' AS top_grade, CASE WHEN grade IS NULL OR subject IS NULL THEN NULL WHEN subject = 'Biology' THEN starts_with(grade, 'A') ELSE starts_with(grade, 'A+') OR starts_with(grade, 'B') OR starts_with(grade, 'C') END AS qualified, CASE WHEN grade IS NULL OR subject IS NULL THEN NULL WHEN subject = 'Biology' THEN starts_with(grade, 'A') ELSE starts_with(grade, 'A') OR starts_with(grade, 'B') OR starts_with(grade, 'C') END AS passed FROM t
