-- Mean and sample stddev per subject and year.
WITH t AS (SELECT student_id, subject, (CASE WHEN regexp_matches(year, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS year, (CASE WHEN regexp_matches(score, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(score, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS score, grade FROM exam_results)
SELECT subject, year, count(*) AS results, avg(score) AS mean_score, stddev_samp(score) AS std_dev
FROM t WHERE subject IS NOT NULL AND year IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2
