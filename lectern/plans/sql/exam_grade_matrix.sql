-- Subject by exact grade counts.
SELECT subject, count(*) FILTER (WHERE grade = 'A+') AS grade_a_plus, count(*) FILTER (WHERE grade = 'A') AS grade_a,
       count(*) FILTER (WHERE grade = 'B') AS grade_b, count(*) FILTER (WHERE grade = 'C') AS grade_c,
       count(*) FILTER (WHERE grade = 'D') AS grade_d, count(*) FILTER (WHERE grade = 'E') AS grade_e
FROM exam_results WHERE subject IS NOT NULL GROUP BY subject
