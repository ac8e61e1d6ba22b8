-- Chapter rows per course.
SELECT course_id, count(*) AS chapters FROM chapters GROUP BY course_id
