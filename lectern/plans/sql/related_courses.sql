-- Courses with common viewers, by joining each viewer's courses with themselves.
WITH w AS (SELECT DISTINCT user_id, course_id FROM chapter_views JOIN chapters USING (chapter_id) WHERE user_id IS NOT NULL),
     n AS (SELECT course_id, count(*) AS viewers FROM w GROUP BY course_id),
     p AS (SELECT a.course_id, b.course_id AS related_course_id, count(*) AS common_viewers
           FROM w a JOIN w b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY ALL),
     s AS (SELECT p.*, common_viewers / (a.viewers + b.viewers - common_viewers) AS similarity
           FROM p JOIN n a ON a.course_id = p.course_id JOIN n b ON b.course_id = related_course_id)
SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_course_id) AS position FROM s
