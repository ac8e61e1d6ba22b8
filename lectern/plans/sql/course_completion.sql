-- Share of each course's chapter rows seen by each viewer.
WITH pairs AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
totals AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
seen AS (SELECT p.user_id, c.course_id, count(*) AS seen FROM pairs p JOIN chapters c USING (chapter_id) GROUP BY 1, 2),
completion AS (SELECT s.user_id, s.course_id, s.seen, t.total, s.seen / t.total AS ratio,
                      CASE WHEN s.seen / t.total > 0.9 THEN 10 WHEN s.seen / t.total > 0.5 THEN 4
                           WHEN s.seen / t.total > 0.25 THEN 2 ELSE 0 END AS points
               FROM seen s JOIN totals t USING (course_id))
SELECT user_id, course_id, seen, total, ratio FROM completion
