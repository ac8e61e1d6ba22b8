-- Viewers per chapter of a course, and those whose last view within the course was of it.
WITH links AS (SELECT DISTINCT course_id, chapter_id FROM chapters),
seen AS (SELECT course_id, chapter_id, user_id, viewed_at FROM chapter_views JOIN links USING (chapter_id) WHERE user_id IS NOT NULL),
lasts AS (SELECT course_id, chapter_id, count(*) AS stopped FROM (
  SELECT course_id, chapter_id, row_number() OVER (PARTITION BY user_id, course_id ORDER BY viewed_at DESC, chapter_id DESC) AS r FROM seen)
  WHERE r = 1 GROUP BY ALL),
reach AS (SELECT course_id, chapter_id, count(DISTINCT user_id) AS viewers FROM seen GROUP BY ALL)
SELECT course_id, chapter_id, coalesce(viewers, 0) AS viewers, coalesce(stopped, 0) AS stopped,
  CASE WHEN viewers > 0 THEN coalesce(stopped, 0) / viewers END AS stop_share
FROM links LEFT JOIN reach USING (course_id, chapter_id) LEFT JOIN lasts USING (course_id, chapter_id)
