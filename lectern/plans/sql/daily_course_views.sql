-- View rows and distinct viewers per course and UTC day.
SELECT c.course_id, CAST(v.viewed_at AS DATE) AS view_date, count(*) AS views, count(DISTINCT v.user_id) AS viewers
FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c USING (chapter_id)
GROUP BY 1, 2
