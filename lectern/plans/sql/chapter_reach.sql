-- View rows and distinct viewers per chapter id.
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views WHERE chapter_id IS NOT NULL GROUP BY chapter_id
