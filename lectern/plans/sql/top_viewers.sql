-- The 100 most active viewers.
SELECT user_id, views, distinct_chapters,
       CAST(row_number() OVER (ORDER BY views DESC, user_id) AS INTEGER) AS position
FROM (SELECT user_id, count(*) AS views, count(DISTINCT chapter_id) AS distinct_chapters
      FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY views DESC, user_id LIMIT 100
