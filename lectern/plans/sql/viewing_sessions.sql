-- Sessions of each viewer: a pause of more than 30 minutes starts a new one.
WITH v AS (SELECT DISTINCT user_id, chapter_id, viewed_at, source_file FROM chapter_views WHERE user_id IS NOT NULL),
     g AS (SELECT *, viewed_at - lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) > INTERVAL 30 MINUTES AS late FROM v),
     s AS (SELECT *, sum(CASE WHEN late THEN 1 ELSE 0 END) OVER (
             PARTITION BY user_id ORDER BY viewed_at RANGE UNBOUNDED PRECEDING) AS number FROM g)
SELECT user_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end, count(*) AS views,
       count(DISTINCT chapter_id) AS chapters
FROM s GROUP BY user_id, number
