-- Visits of registered learners with their names as stored.
SELECT v.user_id, v.visits, l.name
FROM (SELECT user_id, count(*) AS visits FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id) v
JOIN learners l USING (user_id)
