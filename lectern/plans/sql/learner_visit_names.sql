-- Visits per viewer with the upper-cased learner name, or BLANK.
SELECT v.user_id, v.visits, upper(coalesce(l.name, 'BLANK')) AS name
FROM (SELECT user_id, count(*) AS visits FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id) v
LEFT JOIN learners l USING (user_id)
