-- Distinct view rows with both ids and a catalogued chapter. Times are UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', viewed_at) AS viewed_at) FROM (
SELECT DISTINCT user_id, chapter_id, viewed_at, source_file FROM chapter_views
WHERE user_id IS NOT NULL AND chapter_id IN (SELECT chapter_id FROM chapters)
)
