-- Distinct (viewer, chapter) pairs, nulls included.
SELECT DISTINCT user_id, chapter_id FROM chapter_views
