-- Distinct viewers of the 1, 7 and 30 days that end with each date.
WITH v AS (SELECT DISTINCT user_id, CAST(timezone('UTC', viewed_at) AS DATE) AS d FROM chapter_views WHERE user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS view_date FROM v)
SELECT view_date,
  count(DISTINCT CASE WHEN d = view_date THEN user_id END) AS viewers_1d,
  count(DISTINCT CASE WHEN d > view_date - 7 THEN user_id END) AS viewers_7d,
  count(DISTINCT user_id) AS viewers_30d
FROM days LEFT JOIN v ON d <= view_date AND d > view_date - 30
GROUP BY view_date
