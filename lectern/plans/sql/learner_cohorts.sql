-- Learners and active learners per UTC sign-up month.
SELECT CAST(date_trunc('month', CAST(joined_at AS DATE)) AS DATE) AS cohort_month, count(*) AS learners,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM chapter_views WHERE user_id IS NOT NULL)) AS active_learners
FROM learners GROUP BY 1
