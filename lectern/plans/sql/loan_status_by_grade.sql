-- Distinct loans per grade and status.
WITH d AS (SELECT DISTINCT ON (loan_id) * FROM loan_records)
SELECT grade, loan_status, count(*) AS loans FROM d GROUP BY 1, 2
